"""Command-line interface with one subcommand per job, plus `query` for predefined queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from profilelens.jobs import experiments, intake, previews, scoring
from profilelens.models.classifier import Classifier
from profilelens.models.training import FINAL_FOREST, HYPERPARAMETER_NAMES, Learner
from profilelens.operators.distribution import deduplicate_by_key
from profilelens.operators.features import Vectorizer
from profilelens.operators.terms import TermRecipe
from profilelens.plans.catalog import all_queries, is_stateful
from profilelens.session import build_session
from profilelens.sources.export import (
    MODEL_COLUMNS,
    read_data_records,
    read_header,
    stream_export,
)
from profilelens.sources.tables import SCHEMAS, read_stop_words, stream_reader
from profilelens.streaming import feed, labelling
from profilelens.streaming.sinks import Sink

_RECIPE_FLAGS = tuple(field.name for field in fields(TermRecipe) if field.type is bool)

_HELP = {
    "csv": "a CSV file of the export, or a folder of them",
    "feed": "a folder of Parquet files with new posts",
    "classifier": "the folder of the saved classifier",
    "table": "where to write the table; must not exist yet",
    "folder": "the job's own folder; given again, the job goes on where it stopped",
    "tables": "the folder of the Parquet tables",
    "--stop-words": "a Parquet table with a column 'word' (default: Spark's English list)",
    "--output": "write the result here as a new Parquet table instead of showing it",
    "--every": "keep running and look for new files this often, such as '5 minutes'",
    "--state": "the folder in which a query keeps its progress or its models",
}


def _intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read and profile a CSV export, filter to trusted rows and encode their labels."""
    return intake.ingest_export(spark, args.csv)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine malformed records from a CSV export with their rejection reasons."""
    return intake.quarantine(
        read_data_records(spark, args.csv), args.table, read_header(spark, args.csv)
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print a few trusted rows of a CSV export after each feature pipeline stage."""
    posts_df = intake.Intake.read(spark, args.csv).numbered()
    previews_df = previews.preview_stages(posts_df, _stop_words(spark, args))
    previews.print_previews(previews_df)
    return previews_df.select("n_trusted").distinct()


def _sweep(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate ten random forests and six decision trees on the merged text of a CSV export."""
    return experiments.sweep_merged_text(spark, args.csv, _stop_words(spark, args))


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and evaluate the final tree and forest on per-field features of a CSV export."""
    confusion_df = experiments.train_on_fields(
        spark, args.csv, _stop_words(spark, args)
    )
    return confusion_df.orderBy("model", "side", "actual", "predicted")


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a classifier on all trusted rows of a CSV export, and save it."""
    flags = {name: getattr(args, name) for name in _RECIPE_FLAGS}
    vectorizer = Vectorizer.per_field(_stop_words(spark, args), **flags)
    learner = Learner(*(getattr(args, name) for name in HYPERPARAMETER_NAMES))
    posts_df = intake.Intake.read(spark, args.csv, True, MODEL_COLUMNS).numbered()
    classifier = Classifier.train(posts_df, vectorizer, learner)
    classifier.save(spark, args.classifier)
    return classifier.importances(spark).orderBy("importance", ascending=False)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label new posts with a saved classifier."""
    posts_df = deduplicate_by_key(
        spark.read.schema(SCHEMAS["post_feed"]).parquet(args.feed), "post_id"
    )
    return scoring.score_feed(posts_df, args.classifier, args.table)


def _stream_intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the trusted rows of CSV files to a table as the files land."""
    lines_df = stream_export(spark, args.csv)
    sink = Sink(args.folder, args.every)
    return labelling.append_trusted_records(
        lines_df, sink, read_header(spark, args.csv)
    )


def _stream_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label new posts with a saved classifier as their files land."""
    posts_df = stream_reader(spark).schema(SCHEMAS["post_feed"]).parquet(args.feed)
    sink = Sink(args.folder, args.every)
    return feed.label_posts(
        posts_df, lambda: Classifier.load(spark, args.classifier), sink
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query over the Parquet tables."""
    state_kwargs = {"folder": args.state} if args.state else {}
    return all_queries()[args.name](spark, args.tables, **state_kwargs)


def _stop_words(spark: SparkSession, args: argparse.Namespace) -> Sequence[str]:
    if args.stop_words:
        return read_stop_words(spark, args.stop_words)
    return StopWordsRemover.loadDefaultStopWords("english")


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser("profilelens")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for argument in arguments:
            subparser.add_argument(argument, help=_HELP[argument])
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to show"
        )
        return subparser

    add_command("intake", _intake, "csv", "--output")
    add_command("quarantine", _quarantine, "csv", "table")
    add_command("preview", _preview, "csv", "--stop-words")
    add_command("sweep", _sweep, "csv", "--stop-words", "--output")
    add_command("evaluate", _evaluate, "csv", "--stop-words", "--output")
    train_parser = add_command("train", _train, "csv", "classifier", "--stop-words")
    for name, value in asdict(FINAL_FOREST).items():
        train_parser.add_argument(
            _to_cli_option(name),
            type=type(value),
            default=value,
            help=f"default: {value}",
        )
    for name in _RECIPE_FLAGS:
        train_parser.add_argument(_to_cli_option(name), action="store_true")
    add_command("score", _score, "feed", "classifier", "table")
    add_command("stream-intake", _stream_intake, "csv", "folder", "--every")
    add_command(
        "stream-score", _stream_score, "feed", "classifier", "folder", "--every"
    )
    query_parser = add_command("query", _query, "tables", "--output", "--state")
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )

    args = parser.parse_args(argv)
    if args.run is _query and args.state and not is_stateful(all_queries()[args.name]):
        query_parser.error(f"{args.name} keeps no state")
    return args


def _to_cli_option(name: str) -> str:
    return "--" + name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, log its reports, and print its result or write it to `--output`."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("profilelens").setLevel(logging.INFO)
    result_df = args.run(build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows)
