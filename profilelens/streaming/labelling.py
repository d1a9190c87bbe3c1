"""Streaming jobs for the labelling platform's exports, labelled posts and judgments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.operators.distribution import deduplicate_by_key
from profilelens.operators.evaluation import count_correct
from profilelens.operators.trust import TRAINING_COLUMNS, label_balance, trusted
from profilelens.sources.export import parse_export, parse_records
from profilelens.sources.records import FIELDS
from profilelens.sources.tables import create_small_dataframe
from profilelens.streaming.sinks import Sink


def append_trusted_records(
    lines: DataFrame, sink: Sink, header: Sequence[str] = FIELDS
) -> DataFrame:
    """Append the training columns of well-formed, trusted records from `stream_export`."""

    def parse_trusted_records(batch_df: DataFrame) -> DataFrame:
        return trusted(parse_export(batch_df, header, drop_malformed=True))

    empty_df = parse_records(
        create_small_dataframe(lines.sparkSession, [], "raw_record string")
    )
    return sink.append_batches(
        lines, parse_trusted_records, empty_df.select(*TRAINING_COLUMNS).schema
    )


def track_label_balance(posts: DataFrame, sink: Sink) -> DataFrame:
    """Maintain running counts of total, full-confidence and trusted posts per label."""
    projected_df = posts.select("gender", "gender_confidence", "text", "description")
    return sink.add_up(projected_df, label_balance, ["gender"])


def track_accuracy(
    judgments: DataFrame, labelled_posts: DataFrame, sink: Sink
) -> DataFrame:
    """Track each panel's accuracy per `judged_day` against the labels in a static table."""
    keys = ["panel", "judged_day"]
    dated_judgments = judgments.withColumn(
        "judged_day", F.col("judged_at").cast("date")
    ).drop("judged_at")
    labels = labelled_posts.select("unit_id", "gender").persist()
    try:
        totals = sink.add_up(
            deduplicate_by_key(dated_judgments, "judgment_id"),
            lambda batch_df: count_correct(batch_df, labels, keys),
            keys,
        )
    finally:
        labels.unpersist()
    return totals.withColumn("accuracy", F.col("n_correct") / F.col("n_pairs"))
