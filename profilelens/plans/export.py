"""Read and validate the labelling platform's CSV export, and run the jobs that consume it."""

from pyspark.sql import DataFrame, SparkSession

from profilelens.jobs import experiments, intake
from profilelens.operators.validation import infer_types
from profilelens.plans.inputs import QueryInputs
from profilelens.sources.export import MODEL_COLUMNS, read_export, read_export_lines
from profilelens.workspace import make_unique_path


def csv_read_permissive(spark: SparkSession, tables: str) -> DataFrame:
    """Read the export as ten typed columns, including records with too few or too many fields."""
    return read_export(spark, QueryInputs(spark, tables).csv_export())


def csv_read_drop_malformed(spark: SparkSession, tables: str) -> DataFrame:
    """Read the seven model columns from the records that have exactly twelve fields."""
    path = QueryInputs(spark, tables).csv_export()
    return read_export(spark, path, drop_malformed=True).select(*MODEL_COLUMNS)


def csv_read_line_by_line(spark: SparkSession, tables: str) -> DataFrame:
    """Read the export as one row per physical line to reconcile counts with line-based readers."""
    return read_export_lines(
        spark, QueryInputs(spark, tables).csv_export(every_record=True)
    )


def csv_infer_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the narrowest type of each column per file to reveal schema mismatches."""
    return infer_types(QueryInputs(spark, tables).records())


def csv_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the records that parsing would drop or partially null out, with the reason."""
    records = QueryInputs(spark, tables).records()
    return intake.quarantine(records, make_unique_path(spark, "quarantine")).drop(
        "raw_record"
    )


def export_intake_job(spark: SparkSession, tables: str) -> DataFrame:
    """Read and profile the export, filter to trusted rows and index their labels."""
    return intake.ingest_export(spark, QueryInputs(spark, tables).csv_export())


def merged_text_sweep_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train ten forests and six trees on the export's merged text and return their test metrics."""
    inputs = QueryInputs(spark, tables)
    return experiments.sweep_merged_text(
        spark, inputs.csv_export(), inputs.stop_words()
    )


def field_features_training_job(spark: SparkSession, tables: str) -> DataFrame:
    """Train the final tree and forest on the export and return confusion matrices and metrics."""
    inputs = QueryInputs(spark, tables)
    return experiments.train_on_fields(spark, inputs.csv_export(), inputs.stop_words())
