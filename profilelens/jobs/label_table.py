"""Maintain the current label of each unit by applying corrections and withdrawals."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilelens.sources.parts import PartTable
from profilelens.sources.tables import SCHEMAS


class LabelTable:
    """Merge-on-read label table whose updates are idempotent and may arrive out of order.

    Each update batch is written separately, so write cost scales with batch size rather than
    table size. The table is compacted only after many batches have accumulated.
    Withdrawals are kept as tombstones so that a late-arriving older update cannot undo them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = PartTable(
            spark, folder, SCHEMAS["label_updates"], fold=_resolve_current_labels
        )

    def start(self, posts_df: DataFrame) -> None:
        """Write the initial crowdsourced labels, unless they already exist."""
        null_columns = dict.fromkeys(("update_id", "judged_at"), F.lit(None))
        self._table.add(
            "start", posts_df.withColumns({**null_columns, "withdrawn": F.lit(False)})
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert and delete labels. Reapplying an update has no effect."""
        self._table.add(uuid.uuid4().hex, _get_latest_updates(updates_df))

    def compact(self) -> None:
        """Rewrite the table with all batches merged, so that reads become a plain scan."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return each labelled unit's current label and the `update_id` that set it, if any."""
        current_df = self._table.read().filter(~F.col("withdrawn"))
        return current_df.select("unit_id", "gender", "gender_confidence", "update_id")


def _get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update per unit. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy("unit_id").orderBy(
        F.desc("judged_at"), F.desc("update_id")
    )
    ranked_df = updates_df.withColumn("rank", F.row_number().over(window))
    return ranked_df.filter(F.col("rank") == 1).drop("rank")


def _resolve_current_labels(rows: DataFrame) -> DataFrame:
    updates_df = rows.filter(F.isnotnull("update_id"))
    initial_df = rows.filter(F.isnull("update_id"))
    unchanged_df = initial_df.join(updates_df.select("unit_id"), "unit_id", "left_anti")
    return _get_latest_updates(updates_df).unionByName(unchanged_df)
