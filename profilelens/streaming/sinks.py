"""Streaming sinks that write to tables with exactly-once semantics."""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from profilelens.sources.parts import PartTable
from profilelens.workspace import is_local, scratch_tables

# Duplicates can arrive arbitrarily late, so every ID stays in state, which soon outgrows the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """The output table, checkpoint location and trigger of a streaming job.

    Attributes:
        folder: The job's dedicated directory, holding `table` and `checkpoint`. A job restarted
            with the same directory resumes from its checkpoint.
        every: The trigger interval, such as "5 minutes". If unset, the job processes the
            available files and then stops.
    """

    folder: str
    every: str | None = None

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append a stream's rows to the table, and return the table when the stream ends."""
        spark = stream_df.sparkSession
        self._run(
            spark, stream_df.writeStream.format("parquet").option("path", self._table)
        )
        return spark.read.schema(stream_df.schema).parquet(self._table)

    def append_text(self, lines: DataFrame) -> str:
        """Write a stream of strings as text files, and return their directory when it ends."""
        writer = lines.writeStream.format("text").options(
            path=self._table, maxRecordsPerFile=0
        )
        self._run(lines.sparkSession, writer)
        return self._table

    def append_batches(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType,
    ) -> DataFrame:
        """Like `append`, but apply `transform` to each micro-batch and write to a `PartTable`.

        Intermediate tables are deleted once each batch is written, so they do not accumulate.
        """
        table = PartTable(
            stream_df.sparkSession, self._table, schema, max_live_parts=sys.maxsize
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_tables(batch_df.sparkSession):
                table.add(f"batch-{batch_id}", transform(batch_df))

        self._run(
            stream_df.sparkSession, stream_df.writeStream.foreachBatch(write_batch)
        )
        return table.read()

    def add_up(
        self,
        stream_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        keys: list[str],
    ) -> DataFrame:
        """Maintain running totals in the table, and return them when the stream ends.

        `aggregate` takes a micro-batch and returns one row per key, whose other columns are counts.
        Results are stored by batch ID, so replaying a batch is idempotent.
        There is no watermark, so rows are counted however late they arrive.
        """
        spark = stream_df.sparkSession
        schema = aggregate(stream_df).schema
        sums = [F.sum(name).alias(name) for name in schema.names if name not in keys]
        totals = PartTable(
            spark, self._table, schema, lambda parts: parts.groupBy(keys).agg(*sums)
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not totals.add(f"batch-{batch_id}", aggregate(batch_df)):
                # Force evaluation: deduplication state is saved only as the rows are processed.
                batch_df.write.format("noop").mode("append").save()

        self._run(spark, stream_df.writeStream.foreachBatch(write_batch))
        return totals.read()

    @property
    def _table(self) -> str:
        return f"{self.folder}/table"

    def _run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        with _apply_state_defaults(spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, which a query copies on start."""
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition opens a state store, and the default 200 is excessive locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
