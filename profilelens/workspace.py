"""Shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from profilelens.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_paths: ContextVar[list[str]] = ContextVar("scratch")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="profilelens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, fixing its rows, order and partitioning."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame as a new Parquet table, in the shared directory by default, and reload it.

    Prefer this to `materialize` when later steps benefit from column pruning or filter pushdown.
    """
    spark = frame.sparkSession
    table_dir = path or make_unique_path(spark, "table")
    frame.write.parquet(table_dir)
    if not path:
        _scratch_paths.get([]).append(table_dir)
    return spark.read.schema(frame.schema).parquet(table_dir)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that `store` wrote within this context.

    Only paths that `store` generated on the current thread are deleted. Tables written to an
    explicit path are always kept.
    """
    created_dirs: list[str] = []
    token = _scratch_paths.set(created_dirs)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for table_dir in created_dirs:
            file_system, hadoop_path = resolve_hadoop_path(spark, table_dir)
            file_system.delete(hadoop_path, True)
