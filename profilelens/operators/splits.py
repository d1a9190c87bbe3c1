"""Deterministic, hash-based train/test splits.

Rows are assigned by a hash of their key. Unlike `DataFrame.randomSplit`, this does not depend on
file layout, partitioning or task retries, is stable as the table grows, and needs no sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 46
TRAIN_SHARE = 0.7
N_FOLDS = 3
TRAIN = "train"
TEST = "test"

_N_HASH_BUCKETS = 1 << 32


def _uniform_hash(key: str | Column, seed: int) -> Column:
    """Hash a key to a uniformly distributed value in [0, 1)."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_N_HASH_BUCKETS)) / _N_HASH_BUCKETS
    )


def assign_train_test_split(
    df: DataFrame,
    key: str | Column = "unit_id",
    train_share: float = TRAIN_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a `side` column of "train" or "test". Rows with the same key go to the same split."""
    return df.withColumn(
        "side", F.when(_uniform_hash(key, seed) < train_share, TRAIN).otherwise(TEST)
    )


def group_key(column: str, row_key: str = "unit_id") -> Column:
    """Build a split key that groups rows by `column`, falling back to `row_key` for nulls."""
    return F.struct(column, F.when(F.col(column).isNull(), F.col(row_key)))


def hold_out_fold(
    df: DataFrame, fold: int, n_folds: int = N_FOLDS, seed: int = SPLIT_SEED
) -> DataFrame:
    """Hash rows by `unit_id` into folds 1 to `n_folds`, and mark `fold` as the test `side`."""
    assigned_fold = F.floor(_uniform_hash("unit_id", seed) * n_folds) + 1
    return df.withColumn("side", F.when(assigned_fold == fold, TEST).otherwise(TRAIN))


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `side` is "train"."""
    return df.filter(F.col("side") == TRAIN)


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `side` is "test"."""
    return df.filter(F.col("side") == TEST)


def sample_rows_by_hash(
    df: DataFrame, n_rows: int, seed: int = SPLIT_SEED + 1
) -> DataFrame:
    """Sample the `n_rows` rows with the smallest `unit_id` hashes. Only the hashes are shuffled."""
    row_hash = F.xxhash64(F.lit(seed), "unit_id")
    smallest_hashes = (
        df.select(row_hash.alias("ticket")).orderBy("ticket").limit(n_rows)
    )
    return df.filter(row_hash <= smallest_hashes.agg(F.max("ticket")).first()[0])


def count_leaked_rows(df: DataFrame, column: str) -> int:
    """Count the test rows whose `column` value also appears in the training split."""
    is_test = F.col("side") == TEST
    groups = df.groupBy(column).agg(
        F.count_if(is_test).alias("n"), F.every(is_test).alias("new")
    )
    return groups.filter("NOT new").agg(F.sum("n")).first()[0] or 0
