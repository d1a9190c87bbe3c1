"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

Each term's hash casts a weighted vote for or against every bit, so similar texts get fingerprints
that differ in few bits (Charikar, 2002). If the bits are split into blocks, two fingerprints within
radius r differ in at most r blocks. One table is built for each choice of all but r blocks as the
leading blocks, and only fingerprints that match on those blocks are compared (Manku, Jain and
Das Sarma, 2007). Everything is implemented with Spark SQL expressions.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelens.functions.quoting import sql_sum
from profilelens.llm.documents import corpus, split_words
from profilelens.llm.shuffles import salted_join, stage

BITS = 64
MAX_WEIGHT = 16
# The smallest radius with 90% recall of near-duplicates (5-word shingles, similarity of 0.75).
RADIUS = 8
# Produces 45 tables, each keyed by two blocks of six or seven bits.
N_BLOCKS = 10

_HALF_BITS = BITS // 2


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Compute the SimHash `fingerprint` of each `doc_id`.

    Rows with a null id are dropped and duplicate ids count once. Empty input gives empty output.
    """
    return simhash(corpus(docs), ["doc_id"])


def simhash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `keys`, which must be unique, and the 64-bit `fingerprint` of each row's full `text`.

    Terms are the distinct lowercase words. Since short words tend to be common, each is weighted by
    its length, capped at `MAX_WEIGHT`; this keeps fingerprints independent of corpus statistics.
    Ties produce a zero bit, so a null or empty text has fingerprint 0.
    """
    terms = F.array_distinct(split_words(F.lower("text")))
    weighted_hashes = df.select(*keys, F.explode_outer(terms).alias("term")).select(
        *keys,
        F.xxhash64("term").alias("hash"),
        F.least(F.coalesce(F.length("term"), F.lit(0)), F.lit(MAX_WEIGHT)).alias(
            "weight"
        ),
    )
    # Each sum packs the counters for two bits, one per half. No text is long enough to overflow one.
    pair_mask = 1 + (1 << _HALF_BITS)
    sums = [
        f"sum((shiftright(hash, {n}) & {pair_mask}) * weight) AS for_{n}"
        for n in range(_HALF_BITS)
    ]
    bit_weights = [f"for_{n} & {(1 << _HALF_BITS) - 1}" for n in range(_HALF_BITS)]
    bit_weights += [f"shiftright(for_{n}, {_HALF_BITS})" for n in range(_HALF_BITS)]
    bits = [
        f"if(2 * ({weight}) > weights, shiftleft(1L, {n}), 0L)"
        for n, weight in enumerate(bit_weights)
    ]
    totals = weighted_hashes.groupBy(*keys).agg(
        F.sum("weight").alias("weights"), *map(F.expr, sums)
    )
    return totals.select(*keys, F.expr(sql_sum(bits)).alias("fingerprint"))


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def count_neighbours(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    n_blocks: int = N_BLOCKS,
    tile_size: int = 1_024,
) -> DataFrame:
    """Add neighbour statistics to a materialized DataFrame of `doc_id` and `fingerprint`.

    `n_near` is the number of other documents within the radius, and `first_near_id` is the smallest
    id among them and the document itself. Using more blocks creates more tables, but fewer
    false-positive candidates in each.
    """
    groups = _group_by_fingerprint(fingerprints)
    n_docs = F.aggregate("near.n_docs", F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    neighbours = _find_near_fingerprints(groups, radius, n_blocks, tile_size).select(
        "fingerprint",
        n_docs.alias("n_docs"),
        F.array_min("near.first_id").alias("first_id"),
    )
    totals = (
        groups.unionByName(neighbours)
        .groupBy("fingerprint")
        .agg(
            (F.sum("n_docs") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )
    )
    group_sizes = groups.withColumnRenamed("n_docs", "n_rows")
    return salted_join(
        fingerprints, totals, "fingerprint", ["doc_id"], counts=group_sizes
    )


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    n_blocks: int = N_BLOCKS,
    tile_size: int = 1_024,
) -> DataFrame:
    """Return pairs of distinct fingerprints within the radius as `doc_id`, `other_id`, `distance`.

    Each fingerprint is represented by its smallest document id, and `doc_id` < `other_id`.
    """
    neighbours = _find_near_fingerprints(
        _group_by_fingerprint(fingerprints), radius, n_blocks, tile_size
    )
    return (
        neighbours.withColumn("other", F.explode("near"))
        .select(
            F.col("first_id").alias("doc_id"),
            F.col("other.first_id").alias("other_id"),
            hamming_distance(F.col("fingerprint"), F.col("other.fingerprint")).alias(
                "distance"
            ),
        )
        .filter(F.col("doc_id") < F.col("other_id"))
    )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    aggregations = F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id")
    return stage(fingerprints.groupBy("fingerprint").agg(*aggregations))


def _block_table_masks(radius: int, n_blocks: int) -> Column:
    """Build each table's bit masks for its `leading` blocks and its skipped (`passed`) blocks.

    To avoid duplicates, a pair is assigned to the first table it collides in: the one where it
    differs in every skipped block.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {BITS}"
        )

    def build_mask(*blocks: int) -> Column:
        bits = sum(1 << bit for bit in range(BITS) if bit * n_blocks // BITS in blocks)
        return F.lit(bits - (bits >> (BITS - 1) << BITS)).cast("bigint")

    def build_table_masks(leading: tuple[int, ...]) -> Column:
        skipped = [
            build_mask(block) for block in range(max(leading)) if block not in leading
        ]
        skipped_array = F.array(*skipped).cast("array<bigint>")
        return F.struct(
            build_mask(*leading).alias("leading"), skipped_array.alias("passed")
        )

    return F.array(
        *map(build_table_masks, combinations(range(n_blocks), n_blocks - radius))
    )


def _find_near_fingerprints(
    groups: DataFrame, radius: int, n_blocks: int, tile_size: int
) -> DataFrame:
    """Return fingerprint groups with their neighbours listed in `near`.

    A group may span several rows, but each of its neighbours appears in exactly one of them. Large
    buckets are split into tiles so that each pair of tiles can be compared in a separate task.
    """
    tables = _block_table_masks(radius, n_blocks)
    fingerprint = F.col("fingerprint")
    entries = groups.select(
        "*", F.posexplode(tables["leading"]).alias("table", "mask")
    ).select(
        *groups.columns,
        "table",
        F.xxhash64("table", fingerprint.bitwiseAND(F.col("mask"))).alias("bucket"),
    )
    bucket_sizes = stage(
        entries.groupBy("bucket").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    tiles = stage(
        salted_join(
            entries, bucket_sizes, "bucket", ["fingerprint"], counts=bucket_sizes
        )
        .withColumn("n_tiles", F.ceil(F.col("n_rows") / tile_size))
        .groupBy(
            "bucket",
            "table",
            "n_tiles",
            F.pmod(F.hash(fingerprint), "n_tiles").alias("tile"),
        )
        .agg(F.collect_list(F.struct(*groups.columns)).alias("members"))
    )
    left_tiles = tiles.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    right_tiles = left_tiles.selectExpr(
        "bucket", "table", "partner AS tile", "tile AS partner", "members AS others"
    )

    def is_near(other: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(other["fingerprint"])
        table = tables[F.col("table")]
        return (
            (F.bit_count(diff_bits) <= radius)
            & (diff_bits != 0)
            & (diff_bits.bitwiseAND(table["leading"]) == 0)
            & F.forall(table["passed"], lambda block: diff_bits.bitwiseAND(block) != 0)
        )

    # Emit the list from a generator so that Spark does not recompute it for the filter below.
    near = F.explode(F.array(F.filter("others", is_near))).alias("near")
    return (
        left_tiles.join(right_tiles, ["bucket", "table", "tile", "partner"])
        .select("table", "others", F.inline("members"))
        .select("fingerprint", "first_id", near)
        .filter(F.size("near") > 0)
    )
