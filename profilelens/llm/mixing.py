"""Corpus sampling that jointly matches target token shares by topic, language and source.

Tokens are counted per (topic, language, source) cell. Iterative proportional fitting (raking) then
rescales the cell weights to match each margin's targets in turn until they converge. Each document
is sampled according to its cell's weight. Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelens.functions.quoting import string_array
from profilelens.llm.documents import (
    corpus,
    bind_once,
    deterministic_uniform,
    split_words,
)
from profilelens.llm.shuffles import (
    lookup_join,
    num_partitions_for,
    stage,
    total,
    null_safe_hash_key,
)

# Margins are raked in this order, so the last one is matched most closely if targets conflict.
MARGINS = ("topic", "lang", "source")

_CELLS_PER_TASK = 500_000
_MAX_WEIGHT = 1e9


def keyword_topic(words: Column, n_topics: int = 8, min_bytes: int = 6) -> Column:
    """Return a proxy topic label: the hash bucket of the text's most frequent long word.

    Ties are broken by lowest hash. The topic is null if no word has at least `min_bytes` bytes.
    """

    def update_state(acc: Column, word: Column) -> Column:
        run_length = F.when(word == acc["word"], acc["run"] + 1).otherwise(1)
        return make_state(
            word,
            run_length,
            F.when(run_length > acc["best_run"], word).otherwise(acc["best"]),
            F.greatest(run_length, acc["best_run"]),
        )

    def make_state(*values: Column) -> Column:
        names = ("word", "run", "best", "best_run")
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    def find_most_frequent(sorted_hashes: Column) -> Column:
        duplicates = F.filter(
            sorted_hashes, lambda word, i: word == F.get(sorted_hashes, i - 1)
        )
        initial = F.get(sorted_hashes, 0), F.lit(0)
        return F.aggregate(duplicates, make_state(*initial, *initial), update_state)[
            "best"
        ]

    long_words = F.filter(words, lambda word: F.octet_length(word) >= min_bytes)
    hashes = F.sort_array(F.transform(long_words, lambda word: F.xxhash64(word)))
    return F.pmod(bind_once(hashes, find_most_frequent), F.lit(n_topics))


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str | None, float]] | None = None,
    token_share: float = 0.5,
    exponent: float = 0.5,
    topic: Column | None = None,
    n_tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return each `doc_id` with its `MARGINS`, `n_tokens`, `probability` and `sampled` flag.

    The expected sample size is `token_share` of all tokens. `targets` maps each margin's values to
    relative weights, and unlisted values get zero. For a margin without targets, each value is
    weighted by its token count raised to `exponent`, which upweights rare values.
    `topic` defaults to `keyword_topic` and `n_tokens` to the word count. Raking stops when a sweep
    reallocates less than `tolerance` of the sample's tokens.

    Sampling is without replacement. A value with too few tokens to meet its target is included in
    full, and when a cell is exhausted, other cells with the same value cover the shortfall.

    A null topic, language or source is treated as a regular value. Null or empty texts have no
    tokens and get their cell's probability. Duplicate texts also do, and are sampled independently.
    Rows with a null id are dropped, ids are deduplicated, and empty input gives an empty result.
    """
    targets = targets or {}
    if unknown := set(targets) - set(MARGINS):
        raise ValueError(f"there is no margin {', '.join(sorted(unknown))}")
    doc_cells = stage(_assign_cells(docs, topic=topic, n_tokens=n_tokens))
    keys = [null_safe_hash_key(margin).alias(f"{margin}_key") for margin in MARGINS]
    cells = stage(
        doc_cells.groupBy("cell", *keys).agg(F.sum("n_tokens").alias("tokens"))
    )
    fitter = _RakingFitter(cells.count(), token_share * total(cells, "tokens"))

    weighted_cells = cells.withColumn("weight", F.lit(float(token_share)))
    for margin in MARGINS:
        weighted_cells = fitter.with_goals(
            weighted_cells, doc_cells, margin, targets.get(margin), exponent
        )
    fitted_cells = fitter.converged(weighted_cells, tolerance, max_sweeps)
    probabilities = fitted_cells.select(
        "cell", _sampling_probability().alias("probability")
    )
    return lookup_join(doc_cells, probabilities, "cell", fitter.n_cells).select(
        "doc_id",
        *MARGINS,
        "n_tokens",
        "probability",
        (deterministic_uniform(seed) < F.col("probability")).alias("sampled"),
    )


def _assign_cells(docs: DataFrame, **overrides: Column | None) -> DataFrame:
    """Return each document's `MARGINS` as strings, its `n_tokens` and its `cell` key."""
    defaults = {"topic": keyword_topic(F.col("words")), "n_tokens": F.size("words")}
    override_cols = [
        column.alias(name) for name, column in overrides.items() if column is not None
    ]
    n_tokens = F.greatest("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens")
    return (
        corpus(docs, "lang", "source", *override_cols)
        .withColumn("words", split_words("text"))
        .withColumns(
            {
                name: defaults[name]
                for name, column in overrides.items()
                if column is None
            }
        )
        .select(
            "doc_id", *(F.col(margin).cast("string") for margin in MARGINS), n_tokens
        )
        .withColumn("cell", null_safe_hash_key(*MARGINS))
    )


def _margin_weight(margin: str, weights: Mapping[str | None, float]) -> Column:
    non_null_weights = {
        value: float(weight) for value, weight in weights.items() if value is not None
    }
    weight_map = F.map_from_arrays(
        string_array(non_null_weights),
        F.lit([*non_null_weights.values()]).cast("array<double>"),
    )
    mapped_weight = F.coalesce(F.try_element_at(weight_map, margin), F.lit(0.0))
    return F.when(F.isnull(margin), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


class _RakingFitter:
    """Fits the weights of `n_cells` cells to a token `budget` by iterative proportional fitting."""

    def __init__(self, n_cells: int, budget: float):
        self.n_cells, self.budget = n_cells, budget

    def with_goals(
        self,
        cells: DataFrame,
        doc_cells: DataFrame,
        margin: str,
        weights: Mapping[str | None, float] | None,
        exponent: float,
    ) -> DataFrame:
        """Add the target token count for each cell's value of `margin`."""
        target_weight = (
            F.pow("tokens", exponent)
            if weights is None
            else _margin_weight(margin, weights)
        )
        marginals = doc_cells.groupBy(margin).agg(F.sum("n_tokens").alias("tokens"))
        marginals = stage(self._compact(marginals.withColumn("wanted", target_weight)))
        target_tokens = F.least(
            F.col("wanted") * (self.budget / (total(marginals, "wanted") or 1)),
            "tokens",
        )
        targets = marginals.select(null_safe_hash_key(margin), target_tokens).toDF(
            f"{margin}_key", f"{margin}_goal"
        )
        return self._look_up(cells, targets, margin)

    def converged(
        self, cells: DataFrame, tolerance: float, max_sweeps: int
    ) -> DataFrame:
        """Rake the cell weights over all margins until they converge or `max_sweeps` is reached."""
        cells = stage(self._compact(cells))
        for _ in range(max_sweeps):
            updated_cells = self._compact(cells).withColumn(
                "before", _sampling_probability()
            )
            for margin in MARGINS:
                updated_cells = self._scaled(updated_cells, margin)
            cells = stage(updated_cells)
            token_delta = total(
                cells,
                F.abs(_sampling_probability() - F.col("before")) * F.col("tokens"),
            )
            if token_delta <= tolerance * self.budget:
                break
        return cells

    def _scaled(self, cells: DataFrame, margin: str) -> DataFrame:
        expected = F.sum(_sampling_probability() * F.col("tokens")).alias("expected")
        factor = F.coalesce(F.try_divide(f"{margin}_goal", "expected"), F.lit(1.0))
        return (
            self._look_up(cells, cells.groupBy(f"{margin}_key").agg(expected), margin)
            .withColumn("weight", F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT)))
            .drop("expected")
        )

    def _look_up(self, cells: DataFrame, lookup: DataFrame, margin: str) -> DataFrame:
        return lookup_join(
            cells, lookup, f"{margin}_key", self.n_cells, spread_by="cell"
        )

    def _compact(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(num_partitions_for(self.n_cells, _CELLS_PER_TASK))
