"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

A pair is a candidate if its prefixes (see `shingle_sets`) share the required number of shingles,
early enough in both sets to reach the threshold. Each candidate is verified against the full sets.

A large cluster of near-duplicates has far more edges than are needed to connect it. When computing
components, documents in long prefix posting lists are therefore first verified against a few hub
documents from those lists. The join then skips only the pairs that are already connected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelens.llm.components import connected_components
from profilelens.llm.documents import corpus
from profilelens.llm.shingle_sets import build_ordered_sets, profile_shingle_sets
from profilelens.llm.shuffles import salted_join, stage

_HUBS_PER_DOCUMENT = 2


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a similarity self-join.

    Documents with identical shingle sets are deduplicated: `copies` maps each duplicate `doc_id` to
    the minimum id in its group, `other_id`. Only that representative is kept in `sets` for the join.
    """

    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame
    min_percent: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_percent: int = 75,
        width: int = 5,
        max_matches: int = 4,
    ) -> "JaccardJoin":
        """Prepare a join that matches documents with Jaccard similarity of at least `min_percent`.

        Text is split on whitespace and ASCII-lowercased. Each set holds the distinct `width`-word
        shingles of the full text; a shorter text is a single shingle. Null or blank text has an
        empty set and matches nothing. Rows with null ids are dropped, rows are deduplicated by id,
        and empty input produces empty output.
        """
        if not 0 < min_percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")
        texts = corpus(docs)
        profiles = profile_shingle_sets(texts, width)
        non_empty = profiles.filter("n_shingles > 0").select("doc_id", "digest")
        duplicate_groups = stage(
            non_empty.groupBy("digest")
            .agg(F.count("*").alias("n_rows"), F.min("doc_id").alias("other_id"))
            .filter("n_rows > 1")
        )
        members = salted_join(
            non_empty, duplicate_groups, "digest", ["doc_id"], counts=duplicate_groups
        )
        duplicates = stage(
            members.filter("doc_id > other_id").select("doc_id", "other_id")
        )
        sets = build_ordered_sets(texts, profiles, width, min_percent, max_matches)
        sizes = profiles.select("doc_id", "n_shingles")
        return cls(
            sizes,
            duplicates,
            stage(sets.join(duplicates, "doc_id", "left_anti")),
            min_percent,
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as `doc_id` < `other_id`, with `jaccard`."""
        return self._verified(
            self._candidates(self.sets.withColumn("class", F.col("doc_id")))
        )

    def components(self, hub_threshold: int = 16) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id`, its component's minimum id.

        Hubs are tried for prefix posting lists with more than `hub_threshold` documents. The
        threshold affects only performance, not the result.
        """
        hub_components = self._around_hubs(hub_threshold)
        labelled_sets = self.sets.join(hub_components, "doc_id", "left").withColumn(
            "class", _component_id()
        )
        edges = self._verified(self._candidates(labelled_sets)).drop("jaccard")
        known_edges = self.copies.unionByName(
            hub_components.withColumnRenamed("component_id", "other_id")
        )
        components = connected_components(edges.unionByName(known_edges))
        return self.sizes.join(components, "doc_id", "left").withColumn(
            "component_id", _component_id()
        )

    def _around_hubs(self, hub_threshold: int) -> DataFrame:
        """Return the components formed by matching documents against their most frequent hubs.

        The original in a near-duplicate cluster has the fewest rare shingles before a common one
        and the most shingles after it, so each posting list selects the best document by each of
        these measures as a hub.
        """
        postings = _build_prefix_postings(self.sets)
        before = (F.col("size") - F.col("room")).alias("a")
        after = (-F.col("room")).alias("b")
        sort_keys = F.struct(before, after, "doc_id"), F.struct(after, before, "doc_id")
        hubs = F.array(*(F.min(sort_key)["doc_id"] for sort_key in sort_keys))
        frequent_shingles = stage(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("n_rows"), hubs.alias("hubs"))
            .filter(F.col("n_rows") > hub_threshold)
        )
        if frequent_shingles.isEmpty():
            return self.copies.limit(0).toDF("doc_id", "component_id")
        rank_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "other_id")
        candidates = (
            salted_join(
                postings,
                frequent_shingles,
                "shingle",
                ["doc_id"],
                counts=frequent_shingles,
            )
            .select("doc_id", F.explode("hubs").alias("other_id"))
            .filter("doc_id != other_id")
            .groupBy("doc_id", "other_id")
            .count()
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= _HUBS_PER_DOCUMENT)
        )
        return connected_components(self._verified(candidates))

    def _candidates(self, labelled_sets: DataFrame) -> DataFrame:
        """Return the cross-class pairs that pass the multi-match prefix filter.

        In each posting list, only documents outside the largest class go on the probe side.
        """
        postings = stage(_build_prefix_postings(labelled_sets, "n_matches", "class"))
        cross_class_shingles = stage(
            postings.groupBy("shingle", "class")
            .count()
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("n_rows"),
                F.max(F.struct("count", "class")).alias("largest"),
            )
            .filter(F.col("n_rows") > F.col("largest.count"))
        )
        candidate_postings = stage(
            salted_join(
                postings,
                cross_class_shingles,
                "shingle",
                ["doc_id"],
                counts=cross_class_shingles,
            ).select(
                *postings.columns,
                (F.col("class") != F.col("largest.class")).alias("probes"),
            )
        )
        probes = candidate_postings.filter("probes").select(
            "shingle", F.struct("*").alias("probe")
        )
        n_matches = F.least("n_matches", "probe.n_matches")
        max_overlap = F.least("room", "probe.room")
        total_size = F.col("size") + F.col("probe.size")
        return (
            salted_join(
                candidate_postings,
                probes,
                "shingle",
                ["doc_id"],
                counts=cross_class_shingles,
            )
            .filter("class != probe.class AND (NOT probes OR doc_id < probe.doc_id)")
            .filter(
                self._suffices(
                    F.least("size", "probe.size", max_overlap + n_matches - 1),
                    total_size,
                )
            )
            .groupBy(*_order_pair("doc_id", "probe.doc_id"))
            .agg(
                (F.count("*") >= F.min(n_matches)).alias("has_matches"),
                F.bool_or(self._suffices(max_overlap, total_size)).alias(
                    "starts_in_time"
                ),
            )
            .filter("has_matches AND starts_in_time")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        id_cols = ("doc_id", "other_id")
        joined = pairs = stage(candidates.select(*_order_pair(*id_cols)))
        for join_key, other_key in (id_cols, id_cols[::-1]):
            sets = self.sets.select(
                F.col("doc_id").alias(join_key),
                F.struct("size", "shared").alias(f"{join_key}_set"),
            )
            counts = pairs.groupBy(join_key).agg(F.count("*").alias("n_rows"))
            joined = salted_join(joined, sets, join_key, [other_key], counts=counts)
        # Emit the overlap through a generator (explode) so the filter does not recompute it.
        overlap = F.size(F.array_intersect("doc_id_set.shared", "other_id_set.shared"))
        total_size = F.col("doc_id_set.size") + F.col("other_id_set.size")
        return (
            joined.withColumn("overlap", F.explode(F.array(overlap)))
            .filter(self._suffices(F.col("overlap"), total_size))
            .select(
                *id_cols,
                (F.col("overlap") / (total_size - F.col("overlap"))).alias("jaccard"),
            )
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether `overlap` meets the threshold for sets whose sizes sum to `total_size`."""
        return 100 * overlap.cast("bigint") >= self.min_percent * (total_size - overlap)


def _build_prefix_postings(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per prefix `shingle`, with the maximum overlap from there on as `room`."""
    prefix = F.posexplode(F.slice("shared", 1, "prefix_length")).alias(
        "position", "shingle"
    )
    columns = ("doc_id", "size", *extra_cols)
    return (
        sets.withColumn("n_shared", F.size("shared"))
        .select(*columns, "n_shared", prefix)
        .select(
            *columns, "shingle", (F.col("n_shared") - F.col("position")).alias("room")
        )
    )


def _order_pair(left_col: str, right_col: str) -> tuple[Column, Column]:
    return F.least(left_col, right_col).alias("doc_id"), F.greatest(
        left_col, right_col
    ).alias("other_id")


def _component_id() -> Column:
    return F.coalesce("component_id", "doc_id")
