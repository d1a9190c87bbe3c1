"""Distributed connected components for arbitrary graphs, using hooking and pointer jumping."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.llm.shuffles import num_partitions_for, salted_join, stage

_EDGES_SCHEMA = "high bigint, low bigint"


def connected_components(pairs: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each `doc_id` to its `component_id`, given edges between `doc_id` and `other_id`.

    The component id is the minimum id in the component. That root document gets no output row.

    In each iteration, every task first contracts its local edges into stars, `edges_per_task` at a
    time. Globally, each node then takes its minimum neighbour as its parent and jumps to its
    grandparent, and all other edges are redirected to their endpoints' parents, so even long chains
    converge in few iterations (Liu and Tarjan, 2019). The loop ends when only disjoint stars remain.
    """
    edges = _canonicalize_edges(pairs, "doc_id", "other_id")
    while True:
        coalesced = edges.coalesce(num_partitions_for(edges.count(), edges_per_task))
        edges = stage(
            coalesced.mapInArrow(
                partial(_contract_edges, edges_per_task), _EDGES_SCHEMA
            )
        )
        endpoints = edges.selectExpr(
            "stack(2, high, low, low, CAST(NULL AS bigint)) AS (node, lower)"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("lower").alias("parent"),
            F.count("lower").alias("as_high"),
            F.count_if(F.isnull("lower")).alias("as_low"),
        )
        if not nodes.filter("as_high > 0 AND as_high + as_low > 1").count():
            return edges.selectExpr("high AS doc_id", "low AS component_id")

        nodes = stage(nodes)
        for join_key, other_key in (("high", "low"), ("low", "high")):
            parents = nodes.selectExpr(
                f"node AS {join_key}", f"nvl(parent, node) AS above_{join_key}"
            )
            counts = nodes.selectExpr(f"node AS {join_key}", f"as_{join_key} AS n_rows")
            edges = salted_join(edges, parents, join_key, [other_key], counts=counts)
        redirected = edges.withColumn(
            "moving", F.expr("if(low = above_high, high, above_high)")
        )
        edges = _canonicalize_edges(redirected, "moving", "above_low")


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return stage(ordered.filter("high > low").distinct())


def _contract_edges(
    max_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(
            np.column_stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        )
        if sum(map(len, buffer)) >= max_edges:
            yield _to_star_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    leaves = np.flatnonzero(roots < np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[leaves], "low": nodes[roots[leaves]]})
