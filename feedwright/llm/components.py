"""Connected components by iterative contraction. The number of edges a task holds in memory is bounded for any graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from feedwright.llm.columns import materialize
from feedwright.operators.skew import salted_left_join
from feedwright.session import scratch_tables

MAX_EDGES_PER_BATCH = 1_000_000


def label_components(
    nodes: DataFrame, edges: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Return ``nodes`` with a ``component`` id that two nodes share if and only if ``edges`` connect them.

    ``nodes`` has a long column ``node``, and ``edges`` has the endpoint columns ``a`` and ``b``. In each iteration,
    tasks contract their local edges to stars, every node is mapped to its smallest star centre, and the remaining edges
    between centres feed the next iteration. Nodes are ordered by a one-to-one hash, so even a long chain shrinks by a
    constant fraction in every iteration.
    """
    remaining_edges = edges.select(xxhash64("a").alias("a"), xxhash64("b").alias("b"))
    mappings = []
    with scratch_tables(nodes.sparkSession) as checkpoint:
        while not mappings or not remaining_edges.isEmpty():
            stars = checkpoint(
                remaining_edges.mapInArrow(
                    lambda batches: _contract_to_stars(batches, links_at_once),
                    "a long, b long",
                )
            )
            mapping = checkpoint(
                stars.groupBy(col("a").alias("source")).agg(F.min("b").alias("target"))
            )
            mappings.append(mapping)
            # A task emits each node as a leaf only once, so the join key "a" is not skewed.
            centre_edges = stars.join(mapping.toDF("a", "target"), "a").select(
                col("target").alias("a"), "b"
            )
            remaining_edges = checkpoint(
                _remap_nodes(centre_edges, "b", mapping)
                .filter(col("a") != col("b"))
                .distinct()
            )
        final_mapping = mappings.pop()
        for mapping in reversed(mappings):
            final_mapping = checkpoint(_compose_mappings(mapping, final_mapping))
        return materialize(
            _remap_nodes(
                nodes.withColumn("component", xxhash64("node")),
                "component",
                final_mapping,
            ),
            "components",
        )


def link_to_min_node(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node ``a`` to the smallest node ``b`` in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[leaves], "b": nodes[root[leaves]]})


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``mapping``, leaving unmapped nodes unchanged."""
    joined = salted_left_join(
        df,
        mapping.select(col("source").alias(column), col("target").alias("moved_to")),
        column,
    )
    return joined.withColumn(column, coalesce("moved_to", column)).drop("moved_to")


def _compose_mappings(mapping: DataFrame, later_mapping: DataFrame) -> DataFrame:
    """Return a single mapping equivalent to applying ``mapping`` and then ``later_mapping``."""
    return _remap_nodes(mapping, "target", later_mapping).unionByName(
        later_mapping.join(mapping, "source", "left_anti")
    )


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    def contract(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return link_to_min_node(
            *(column.to_numpy() for column in pa.concat_batches(edge_batches).columns)
        )

    buffer, edge_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, links_at_once):
            buffer.append(batch[start : start + links_at_once])
            edge_count += buffer[-1].num_rows
            if edge_count >= links_at_once:
                yield contract(buffer)
                buffer, edge_count = [], 0
    if buffer:
        yield contract(buffer)
