"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration maps every node to a representative, the known connected node with the lowest random
priority, and drops edges between merged nodes. The graph shrinks by a constant factor on average,
so even a long chain takes a logarithmic number of iterations. Representatives are chosen from all
nodes reachable within a partition, not just direct neighbours, which saves most of the iterations.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.operators.combine import lookup
from marginkit.sources.scratch import materialize

# Limits memory per task: 32 bytes per edge plus working arrays.
EDGES_PER_TASK = 2_000_000
# Only add tasks to use idle cores if each task gets at least this many edges.
_MIN_EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, the ID of a member node.

    Self-loops are ignored. Each iteration is materialized to shared storage, so losing an executor
    recomputes at most part of one iteration.
    """
    edges = materialize(edges.select("a", "b").where("a != b"))
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    mappings: list[DataFrame] = []
    while num_edges := edges.count():
        num_tasks = max(
            ceil(num_edges / edges_per_task),
            min(num_cores, num_edges // _MIN_EDGES_PER_TASK),
        )
        mappings.append(
            materialize(
                _choose_contraction_targets(
                    edges.repartition(num_tasks), seed=len(mappings)
                )
            )
        )
        if num_tasks == 1:
            # A single task processed all remaining edges, so every component is resolved.
            break
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels_df = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping_df in reversed(mappings):
        target_labels_df = labels_df.withColumnRenamed("node", "target")
        joined_df = lookup(mapping_df, target_labels_df, "target", "left")
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, target) AS component")
        )
    return labels_df


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the lowest-priority `target` reachable within any single partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        local_edges = pa.Table.from_batches(batches)
        priorities = np.concatenate(
            [local_edges["priority_a"], local_edges["priority_b"]]
        )
        _, first_indices, inverse_indices = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([local_edges["a"], local_edges["b"]])[first_indices]
        endpoints = inverse_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "target": nodes[root]})

    # For a fixed seed, xxhash64 is a bijection on 64-bit integers, so priorities never tie.
    def get_priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(node_col).cast("bigint"))

    return (
        edges.withColumns(
            {"priority_a": get_priority("a"), "priority_b": get_priority("b")}
        )
        .mapInArrow(find_local_components, "node bigint, target bigint")
        .groupBy("node")
        .agg(F.min_by("target", get_priority("target")).alias("target"))
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its target, then drop self-loops and deduplicate the edges."""
    return (
        lookup(edges, mapping_df.toDF("a", "target_a"), "a")
        .transform(lookup, mapping_df.toDF("b", "target_b"), "b", like=edges)
        .where("target_a != target_b")
        .selectExpr(
            "least(target_a, target_b) AS a", "greatest(target_a, target_b) AS b"
        )
        .distinct()
    )
