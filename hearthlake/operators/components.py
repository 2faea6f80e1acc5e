"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each step merges every node into its leader: the node with the lowest pseudo-random priority that
it is known to be connected to. This is expected to eliminate at least a quarter of the non-isolated
nodes, regardless of graph diameter, so the number of steps is logarithmic. Each step is
materialized to shared storage.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, min_by

from hearthlake.operators.joins import null_safe_join
from hearthlake.session import materialize

# Arrow batches buffered per task: a million edges at Spark's default batch size.
_BATCHES_AT_ONCE = 100


def connected_components(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`, the minimum node id in each node's component, and `component_size`.

    `nodes` must be unique on the bigint column `id_col`. `edges` holds undirected edges between
    those ids in the columns `one` and `other`.
    """
    leader_maps = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, step=len(leader_maps)))
        leader_maps.append(leaders)
        edges = _deduplicate_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "one", leaders), "other", leaders
            )
        )
    if not leader_maps:
        return nodes.withColumns(
            {"component": col(id_col), "component_size": expr("1L")}
        )

    # Later mappings are smaller, so composing them in reverse joins the largest only once.
    roots = leader_maps.pop()
    while leader_maps:
        roots = materialize(_replace_with_leaders(leader_maps.pop(), "leader", roots))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    labels = null_safe_join(roots, components, ["leader"]).drop("leader")
    return (
        nodes.join(labels.withColumnRenamed("node", id_col), id_col, "left")
        .withColumn("component", coalesce("component", id_col))
        .fillna({"component_size": 1})
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    return materialize(edges.where("one <> other").select(*endpoints).distinct())


def _replace_with_leaders(
    df: DataFrame, col_name: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node id in `col_name` with its leader, if it has one."""
    mapping = leaders.select(
        col("node").alias(col_name), col("leader").alias("moves_to")
    )
    joined = null_safe_join(df, mapping, [col_name], "left")
    return joined.withColumn(col_name, coalesce("moves_to", col_name)).drop("moves_to")


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Choose each node's leader: the partition-local candidate with the lowest priority value."""

    def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
            pairs = [np.column_stack([batch["one"], batch["other"]]) for batch in chunk]
            yield find_local_components(np.concatenate(pairs).ravel())

    def find_local_components(endpoints: np.ndarray) -> pa.RecordBatch:
        """Find components within a chunk of edges, so a step merges more than direct neighbours."""
        # The hash is bijective on 64-bit integers, so indexing by priority causes no collisions.
        priorities, first_indices, node_indices = np.unique(
            pd.util.hash_array(endpoints + step).view("int64"),
            return_index=True,
            return_inverse=True,
        )
        local_edges = node_indices.reshape(-1, 2)
        root = np.arange(len(priorities))
        while len(local_edges):
            np.minimum.at(root, local_edges.max(axis=1), local_edges.min(axis=1))
            while (root[root] != root).any():
                root = root[root]
            local_edges = root[local_edges]
            local_edges = local_edges[local_edges[:, 0] != local_edges[:, 1]]
        node_ids = endpoints[first_indices]
        return pa.record_batch(
            {"node": node_ids, "leader": node_ids[root], "priority": priorities[root]}
        )

    candidates = edges.mapInArrow(
        propose_leaders, "node bigint, leader bigint, priority bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "priority").alias("leader"))
