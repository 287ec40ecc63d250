"""PageRank and connected components over edge tables."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from mealmill.operators.skew import skew_join
from mealmill.sources.scratch import materialize
from mealmill.sources.sizing import join_hint

ITERATIONS_PER_CHECKPOINT = 4
BATCHES_PER_CONTRACTION = 200

_SINK_POOL_ID = -1


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the ``in_degree``, ``out_degree`` and PageRank ``score`` per ``node`` from ``source``-``target`` edges.

    Duplicate edges add weight. A sink (a node with no outgoing edges) distributes its score uniformly to all nodes.
    """
    weighted_edges = materialize(
        edges.groupBy("source", "target").agg(count("*").alias("votes"))
    )
    endpoints = weighted_edges.selectExpr(
        "stack(2, source, 0L, votes, target, votes, 0L) AS (node, received, given)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("received").alias("in_degree"), F.sum("given").alias("out_degree")
    )
    nodes = materialize(degrees.withColumn("id", monotonically_increasing_id()))
    node_count, sink_count = nodes.selectExpr(
        "count(*)", "count_if(out_degree = 0)"
    ).first()
    uniform_prob = 1 / max(node_count, 1)

    transitions = _build_transitions(weighted_edges, nodes, uniform_prob)
    initial_score = when(
        col("id") == _SINK_POOL_ID, sink_count * uniform_prob
    ).otherwise(uniform_prob)
    scores = transitions.select("id").distinct().withColumn("score", initial_score)
    new_score = ((1 - damping) * initial_score + damping * col("received")).alias(
        "score"
    )
    join_strategy = join_hint(nodes)
    for iteration in range(1, iterations + 1):
        contributions = skew_join(
            transitions, scores.hint(join_strategy), "id"
        ).selectExpr("target_id AS id", "score * share AS part")
        scores = (
            contributions.groupBy("id")
            .agg(F.sum("part").alias("received"))
            .select("id", new_score)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").drop("id")


def _build_transitions(
    weighted_edges: DataFrame, nodes: DataFrame, uniform_prob: float
) -> DataFrame:
    """Build the transition probabilities (``share``) from node ``id`` to ``target_id``.

    A virtual node, the sink pool, receives a copy of every contribution to a sink and redistributes it to all nodes.
    Its score always equals the total sink score, so iterations need no separate action to compute that total.
    """
    sources = nodes.selectExpr("node AS source", "id", "out_degree")
    targets = nodes.selectExpr(
        "node AS target",
        f"if(out_degree = 0, array(id, {_SINK_POOL_ID}), array(id)) AS receivers",
    )
    target_id = explode("receivers").alias("target_id")
    indexed_edges = skew_join(
        skew_join(weighted_edges, sources, "source"), targets, "target"
    )
    edge_transitions = indexed_edges.select(
        "id", target_id, expr("votes / out_degree AS share")
    )
    pool_transitions = targets.select(
        lit(_SINK_POOL_ID).alias("id"), target_id, lit(uniform_prob).alias("share")
    )
    return materialize(edge_transitions.unionByName(pool_transitions))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest ID in its component. Root nodes have no row of their own.

    ``edges`` must have two bigint columns. Uses the large-star/small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which converges in few iterations even for long chains. Before each
    iteration, every task also contracts the subgraph in its own partition.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = materialize(
            edges.hint("rebalance", "root").mapInArrow(
                _contract_edges, "node bigint, root bigint"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS is_open"))
        .where("is_open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its neighborhood minimum. Edges point from larger to smaller IDs."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return (
        skew_join(edges, min_neighbors, "root")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    star_edges = skew_join(edges, min_neighbors, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return star_edges.distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into a star forest with the same connectivity, using union-find."""
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        table = pa.Table.from_batches(chunk)
        node_ids, endpoint_indices = np.unique(
            np.concatenate([table["node"], table["root"]]), return_inverse=True
        )
        left, right = np.split(endpoint_indices, 2)
        parent = np.arange(len(node_ids))
        while (parent[left] != parent[right]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[left], parent[right]),
                np.minimum(parent[left], parent[right]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_leaf = node_ids[parent] != node_ids
        yield pa.record_batch(
            {"node": node_ids[is_leaf], "root": node_ids[parent[is_leaf]]}
        )
