"""PageRank and connected components, implemented as joins and aggregations over an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.relational import collect_scalar, union_by_name
from corkboard.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    explode_salts,
    join_spread,
    compute_salt,
    salt_bucket_count,
)
from corkboard.session import cached, materialize, task_count

# Minimum and maximum number of edges per task.
EDGES_PER_TASK = (20_000, 2_000_000)

_SALTED_JOIN_KEYS = ["source", "lane"]


def _build_transitions(
    edges: DataFrame, source_stats: DataFrame, links_per_lane: int
) -> DataFrame:
    """Compute each edge's ``share`` of its source's weight, partitioned and sorted for the per-iteration join.

    Edges of high-degree nodes are salted (``lane``). A zero-weight self-loop on each source node
    carries its salt bucket count from one iteration to the next.
    """
    normalized_edges = join_spread(
        edges, source_stats, ["source"], F.col("degree"), "target", links_per_lane
    ).select(
        "source",
        compute_salt("target", F.col("lanes")).alias("lane"),
        "target",
        (F.col("weight") / F.col("total")).alias("share"),
        F.lit(1).alias("target_lanes"),
    )
    self_loops = source_stats.selectExpr(
        "source", "0 AS lane", "source AS target", "0 AS share", "lanes AS target_lanes"
    )
    num_partitions = task_count(
        edges.sparkSession,
        collect_scalar(source_stats, F.sum("degree")) or 0,
        *EDGES_PER_TASK,
    )
    return (
        materialize(normalized_edges.unionByName(self_loops))
        .repartition(num_partitions, *_SALTED_JOIN_KEYS)
        .sortWithinPartitions(*_SALTED_JOIN_KEYS)
    )


def _propagate_mass(
    edges: DataFrame, max_steps: int, damping: float, links_per_lane: int
) -> DataFrame:
    """Compute the ``mass`` that reaches each ``node`` after 1, 2, ... ``steps``, starting from 1 per node.

    The edges are shuffled once and cached, so each iteration only shuffles the mass values.
    """
    source_stats = materialize(
        edges.groupBy("source")
        .agg(F.sum("weight").alias("total"), F.count("*").alias("degree"))
        .withColumn("lanes", salt_bucket_count(F.col("degree"), links_per_lane))
    )
    message_cols = [
        F.col("node").alias("source"),
        explode_salts(F.col("lanes")).alias("lane"),
        "mass",
    ]
    agg_exprs = [
        (damping * F.sum(F.col("share") * F.col("mass"))).alias("mass"),
        F.max("target_lanes").alias("lanes"),
    ]
    node_mass = source_stats.select(
        F.col("source").alias("node"), F.lit(1.0).alias("mass"), "lanes"
    )
    step_results = []
    with cached(_build_transitions(edges, source_stats, links_per_lane)) as transitions:
        for step in range(1, max_steps + 1):
            contributions = transitions.join(
                node_mass.select(*message_cols).hint("merge"), _SALTED_JOIN_KEYS
            )
            node_mass = materialize(
                contributions.groupBy(F.col("target").alias("node")).agg(*agg_exprs)
            )
            step_results.append(
                node_mass.select("node", F.lit(step).alias("steps"), "mass")
            )
    return union_by_name(step_results).filter(F.col("mass") > 0)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Add a PageRank ``score`` to each ``node``, given ``edges`` with ``source``, ``target`` and ``weight``.

    Dangling nodes distribute their score uniformly. Each iteration therefore gives every node the same
    base score, chosen so that the scores sum to 1, and later iterations propagate it along the edges.
    The final score is the last base score plus the damped contributions of all earlier ones.
    """
    propagated_mass = _propagate_mass(edges, iterations, damping, links_per_lane)
    mass_by_step = dict(
        propagated_mass.groupBy("steps").agg(F.sum("mass")).take(iterations)
    )
    node_count = max(nodes.count(), 1)
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        total_inflow = sum(
            base * mass_by_step.get(step, 0.0)
            for step, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - total_inflow) / node_count)
    inflows = propagated_mass.groupBy("node").agg(
        F.sum(F.col("mass") * F.get(F.lit(base_scores), "steps")).alias("inflow")
    )
    score = base_scores[0] + F.coalesce("inflow", F.lit(0.0))
    return nodes.join(inflows, "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def connected_components(
    edges: DataFrame, links_per_lane: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The minimum node itself is omitted.

    ``edges`` holds undirected ``source`` and ``target`` pairs. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
    never increase the edge count and converge in a logarithmic number of steps even on a long chain.
    """

    def get_min_neighbours(
        df: DataFrame, node_col: str, neighbour_col: str
    ) -> DataFrame:
        return df.groupBy(node_col).agg(
            F.min(neighbour_col).alias("least"), F.count("*").alias("degree")
        )

    def join_min_neighbours(
        df: DataFrame, neighbours: DataFrame, node_col: str, neighbour_col: str
    ) -> DataFrame:
        return join_spread(
            df, neighbours, [node_col], F.col("degree"), neighbour_col, links_per_lane
        )

    high = F.col("high")
    low = F.col("low")
    least = F.col("least")
    canonical_edges = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    pairs = materialize(canonical_edges.filter(high != low).distinct())
    while True:
        symmetric_edges = pairs.union(pairs.select(low, high))
        min_neighbours = materialize(get_min_neighbours(symmetric_edges, "low", "high"))
        if min_neighbours.filter((least < low) & (F.col("degree") > 1)).isEmpty():
            return pairs.select(high.alias("node"), low.alias("component"))
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        pairs = materialize(
            join_min_neighbours(pairs, min_neighbours, "low", "high").select(
                high, F.least(low, least).alias("low")
            )
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        joined_df = join_min_neighbours(
            pairs, get_min_neighbours(pairs, "high", "low"), "high", "low"
        )
        pairs = joined_df.select(
            F.when(low == least, high).otherwise(low).alias("high"), least.alias("low")
        )
        pairs = materialize(pairs.distinct())
