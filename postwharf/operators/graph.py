"""Graph algorithms implemented as iterative joins.

Each pass is checkpointed to shared storage, which truncates lineage and limits the cost of a lost executor to one
pass. Skew from high-degree nodes is handled by map-side aggregation and ``lookup_join``. The number of passes is
logarithmic in the length of the longest chain.
"""

from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    when,
)

from postwharf.operators.joins import lookup_join
from postwharf.sources.scratch import ScratchSpace, materialize

_JUMPS_PER_PASS = 3
_STEPS_PER_PASS = 4


def find_forest_roots(parent_links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find the root of each node, given one row per ``node`` with its non-null ``parent``.

    Returns each ``node`` with its ``root`` (the ancestor with no parent) and its ``depth`` in edges; both are null if
    the path enters a cycle. Each pass does several rounds of pointer jumping, which multiplies the distance covered.
    If a pass resolves no nodes, no later pass will, because the path of a deeper node would have to go through a
    node resolved in that pass.
    """
    paths = scratch.keep(
        parent_links.select(
            "node", col("parent").alias("root"), lit(1).cast("long").alias("depth")
        )
    )
    unresolved = paths.withColumn("arrived", lit(False))
    resolved = []
    while True:
        ancestors = _union(unresolved, *resolved).toDF(
            "root", "next_root", "next_depth", "next_arrived"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = lookup_join(unresolved, ancestors, ["root"]).select(
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
                coalesce("next_arrived", lit(True)).alias("arrived"),
            )
        updated_paths = scratch.keep(unresolved)
        unresolved = updated_paths.filter(~col("arrived"))
        resolved.append(updated_paths.filter("arrived"))
        any_resolved, all_resolved = updated_paths.agg(
            bool_or("arrived"), bool_and("arrived")
        ).first()
        if all_resolved or not any_resolved:
            return (
                _union(*resolved)
                .drop("arrived")
                .unionByName(unresolved.select("node"), allowMissingColumns=True)
            )


def find_reachable_nodes(edges: DataFrame, start: str) -> DataFrame:
    """Return every ``node`` reachable from ``start`` along ``source``-to-``target`` edges, excluding ``start``.

    A node with a single predecessor is reachable if and only if that predecessor is, so chains of such nodes are
    contracted into their first node in one step. For nodes with several predecessors, every other pass speculatively
    follows the incoming edge with the lowest ``order`` and keeps only the paths that lead back to ``start``.
    ``order`` affects only the number of passes.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.keep(_prune_edges(edges, start))
        representatives = (
            edges.select(col("target").alias("node"))
            .distinct()
            .withColumn("head", col("node"))
        )
        is_from_start = col("source") == start
        for is_speculative in cycle([lit(False), lit(True)]):
            if edges.filter(is_from_start).isEmpty():
                break
            candidate_parent = when(
                is_speculative | (count("*") == 1), min_by("source", "order")
            )
            parent = when(bool_or(is_from_start), start).otherwise(candidate_parent)
            parent_links = (
                edges.groupBy(col("target").alias("node"))
                .agg(parent.alias("parent"))
                .dropna()
            )
            roots = (
                find_forest_roots(parent_links, scratch)
                .dropna()
                .filter(~is_speculative | (col("root") == start))
            )
            representatives = scratch.keep(
                relabel_nodes(representatives, "head", roots, "root")
            )
            contracted_edges = relabel_nodes(
                relabel_nodes(edges, "source", roots, "root"), "target", roots, "root"
            )
            edges = scratch.keep(_prune_edges(contracted_edges, start))
        return materialize(representatives.filter(col("head") == start).select("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The minimum node itself is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until each component is a star. Neither step adds edges.
    """
    canonical_edges = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        current_edges = scratch.keep(
            canonical_edges.filter(col("high") != col("low")).distinct()
        )
        while not _is_star_forest(current_edges):
            current_edges = scratch.keep(
                _small_star(scratch.keep(_large_star(current_edges)))
            )
        return materialize(current_edges.toDF("node", "component"))


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute the PageRank (``rank``) of each ``node``, given one ``weight`` per ``source`` and ``target``.

    Dangling nodes distribute their rank over all nodes. Each iteration therefore adds a uniform amount to every node
    and propagates the existing rank one step along the edges. The result is a weighted sum of the flows after
    0, 1, 2 ... steps, starting from one unit per node. These flows do not depend on any global sum, so several steps
    can share one job and one shuffle of the edges. The weights are derived from the per-step totals at the end.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
        damped_weight = damping * col("weight") / col("outgoing")
        transitions = scratch.keep(
            lookup_join(edges, out_weights, ["source"]).select(
                "source", "target", damped_weight.alias("share")
            )
        )
        nodes = transitions.select(
            explode(array("source", "target")).alias("node")
        ).distinct()
        flows = [scratch.keep(nodes.withColumns({"flow": lit(1.0), "step": lit(0)}))]
        for completed_steps in range(0, iterations, _STEPS_PER_PASS):
            step_flows = [flows[-1].filter(col("step") == completed_steps)]
            for step in range(
                completed_steps + 1,
                min(completed_steps + _STEPS_PER_PASS, iterations) + 1,
            ):
                step_flows.append(
                    _propagate_flow(transitions, step_flows[-1]).withColumn(
                        "step", lit(step)
                    )
                )
            flows.append(scratch.keep(_union(*step_flows[1:])))

        all_flows = _union(*flows)
        step_totals = dict(all_flows.groupBy("step").agg(F.sum("flow")).collect())
        step_weight = get(lit(_flow_weights(step_totals, iterations)), "step")
        return materialize(
            all_flows.groupBy("node").agg(
                F.sum(step_weight * col("flow")).alias("rank")
            )
        )


def relabel_nodes(
    df: DataFrame, node_col: str, labels: DataFrame, label_col: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its ``label_col`` value, if ``labels`` has one for that ``node``."""
    joined = lookup_join(
        df,
        labels.select(col("node").alias(node_col), col(label_col).alias("_label")),
        [node_col],
    )
    return joined.withColumn(node_col, coalesce("_label", node_col)).drop("_label")


def _union(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _prune_edges(edges: DataFrame, start: str) -> DataFrame:
    is_relevant = (col("source") != col("target")) & (col("target") != start)
    return (
        edges.filter(is_relevant)
        .groupBy("source", "target")
        .agg(F.min("order").alias("order"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, _min_neighbours(edges).toDF("low", "least"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), count("*").alias("links")
    )
    return degrees.filter((col("is_leaf") == 1) & (col("links") > 1)).isEmpty()


def _propagate_flow(transitions: DataFrame, flow: DataFrame) -> DataFrame:
    joined = lookup_join(
        transitions,
        flow.select(col("node").alias("source"), "flow"),
        ["source"],
        "inner",
    )
    return joined.groupBy(col("target").alias("node")).agg(
        F.sum(col("share") * col("flow")).alias("flow")
    )


def _flow_weights(step_totals: dict[int, float], iterations: int) -> list[float]:
    """Compute the rank added to every node 0, 1, 2 ... iterations before the end so that all ranks sum to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * step_totals.get(step, 0.0)
            for step, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / step_totals.get(0, 1.0))
    return weights
