"""Community detection in weighted graphs, using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, when

from postwharf.operators.graph import relabel_nodes
from postwharf.operators.joins import lookup_join
from postwharf.sources.scratch import ScratchSpace

# Convergence threshold for the modularity gain per iteration. Modularity ranges from -0.5 to 1.
_TOLERANCE = 0.001


def find_communities(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``community`` of each ``node``.

    ``edges`` must have ``source``, ``target`` and ``weight`` columns and list each edge in both directions.

    Nodes move to the neighbouring community with the highest modularity gain until convergence. The communities are
    then collapsed into the nodes of a smaller graph, and the process repeats until modularity stops improving.
    """
    graph = scratch.keep(edges)
    total_weight = graph.agg(F.sum("weight")).first()[0]
    assignments = graph.select(
        col("source").alias("node"), col("source").alias("community")
    ).distinct()
    while (
        total_weight
        and (labels := _optimize_modularity(graph, total_weight, scratch)) is not None
    ):
        assignments = relabel_nodes(assignments, "community", labels, "community")
        merged = relabel_nodes(
            relabel_nodes(graph, "source", labels, "community"),
            "target",
            labels,
            "community",
        )
        graph = scratch.keep(
            merged.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
    return assignments


def _optimize_modularity(
    graph: DataFrame, total_weight: float, scratch: ScratchSpace
) -> DataFrame | None:
    """Return the community labels from the last iteration that improved modularity, or None if the first did not."""
    degrees = graph.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    labels = degrees.withColumn("community", col("node"))
    best_labels = None
    best_modularity = float("-inf")
    for iteration in count():
        moved = scratch.keep(_move_nodes(graph, labels, total_weight, iteration))
        modularity = moved.agg(F.sum("quality_before")).first()[0]
        if modularity < best_modularity + _TOLERANCE:
            return best_labels
        labels, best_labels, best_modularity = (
            moved.drop("quality_before"),
            labels if iteration else None,
            modularity,
        )


def _move_nodes(
    graph: DataFrame, labels: DataFrame, total_weight: float, iteration: int
) -> DataFrame:
    """Reassign all nodes in parallel. ``quality_before`` sums to the modularity before the moves, up to a constant.

    Two neighbours moving at once would just swap communities. To limit this, moves to a larger community are always
    applied, while moves to a smaller one are only allowed after the first iteration, for half the nodes (by hash).
    """
    volumes = labels.groupBy(col("community").alias("offer")).agg(
        F.sum("degree").alias("volume")
    )
    neighbours = relabel_nodes(
        graph.filter(col("source") != col("target")), "target", labels, "community"
    )
    candidates = (
        neighbours.select(
            col("source").alias("node"), col("target").alias("offer"), "weight"
        )
        .union(labels.select("node", "community", lit(0.0)))
        .groupBy("node", "offer")
        .agg(F.sum("weight").alias("weight"))
    )
    is_current = col("offer") == col("community")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - col("degree") * volume_without_node / total_weight
    size_key = struct("volume", "offer")
    best_moves = (
        lookup_join(lookup_join(candidates, volumes, ["offer"]), labels, ["node"])
        .groupBy(*labels.columns)
        .agg(
            max_by(size_key, struct(gain, is_current, size_key)).alias("best"),
            F.max(when(is_current, size_key)).alias("own"),
            F.sum(when(is_current, gain / total_weight)).alias("quality_before"),
        )
    )
    can_move_to_smaller = (pmod(F.hash("node", lit(iteration)), lit(2)) == 0) & lit(
        iteration > 0
    )
    should_move = (col("best") > col("own")) | can_move_to_smaller
    community = when(should_move, col("best.offer")).otherwise(col("community"))
    return best_moves.select(
        "node", "degree", community.alias("community"), "quality_before"
    )
