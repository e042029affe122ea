"""Connected components for similarity graphs, which typically consist of many small, dense clusters."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from postwharf.llm.arrays import factorize
from postwharf.operators.graph import connected_components

_EDGES_PER_BLOCK = 1_000_000


def local_connected_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the lowest node id in its connected component."""
    labels = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            labels, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        sources = labels[sources]
        targets = labels[targets]
        unmerged = sources != targets
        sources = sources[unmerged]
        targets = targets[unmerged]
    return labels


def blockwise_connected_components(
    edges_df: DataFrame, block_size: int = _EDGES_PER_BLOCK
) -> DataFrame:
    """Run ``connected_components`` on materialized edges with non-negative integer ``source`` and ``target`` ids.

    Each block of edges is first reduced to star graphs within a task, so only a few join iterations are needed.
    """

    def reduce_to_stars(block: pa.Table) -> pa.Table:
        nodes, codes = factorize(
            np.concatenate([block["source"].to_numpy(), block["target"].to_numpy()])
        )
        return pa.table(
            {
                "source": nodes,
                "target": nodes[
                    local_connected_components(len(nodes), *codes.reshape(2, -1))
                ],
            }
        )

    block_id = pmod(
        xxhash64("source", "target"),
        lit(max(math.ceil(edges_df.count() / block_size), 1)),
    )
    blocks = edges_df.select("source", "target", block_id.alias("block")).groupBy(
        "block"
    )
    return connected_components(
        blocks.applyInArrow(reduce_to_stars, "source long, target long")
    )
