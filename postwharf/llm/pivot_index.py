"""Find near-duplicate embeddings with a pivot-permutation index (Tellez, Chávez and Navarro, "Succinct Nearest
Neighbor Search", 2011).

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the inverted lists of the
first few. Two vectors in a list form a candidate pair if their signatures share enough pivots, and only candidate
pairs can be linked. To bound the work per task, lists are partitioned into sections by a second shared pivot, and
oversized sections are split into tiles. Each tile returns link counts and a spanning forest instead of all its pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from postwharf.llm.arrays import factorize
from postwharf.llm.components import (
    local_connected_components,
    blockwise_connected_components,
)
from postwharf.llm.frames import sample_per_group, workspace
from postwharf.llm.vectors import (
    to_matrix,
    validate_vectors,
    get_most_common_length,
    rescale_rows,
    normalize_rows,
)
from postwharf.operators.joins import broadcast_if_small, lookup_join
from postwharf.sources.scratch import ScratchSpace, materialize

_PIVOT_SQRT_FACTOR = 6
_SCORES_PER_BATCH = 2**22


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for the pivot-permutation index.

    Each vector has a signature of ``described`` pivots and is indexed under the first ``listed``. Candidate pairs
    must have at least ``shared`` pivots in common.

    Pivots are sampled from the vectors. Their number grows with the square root of the vector count up to
    ``max_pivots``, which bounds the only sample collected to the driver. A tile compares two blocks of about
    ``tile_size`` vectors each.
    """

    described: int = 16
    listed: int = 8
    shared: int = 3
    max_pivots: int = 16_384
    tile_size: int = 1024


def embedding_groups(
    embeddings_df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Group vectors by linking candidate pairs with a double-precision cosine similarity of at least ``min_cosine``.

    Returns one row per input row: the ID, ``n_links`` (number of other rows linked directly), ``component_id``
    (minimum ID in the connected component) and ``kept`` (whether the row has that ID). Identical vectors, including
    duplicate rows, are indexed once and always linked. A row has no links if its ID or vector is null, or if the
    vector is zero, contains a null or non-finite value, or does not have the most common length. Empty input gives
    an empty result.
    """
    vectors_df = validate_vectors(embeddings_df, id_column, vector_column)
    length, num_vectors = get_most_common_length(vectors_df)
    distinct_vectors = vectors_df.filter(size("vector") == length).groupBy("vector")
    distinct_vectors = distinct_vectors.agg(
        F.min("id").alias("least_id"), count("*").alias("copies")
    )
    with workspace(embeddings_df.sparkSession) as scratch:
        pivots = _select_pivots(
            vectors_df.filter(size("vector") == length),
            length,
            num_vectors,
            min_cosine,
            settings,
        )
        node_columns = {
            "node": monotonically_increasing_id(),
            "pivots": _nearest_pivots(pivots, settings.described),
        }
        nodes_df = scratch.keep(distinct_vectors.withColumns(node_columns))
        num_sections = _sections(num_vectors * settings.listed / len(pivots), settings)

        def find_links(key: tuple, tile: pa.Table) -> pa.Table:
            return _compare_tile(
                *(part.as_py() for part in key),
                tile,
                length,
                num_sections,
                min_cosine,
                settings,
            )

        tiles = _replicate_to_tiles(
            nodes_df.drop("least_id"), num_sections, settings, scratch
        ).groupBy("pivot", "section", "low", "high")
        edges_df = scratch.keep(
            tiles.applyInArrow(find_links, "source long, target long, links long")
        )

        degrees_df = edges_df.groupBy(col("source").alias("node")).agg(
            F.sum("links").alias("links")
        )
        nodes_df = lookup_join(
            nodes_df.drop("pivots"),
            degrees_df.join(blockwise_connected_components(edges_df), "node", "left"),
            ["node"],
        )
        nodes_df = nodes_df.withColumn("component", coalesce("component", "node"))
        component_ids_df = nodes_df.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        component_id = coalesce("component_id", "id")
        return materialize(
            lookup_join(
                vectors_df,
                lookup_join(nodes_df, component_ids_df, ["component"]),
                ["vector"],
            ).select(
                col("id").alias(id_column),
                (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
        )


def _select_pivots(
    rows: DataFrame,
    length: int,
    num_vectors: int,
    min_cosine: float,
    settings: IndexSettings,
) -> np.ndarray:
    """Sample pivots at least twice the threshold angle apart, padded with enough random vectors to fill a signature.

    If many pivots came from one cluster of near-duplicates, noise would determine their ranking and the cluster's
    members would have few pivots in common.
    """
    target_count = min(
        math.ceil(_PIVOT_SQRT_FACTOR * math.sqrt(num_vectors)), settings.max_pivots
    )
    sample_df = sample_per_group(
        rows.select("vector"), lit(0), target_count
    ).withColumn("order", xxhash64("vector"))
    candidates = normalize_rows(
        to_matrix(sample_df.toArrow().sort_by("order")["vector"], length)
    ).astype(np.float32)
    num_selected = 0
    for candidate in candidates:
        if (candidates[:num_selected] @ candidate).max(
            initial=-1
        ) < 2 * min_cosine**2 - 1:
            candidates[num_selected] = candidate
            num_selected += 1
    random_pivots = normalize_rows(
        np.random.default_rng(0).normal(
            size=(max(settings.described, target_count - num_selected), length)
        )
    )
    return np.vstack([candidates[:num_selected], random_pivots.astype(np.float32)])


def _nearest_pivots(pivots: np.ndarray, k: int) -> Column:
    @arrow_udf("array<int>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        signatures = []
        batch_size = _SCORES_PER_BATCH // len(pivots)
        for start in range(0, len(vectors), batch_size):
            unit_vectors = normalize_rows(
                to_matrix(vectors[start : start + batch_size], pivots.shape[1])
            )
            distances = -unit_vectors.astype(np.float32) @ pivots.T
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            signatures.append(
                np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
                )
            )
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate(signatures).ravel(), k
        ).cast(pa.list_(pa.int32()))

    return compute_signatures("vector")


def _sections(mean_list_size: float, settings: IndexSettings) -> int:
    """Choose the number of sections per inverted list.

    Sectioning replicates a vector for each of its other pivots, so it only helps when tiling would make more copies.
    """
    num_blocks = mean_list_size / settings.tile_size
    return (
        math.ceil(num_blocks * settings.described)
        if num_blocks > settings.described
        else 1
    )


def _replicate_to_tiles(
    nodes_df: DataFrame,
    num_sections: int,
    settings: IndexSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Replicate each vector to each of its sections, once per block pair (``low``, ``high``) that includes its block."""
    postings_df = nodes_df.withColumn(
        "pivot", explode(F.slice("pivots", 1, settings.listed))
    )
    section_ids = transform(
        array_remove("pivots", col("pivot")),
        lambda other_pivot: other_pivot % num_sections,
    )
    entries_df = postings_df.withColumn("section", explode(array_distinct(section_ids)))
    sizes_df = entries_df.groupBy("pivot", "section").agg(
        ceil(count("*") / settings.tile_size).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    entries_df = lookup_join(
        entries_df,
        broadcast_if_small(scratch.keep(sizes_df.filter("blocks > 1"))),
        ["pivot", "section"],
    )
    entries_df = entries_df.withColumn("block", pmod(xxhash64("node"), num_blocks))
    entries_df = entries_df.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    return entries_df.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )


def _compare_tile(
    pivot: int,
    section: int,
    low: int,
    high: int,
    tile: pa.Table,
    length: int,
    num_sections: int,
    min_cosine: float,
    settings: IndexSettings,
) -> pa.Table:
    """Return the local component root and the number of linked rows for each vector with links in this tile."""
    nodes, row_counts, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    signatures = to_matrix(tile["pivots"], settings.described).astype(np.int64)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_candidate = _candidate_pair_mask(
        signatures[left], signatures[right], pivot, section, num_sections, settings
    )
    is_candidate = np.triu(is_candidate, 1) if low == high else is_candidate

    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    vectors = rescale_rows(to_matrix(tile["vector"], length))
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    )
    rows, columns = np.nonzero(
        is_candidate[left_mask][:, right_mask] & (similarities >= min_cosine)
    )
    sources, targets = left[rows], right[columns]

    degrees = np.bincount(sources, row_counts[targets], len(nodes)) + np.bincount(
        targets, row_counts[sources], len(nodes)
    )
    roots = local_connected_components(len(nodes), sources, targets)
    is_linked = degrees > 0
    return pa.table(
        {
            "source": nodes[is_linked],
            "target": nodes[roots[is_linked]],
            "links": degrees[is_linked].astype(np.int64),
        }
    )


def _candidate_pair_mask(
    left: np.ndarray,
    right: np.ndarray,
    pivot: int,
    section: int,
    num_sections: int,
    settings: IndexSettings,
) -> np.ndarray:
    """Return a mask of the signature pairs that share enough pivots and are assigned to this section.

    A pair can appear in several sections. To count it once, it is assigned to the lowest-numbered pivot whose inverted
    list contains both vectors, and within that list to the section of the lowest-numbered other shared pivot.
    """
    pivot_ids, codes = factorize(np.concatenate([left, right]).ravel())
    left_codes, right_codes = np.split(
        codes.reshape(-1, settings.described), [len(left)]
    )

    def build_inverted_index(prefix_length: int) -> np.ndarray:
        has_pivot = np.zeros((len(pivot_ids), len(right)), bool)
        has_pivot[right_codes[:, :prefix_length], np.arange(len(right))[:, None]] = True
        return has_pivot

    in_signature = build_inverted_index(settings.described)
    in_earlier_list = (
        build_inverted_index(settings.listed) & (pivot_ids < pivot)[:, None]
    )
    in_signature[pivot_ids == pivot] = False
    num_other_shared = np.zeros((len(left), len(right)), np.uint8)
    is_assigned = np.zeros(num_other_shared.shape, bool)
    for pivot_codes in np.sort(left_codes, axis=1).T:
        is_shared = in_signature[pivot_codes]
        is_assigned |= (
            is_shared
            & (num_other_shared == 0)
            & (pivot_ids[pivot_codes] % num_sections == section)[:, None]
        )
        num_other_shared += is_shared
    for indexed_codes in left_codes[:, : settings.listed].T:
        is_assigned &= ~in_earlier_list[indexed_codes]
    return is_assigned & (num_other_shared >= settings.shared - 1)
