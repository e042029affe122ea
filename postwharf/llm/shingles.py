"""Build word shingle sets, sorted in a global order and range-partitioned into fragments.

Shingles are sorted by document frequency, rarest first, and then by hash. Both are packed into one integer sort
*key*. A *fragment* is a key range, and a *segment* is the part of one set that falls within one fragment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, shiftright, struct
from pyspark.sql.types import StructType

from postwharf.llm.arrays import (
    to_list_array,
    factorize,
    splitmix64,
    lengths_to_offsets,
    get_positions_in_row,
    get_row_indices,
    row_sums,
    run_length_encode,
    is_run_start,
)
from postwharf.llm.parcels import (
    PartitionMessages,
    cogroup_by_partition,
    scatter,
    map_messages,
    make_local_message,
    build_message_schema,
    hash_to_shard,
)
from postwharf.llm.words import get_passthrough_columns, build_word_chunks
from postwharf.sources.scratch import ScratchSpace

_SHARD_SIZE = 1_500_000
_POSITION_BITS = 22
_HASH_BITS = 56
_FREQUENCY_CLASSES = 127


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus. Identical sets are deduplicated into one ``node``; each empty set gets its own.

    ``rows`` has one row per document with its passthrough columns, ``n_shingles`` and the set's 128-bit
    ``fingerprint``. ``nodes`` maps each fingerprint to its ``node`` and number of ``copies``. ``segments`` has one row
    per node and ``fragment`` with the ascending ``keys``, the ``size`` of the full set, and ``rest``, the number of
    keys in this and later fragments. Shingles unique to one node cannot contribute to an overlap, so they are
    counted only in ``size``.
    """

    rows: DataFrame
    nodes: DataFrame
    segments: DataFrame


def build_shingle_sets(
    documents: DataFrame,
    text_column: str,
    passthrough_columns: list[Column],
    width: int,
    fragments: int,
    scratch: ScratchSpace,
) -> ShingleSets:
    """Build the set of distinct ``width``-word shingles for each text.

    A text shorter than ``width`` words yields one shingle, and a text with no words yields none.
    """
    chunks = scratch.keep(
        build_word_chunks(documents, text_column, *passthrough_columns)
    )
    rows = scratch.keep(_compute_fingerprints(chunks, width))
    nodes = scratch.keep(
        rows.groupBy("fingerprint").agg(
            F.min("row").alias("node"), count("*").alias("copies")
        )
    )
    frequencies = scratch.keep(_compute_document_frequencies(chunks, width))
    segments = _build_segments(
        chunks,
        nodes,
        frequencies.filter("volumes IS NULL"),
        width,
        _compute_fragment_boundaries(frequencies, fragments),
    )
    return ShingleSets(rows.drop("row"), nodes, scratch.keep(segments))


def _hash_shingles(
    chunk: PartitionMessages, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a ragged array."""
    lengths = chunk["lengths"]
    # END_TOKEN is 0. Pad with more zeros so that a short text's only shingle does not extend into the next text.
    padded = np.insert(
        chunk["words"][chunk["codes"]], np.repeat(np.cumsum(lengths), width), 0
    )
    n_windows = len(padded) - width
    factors = splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    hashes = sum(
        factor * padded[shift : shift + n_windows]
        for shift, factor in enumerate(factors)
    )
    counts = np.maximum(lengths - width, lengths > 1)
    starts = np.repeat(
        lengths_to_offsets(lengths + width)[:-1], counts
    ) + get_positions_in_row(counts)
    hashes = _sort_rows(splitmix64(hashes[starts]), counts)
    is_distinct = is_run_start(hashes)
    is_distinct[lengths_to_offsets(counts)[:-1][counts > 0]] = True
    return hashes[is_distinct], row_sums(is_distinct, counts)


def _sort_rows(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(lengths[lengths > 0]).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        values[start:stop].sort()
    return values


def _frequency_class(documents: np.ndarray) -> np.ndarray:
    return (2 * np.log2(documents)).astype(np.int64)


def _compute_fingerprints(chunks: DataFrame, width: int) -> DataFrame:
    def fingerprint_chunk(chunk: PartitionMessages) -> Iterator[dict]:
        hashes, sizes = _hash_shingles(chunk, width)
        row_ids = (chunk.place << _POSITION_BITS) + np.arange(len(sizes))
        high, low = (
            row_sums(part, sizes).view(np.int64)
            for part in (hashes, splitmix64(hashes))
        )
        low = np.where(sizes, low, row_ids)
        yield get_passthrough_columns(chunk) | {
            "row": row_ids,
            "n_shingles": sizes,
            "high": high,
            "low": low,
        }

    passthrough_schema = chunks.schema["documents"].dataType.elementType
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL("row long, n_shingles long, high long, low long"),
        ]
    )
    return (
        map_messages(fingerprint_chunk, schema, chunks)
        .withColumn("fingerprint", struct("high", "low"))
        .drop("high", "low")
    )


def _compute_document_frequencies(chunks: DataFrame, width: int) -> DataFrame:
    """Return messages giving each chunk the corpus-wide document frequencies of its shingles, in ascending hash order.

    Counts are pre-aggregated, so a chunk sends each shingle only once however common it is. Each shard also emits a
    local message with ``volumes``, the total occurrences of shared shingles per frequency class.
    """
    n_shards = math.ceil((chunks.agg(F.sum("n_tokens")).first()[0] or 0) / _SHARD_SIZE)

    def send_partial_counts(chunk: PartitionMessages) -> Iterator[dict]:
        hashes, counts = run_length_encode(np.sort(_hash_shingles(chunk, width)[0]))
        yield scatter(
            chunk.place, hash_to_shard(hashes, n_shards), hashes=hashes, counts=counts
        )

    def aggregate_counts(requests: PartitionMessages) -> Iterator[dict]:
        _, codes = factorize(requests["hashes"])
        counts = np.bincount(codes, requests["counts"]).astype(np.int64)
        shared_counts = counts[counts > 1]
        yield scatter(requests.place, requests.senders, counts=counts[codes])
        yield make_local_message(
            requests.place,
            volumes=np.bincount(
                _frequency_class(shared_counts), shared_counts
            ).tolist(),
        )

    partial_counts = map_messages(
        send_partial_counts,
        build_message_schema("hashes", "counts"),
        chunks.drop("documents"),
    )
    return cogroup_by_partition(
        aggregate_counts,
        build_message_schema("counts", plain="volumes array<double>"),
        partial_counts,
    )


def _compute_fragment_boundaries(frequencies: DataFrame, fragments: int) -> np.ndarray:
    """Return the boundary keys for fragments of roughly equal volume. Keys are uniform within a frequency class."""
    volumes = np.zeros(_FREQUENCY_CLASSES)
    for frequency_class, volume in (
        frequencies.select(posexplode("volumes")).groupBy("pos").sum("col").collect()
    ):
        volumes[frequency_class] = volume
    cumulative = np.append(0, volumes.cumsum())
    class_quantiles = np.interp(
        cumulative[-1] * np.arange(1, fragments) / fragments,
        cumulative,
        np.arange(len(cumulative)),
    )
    return (class_quantiles * 2.0**_HASH_BITS).astype(np.int64)


def _build_segments(
    chunks: DataFrame,
    nodes: DataFrame,
    frequencies: DataFrame,
    width: int,
    boundaries: np.ndarray,
) -> DataFrame:
    def segment_chunk(
        chunk: PartitionMessages,
        chunk_nodes: PartitionMessages,
        responses: PartitionMessages,
    ) -> Iterator[dict]:
        hashes, sizes = _hash_shingles(chunk, width)
        doc_frequencies = responses["counts"][factorize(hashes)[1]]
        doc_indices = get_row_indices(sizes)
        # Only the first document in each group of duplicates produces segments.
        copy_counts = np.full(len(sizes), np.iinfo(np.int64).max)
        copy_counts[chunk_nodes.rows["sender"].to_numpy()] = chunk_nodes.rows[
            "copies"
        ].to_numpy()
        shared_indices = np.flatnonzero(doc_frequencies > copy_counts[doc_indices])
        doc_indices = doc_indices[shared_indices]
        lengths = np.bincount(doc_indices, minlength=len(sizes))
        hash_prefixes = (hashes[shared_indices] >> (64 - _HASH_BITS)).astype(np.int64)
        keys = _sort_rows(
            _frequency_class(doc_frequencies[shared_indices]) << _HASH_BITS
            | hash_prefixes,
            lengths,
        )
        fragment_ids = np.searchsorted(boundaries, keys)
        starts = np.flatnonzero(is_run_start(doc_indices) | is_run_start(fragment_ids))
        yield {
            "node": (chunk.place << _POSITION_BITS) + doc_indices[starts],
            "fragment": fragment_ids[starts],
            "size": sizes[doc_indices[starts]],
            "rest": np.cumsum(lengths)[doc_indices[starts]] - starts,
            "keys": to_list_array(keys, np.diff(starts, append=len(keys))),
        }

    chunk_id = shiftright("node", _POSITION_BITS)
    position = col("node") % 2**_POSITION_BITS
    chunk_nodes = nodes.select(
        chunk_id.alias("place"), position.alias("sender"), "copies"
    )
    schema = StructType.fromDDL(
        "node long, fragment long, size long, rest long, keys array<long>"
    )
    return cogroup_by_partition(
        segment_chunk,
        schema,
        chunks.drop("documents"),
        chunk_nodes,
        frequencies.drop("volumes"),
    )
