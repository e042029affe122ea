"""Tokenize texts into sequences of word hashes and group them into chunks of bounded size.

Words are split on ASCII whitespace, with A-Z lowercased, and are identified by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from postwharf.llm.arrays import (
    factorize,
    splitmix64,
    lengths_to_offsets,
    get_positions_in_row,
    get_byte_view,
    row_sums,
    iter_slices,
)
from postwharf.llm.frames import text_or_empty
from postwharf.llm.parcels import (
    PartitionMessages,
    make_local_message,
    build_message_schema,
)

# Hash of the end-of-text token appended to every text.
END_TOKEN = 0

_CHUNK_TOKENS = 1_000_000
_CHUNKS_PER_TASK = 2**16
_SLICE_BYTES = 2**19
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the word count per text. ``texts`` must not contain nulls."""
    # The padding separates the texts and keeps an 8-byte read in bounds from any offset within a word.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " " * 8
    )
    data, text_sizes = get_byte_view(padded)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_words = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_blocks)
    block_offsets = 8 * (get_positions_in_row(n_extra_blocks) + 1)
    extra_blocks = (
        uint64_view[starts[word_indices] + block_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(sizes[word_indices] - block_offsets, 8)]
    )
    hashes[long_words] += row_sums(
        splitmix64(splitmix64(extra_blocks) + block_offsets.astype(np.uint64)),
        n_extra_blocks,
    )
    return splitmix64(hashes), np.diff(
        np.searchsorted(starts, lengths_to_offsets(text_sizes))
    )


def build_word_chunks(
    documents: DataFrame, text_column: str, *passthrough_columns: Column
) -> DataFrame:
    """Pack whole texts into chunks of about a million tokens, each one a message with a unique ``place``.

    ``words`` holds the chunk's distinct hashes in ascending order. ``codes`` holds each token's index into ``words``,
    with every text followed by ``END_TOKEN``. ``lengths`` holds the token count per text, ``n_tokens`` and ``n_words``
    are the chunk's total and distinct token counts, and ``documents`` holds the ``passthrough_columns``.

    Chunking depends on input partitioning and row order, so materialize the result before using it more than once.
    """
    input_df = documents.select(
        text_or_empty(text_column).alias("text"),
        struct(*passthrough_columns).alias("carried"),
    )
    schema = build_message_schema(
        "words", "codes", "lengths", plain="n_tokens long, n_words long"
    )
    schema.add("documents", ArrayType(input_df.schema["carried"].dataType.toNullable()))
    arrow_schema = to_arrow_schema(schema)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() * _CHUNKS_PER_TASK
        for chunk_id, parts in enumerate(_iter_chunk_parts(batches), first_chunk_id):
            tokens, lengths, columns = zip(*parts)
            encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
            words, ranks = factorize(encoded.dictionary.to_numpy())
            codes = ranks[encoded.indices.to_numpy()]
            lengths = np.concatenate(lengths)
            chunk = make_local_message(
                chunk_id,
                words=words,
                codes=codes,
                lengths=lengths,
                n_tokens=len(codes),
                n_words=len(words),
            )
            chunk_documents = pa.ListArray.from_arrays(
                [0, len(lengths)], pa.concat_arrays(columns)
            )
            yield pa.RecordBatch.from_pydict(
                chunk | {"size": [len(lengths)], "documents": chunk_documents},
                arrow_schema,
            )

    return input_df.mapInArrow(chunk_partition, schema)


def get_passthrough_columns(chunk: PartitionMessages) -> dict[str, pa.Array]:
    """Return the passthrough columns of a chunk's documents, keyed by name."""
    documents = chunk.rows["documents"][0].values
    return {field.name: documents.field(field.name) for field in documents.type}


def _iter_chunk_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[np.ndarray, np.ndarray, pa.Array]]]:
    parts, n_tokens = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            hashes, lengths = hash_words(batch["text"][row_slice])
            passthrough = pa.concat_arrays([batch["carried"][row_slice]])
            parts.append(
                (
                    np.insert(hashes, np.cumsum(lengths), END_TOKEN),
                    lengths + 1,
                    passthrough,
                )
            )
            n_tokens += len(hashes) + len(lengths)
            if n_tokens >= _CHUNK_TOKENS:
                yield parts
                parts, n_tokens = [], 0
    if parts:
        yield parts
