"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from postwharf.llm.arrays import to_list_array, iter_slices
from postwharf.llm.frames import text_or_empty
from postwharf.sources.tables import quoted

# The pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN never matches across a boundary from non-whitespace to whitespace, or from a letter to punctuation.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[A-Za-z0-9ぁ-ん一-龥])(?=[!-/:-@、。，])"
)
# A whitespace run is a single match, and can be long enough to overflow the stack in tiktoken's regex engine.
_LONG_WHITESPACE_PATTERN = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{1000,})(?!\P{White_Space})"
)

_CHUNK_CHARS = 32_768
_SLICE_BYTES = 2**20


def encode_texts(
    documents: DataFrame,
    rank_file: str,
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Replace the text column with ``token_ids`` and add ``n_tokens``. No special tokens are used.

    Long texts are encoded in chunks, which does not change the ids. ``with_decoded`` also adds the output of
    ``decode_tokens`` in the same pass. Null text is treated as empty and produces no ids. Rows are encoded
    independently, including duplicates, and empty input returns an empty DataFrame.
    """
    encodings = _broadcast_encodings(documents.sparkSession, rank_file)
    new_cols = {
        "token_ids": "array<int>",
        "n_tokens": "long",
        **({"decoded": "binary"} if with_decoded else {}),
    }
    other_cols = documents.drop(text_column, *new_cols).columns
    # Use positional column names because mapInArrow does not accept every name.
    df = documents.select(text_or_empty(text_column), *map(quoted, other_cols)).toDF(
        *map(str, range(len(other_cols) + 1))
    )
    schema = (
        df.drop("0")
        .withColumns({name: lit(None).cast(dtype) for name, dtype in new_cols.items()})
        .schema
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_encoding, unsplit_encoding = encodings.value
        for batch in batches:
            for row_slice in iter_slices(batch[0], _SLICE_BYTES):
                rows = [
                    _encode(text, split_encoding, unsplit_encoding)
                    for text in batch[0][row_slice].to_pylist()
                ]
                lengths = np.array([len(row) for row in rows])
                token_ids = to_list_array(np.concatenate(rows), lengths)
                decoded = [_decode(token_ids, split_encoding)] if with_decoded else []
                yield pa.record_batch(
                    [*batch[row_slice].columns[1:], token_ids, lengths, *decoded],
                    schema.names,
                )

    return df.mapInArrow(encode_batches, schema).toDF(*other_cols, *new_cols)


def decode_tokens(
    df: DataFrame, rank_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add the tokens' raw bytes as ``decoded``. These may be invalid UTF-8 because a token can end mid-character.

    The result is null if the array is null, contains a null, or contains an id missing from the rank file.
    """
    encodings = _broadcast_encodings(df.sparkSession, rank_file)

    @arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, encodings.value[0])

    return df.withColumn("decoded", decode_udf(col(ids_column).cast("array<long>")))


def split_at_safe_boundaries(
    text: str, chunk_chars: int = _CHUNK_CHARS
) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters, keeping pre-tokens intact."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _broadcast_encodings(spark: SparkSession, rank_file: str) -> Broadcast:
    """Broadcast two encodings of the vocabulary: one using ``SPLIT_PATTERN`` and one without pre-tokenization."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    return spark.sparkContext.broadcast(
        [
            tiktoken.Encoding(
                rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        ]
    )


def _encode(
    text: str, split_encoding: tiktoken.Encoding, unsplit_encoding: tiktoken.Encoding
) -> np.ndarray:
    if len(text) <= _CHUNK_CHARS:
        return np.array(split_encoding.encode_ordinary(text), np.int32)
    encoded_segments = [
        np.array(
            (unsplit_encoding if index % 2 else split_encoding).encode_ordinary(
                segment
            ),
            np.int32,
        )
        for chunk in split_at_safe_boundaries(text)
        for index, segment in enumerate(_LONG_WHITESPACE_PATTERN.split(chunk))
    ]
    return np.concatenate(encoded_segments)


def _decode(token_ids: pa.Array, encoding: tiktoken.Encoding) -> pa.Array:
    def decode_row(row: pa.ListScalar) -> bytes | None:
        if not row.is_valid or row.values.null_count:
            return None
        try:
            return encoding.decode_bytes(row.values.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    return pa.array([decode_row(row) for row in token_ids], pa.binary())
