"""Count BPE tokens with merges vectorized across many pre-tokens.

Each task stores the pre-tokens of its distinct words as one ragged array of symbols. In each iteration, every sequence
merges all occurrences of its own lowest-ranked pair. A sequence with no mergeable pair is removed from the array, and
its remaining symbols are its tokens. The tokenizers library is used only for normalization and pre-tokenization.

A very long pre-token would need an iteration for nearly every rank. To avoid this, it is split during merging at
boundaries that no merge can cross. The parts are processed as independent sequences and produce the same tokens.
"""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from postwharf.llm.arrays import (
    lengths_to_offsets,
    get_positions_in_row,
    get_byte_view,
    row_sums,
    run_length_encode,
    iter_slices,
)
from postwharf.llm.frames import make_batched_udf, text_or_empty

_TEXT_BYTES = 2**25
_WORD_BYTES = 2**20
_LONG_SEQUENCE = 64

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WHITESPACE_CANDIDATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules. ``pairs`` lists the symbol pairs by rank, and ``merged`` holds the symbol each pair produces."""

    pairs: pd.Index
    merged: np.ndarray

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the symbols left in each sequence of a ragged array after all merges. Sequences must be non-empty."""
        no_merge_rank = len(self.pairs)
        symbol_counts = lengths.copy()
        sequence_ids = np.arange(len(lengths))
        is_last = get_positions_in_row(lengths) == np.repeat(lengths - 1, lengths)
        ranks = self._ranks(symbols, is_last, np.arange(len(symbols)))
        while len(sequence_ids):
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            is_active = min_ranks < no_merge_rank
            keep_mask = np.repeat(is_active, lengths)
            pair_starts = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            # When a pair overlaps itself, as in "aaa", merge every other occurrence, starting from the left.
            pair_starts = pair_starts[
                get_positions_in_row(
                    run_length_encode(pair_starts - np.arange(len(pair_starts)))[1]
                )
                % 2
                == 0
            ]
            symbols[pair_starts + 1], ranks[pair_starts + 1], keep_mask[pair_starts] = (
                self.merged[ranks[pair_starts]],
                -1,
                False,
            )

            sequence_ids = sequence_ids[is_active]
            previous_lengths = lengths[is_active]
            lengths = row_sums(keep_mask, lengths)[is_active]
            np.subtract.at(symbol_counts, sequence_ids, previous_lengths - lengths)
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            merged_indices = np.flatnonzero(ranks < 0)
            changed_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[changed_indices] = self._ranks(symbols, is_last, changed_indices)
            if lengths.max(initial=0) > _LONG_SEQUENCE:
                is_last[changed_indices] |= (
                    self._joinable.get_indexer(
                        _encode_pairs_at(symbols, changed_indices)
                    )
                    < 0
                )
                ends = np.flatnonzero(is_last)
                sequence_ids = sequence_ids[
                    np.cumsum(lengths).searchsorted(ends, "right")
                ]
                lengths = np.diff(ends, prepend=-1)
        return symbol_counts

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, pair_starts: np.ndarray
    ) -> np.ndarray:
        ranks = self.pairs.get_indexer(_encode_pairs_at(symbols, pair_starts))
        return np.where(
            (ranks < 0) | is_last[pair_starts], len(self.pairs), ranks
        ).astype(np.int32)

    @cached_property
    def _joinable(self) -> pd.Index:
        """Adjacent symbol pairs that can match a merge rule, directly or after merging with their outer neighbours."""
        joinable_pairs = merges = pd.DataFrame(
            dict(zip(("left", "right"), np.divmod(self.pairs.to_numpy(), 2**32)))
        )
        for side, opposite_side in (("left", "right"), ("right", "left")):
            parts = pd.Series(
                merges[opposite_side].to_numpy(), self.merged, name="part"
            )
            levels = [joinable_pairs]
            while len(next_level := levels[-1].join(parts, side, "inner")):
                levels.append(
                    next_level.drop(columns=side)
                    .rename(columns={"part": side})
                    .drop_duplicates()
                )
            joinable_pairs = pd.concat(levels)
        return pd.Index(
            joinable_pairs["left"] * 2**32 + joinable_pairs["right"]
        ).unique()


@dataclass(frozen=True)
class TokenCounter:
    """A minimal byte-level BPE tokenizer that only counts tokens."""

    specials: re.Pattern
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    rules: MergeRules

    @classmethod
    def from_file(cls, tokenizer_file: str) -> "TokenCounter":
        """Load a ``tokenizer.json``. Its pre-tokens must not extend from non-whitespace into whitespace."""
        text = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(text)
        tokenizer = Tokenizer.from_str(text)
        model = config["model"]
        alphabet = ByteLevel.alphabet()
        unsupported = any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if (
            "merges" not in model
            or unsupported
            or not set(alphabet) <= set(model["vocab"])
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        vocab = model["vocab"]
        symbols = np.zeros((2, max(map(ord, alphabet)) + 1), np.int32)
        for character in alphabet:
            symbols[:, ord(character)] = (
                vocab[character],
                vocab[character + (model.get("end_of_word_suffix") or "")],
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        rules = MergeRules(
            pairs, np.array([vocab[left + right] for left, right in merges], np.int32)
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        return cls(
            pattern, tokenizer.normalizer, tokenizer.pre_tokenizer, *symbols, rules
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. Words are deduplicated across the batch, so each is tokenized only once."""
        words, words_per_text = _split_before_whitespace(texts)
        encoded = words.dictionary_encode()
        counts = np.zeros(len(encoded.dictionary), np.int64)
        for word_slice in iter_slices(encoded.dictionary, _WORD_BYTES):
            counts[word_slice] = self._count_words(
                encoded.dictionary[word_slice].to_pylist()
            )
        return row_sums(counts[encoded.indices.to_numpy()], words_per_text)

    def _count_words(self, words: list[str]) -> np.ndarray:
        normalize = str if self.normalizer is None else self.normalizer.normalize_str
        pre_tokenize = self.pre_tokenizer.pre_tokenize_str
        pre_tokens, ends, special_counts = [], [], []
        for word in words:
            text_parts = self.specials.split(word)
            pre_tokens += [
                pre_token
                for part in text_parts
                for pre_token, _ in pre_tokenize(normalize(part))
            ]
            ends.append(len(pre_tokens))
            special_counts.append(len(text_parts) - 1)
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        characters = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), np.uint16)
        symbols = self.inner_symbols[characters]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self.final_symbols[characters[last_indices]]
        return (
            row_sums(
                self.rules.surviving_symbols(symbols, lengths), np.diff(ends, prepend=0)
            )
            + special_counts
        )


def count_tokens(
    documents: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` (matching the tokenizers library) for each full text.

    No special tokens are added and no truncation or padding is applied. A special token in the text counts as one
    token. Null text is treated as empty, so both counts are 0. Rows are counted independently, including duplicates,
    and empty input gives empty output.
    """
    counter = TokenCounter.from_file(tokenizer_file)
    text = text_or_empty(text_column)
    count_udf = make_batched_udf(
        lambda texts: {"n_tokens": counter.count(texts)}, "n_tokens long", _TEXT_BYTES
    )
    return documents.withColumns(
        {
            "n_bytes": octet_length(text).cast("long"),
            "n_tokens": count_udf(text)["n_tokens"],
        }
    )


def _encode_pairs_at(symbols: np.ndarray, pair_starts: np.ndarray) -> np.ndarray:
    return symbols[pair_starts].astype(np.int64) << 32 | symbols.take(
        pair_starts + 1, mode="clip"
    )


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or line feed that follows non-whitespace. Return the parts and their count per text."""
    data, sizes = get_byte_view(texts)
    separator_indices = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    previous_bytes = data[separator_indices - 1]
    follows_whitespace = (previous_bytes <= 0x20) | (
        (previous_bytes >= 0x80)
        & np.isin(data[separator_indices - 2], _WHITESPACE_CANDIDATE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    text_offsets = lengths_to_offsets(sizes)
    is_boundary[separator_indices[~follows_whitespace]] = is_boundary[text_offsets] = (
        True
    )
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))
