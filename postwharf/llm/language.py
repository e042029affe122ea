"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a binary classifier over byte n-grams. A text is assigned the language
with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2008): the distance is the sum of
the per-bit losses, each weighted by that bit's reliability for that language.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    length,
    lit,
    struct,
    substring,
)

from postwharf.llm.arrays import get_byte_view, run_length_encode, iter_slices
from postwharf.llm.frames import (
    make_batched_udf,
    sample_per_group,
    text_or_empty,
    deterministic_uniform,
)
from postwharf.llm.linear import SparseRows, fit_classifiers

UNDETERMINED = "und"

_FEATURE_BITS = 18
_SLICE_BYTES = 2**18
_PASSAGE_CHARS = (1000, 120, 24)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 200
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with a -1/1 ``code`` row per language, ``weights`` per bit, and ``reliability`` for each pair."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities as a softmax over negative codeword distances."""
        positive_weights = self.reliability * (self.code > 0)
        negative_weights = self.reliability * (self.code < 0)
        distances = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        # Scale by 2 because two codewords differ in about half of their bits, which all carry the same evidence.
        likelihoods = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or pick the random code with the best minimum Hamming distance."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2**num_languages // 2)
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    shape = _RANDOM_CODE_TRIALS, num_languages, math.ceil(10 * math.log2(num_languages))
    codes = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), shape)
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    ).astype(np.int64)


def fit_language_model(
    documents: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    texts_per_language: int = 800,
) -> LanguageModel:
    """Fit a model on at most ``texts_per_language`` distinct texts per label, sampled from all rows.

    Each text contributes a long, a short and a very short passage at random offsets, which bounds the sample size in
    bytes and trains the classifiers on texts of all lengths. Rows with no label or no letters are ignored.
    """
    labelled = documents.select(
        col(label_column).cast("string"), text_or_empty(text_column)
    ).toDF("label", "text")
    sample = sample_per_group(
        labelled.filter(col("text").rlike(r"\p{L}")), col("label"), texts_per_language
    )
    passages = sample.select(
        "label", explode(array(*map(_sample_passage, _PASSAGE_CHARS))).alias("text")
    ).toArrow()
    passages = passages.sort_by([("label", "ascending"), ("text", "ascending")])
    languages, labels = np.unique(passages["label"].to_numpy(), return_inverse=True)

    code = build_codewords(len(languages))
    features = _extract_ngram_features(passages["text"].combine_chunks())
    weights = fit_classifiers(
        features, code[labels] > 0, 2**_FEATURE_BITS, epochs=2, rate=0.7
    )
    correct_counts = np.ones(code.shape)
    np.add.at(correct_counts, labels, features.margins(weights) * code[labels] > 0)
    return LanguageModel(
        languages.tolist(),
        code,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score_gap: float = 0.1,
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its ``score`` from 0 to 1, ``runner_up`` and ``ambiguous``.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``; ties go to the label that sorts
    first. A text that is null or has no letters is ``und`` with score 0, as is every text if the model has no
    languages. Rows are scored independently, including duplicates, and empty input returns an empty result.
    """

    def predict_batch(texts: pa.Array) -> dict:
        # The first two columns stay zero, as placeholders for a missing prediction and a missing runner-up.
        scores = np.zeros((len(texts), len(model.languages) + 2))
        labels = np.array([UNDETERMINED, None, *model.languages], object)
        if model.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = model.probabilities(
                _extract_ngram_features(texts).margins(model.weights)[has_letter]
            )
            scores[has_letter, 2:] = np.maximum(probabilities, np.finfo(float).tiny)
        best, second = np.argsort(-scores, axis=1, kind="stable")[:, :2].T
        score, second_score = (
            scores[np.arange(len(texts)), indices] for indices in (best, second)
        )
        return {
            "lang_pred": labels[best],
            "score": score,
            "runner_up": labels[np.maximum(second, 1)],
            "ambiguous": (second_score > 0) & (score - second_score < min_score_gap),
        }

    prediction = make_batched_udf(predict_batch, _PREDICTION_SCHEMA, _SLICE_BYTES)(
        text_or_empty(text_column)
    )
    # The generator blocks predicate pushdown, so a downstream filter cannot re-evaluate the UDF in a second worker.
    scored = documents.select(struct("*").alias("row"), inline(array(prediction)))
    row = reduce(
        lambda acc, name: acc.withField(name, col(name)), scored.columns[1:], col("row")
    )
    return scored.select(row.alias("row")).select("row.*")


def is_identified() -> Column:
    """Return a predicate for rows where ``identify_language`` detected an unambiguous language."""
    return (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")


def _sample_passage(chars: int) -> Column:
    num_offsets = greatest(length("text") - chars + 1, lit(1))
    return substring(
        "text",
        (deterministic_uniform("text", lit(chars)) * num_offsets).cast("int") + 1,
        lit(chars),
    )


def _extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Extract each text's hashed 2- to 4-byte n-grams, weighted by the square root of their relative frequency."""
    batches = [
        _extract_slice_ngrams(texts[batch])
        for batch in iter_slices(texts, _SLICE_BYTES)
    ] or [_extract_slice_ngrams(texts)]
    return SparseRows(*map(np.concatenate, zip(*batches)))


def _extract_slice_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract n-gram features after lowercasing and collapsing each run of non-letter ASCII characters to a space."""
    data, lengths = get_byte_view(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    row_ids = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << _FEATURE_BITS, lengths
    )
    is_letter = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[np.cumsum(lengths) - lengths] = True
    data = np.where(is_letter, data, ord(" "))[keep_mask].astype(np.uint32)
    row_ids = row_ids[keep_mask]

    ngrams, keys = data, []
    for n in (2, 3, 4):
        ngrams = ngrams[:-1] << 8 | data[n - 1 :]
        hashes = ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        keys.append(
            (hashes | row_ids[n - 1 :])[row_ids[n - 1 :] == row_ids[: len(ngrams)]]
        )
    keys, counts = run_length_encode(np.sort(np.concatenate(keys)))
    row_ids = (keys >> _FEATURE_BITS).astype(np.int64)
    values = np.sqrt(counts / np.bincount(row_ids, counts)[row_ids], dtype=np.float32)
    return (
        (keys & (2**_FEATURE_BITS - 1)).astype(np.int64),
        values,
        np.bincount(row_ids, minlength=len(lengths)),
    )
