"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses content features: words, writing style and repetition. The other uses only page metadata: source,
size and layout. In each round both score all unlabelled documents, and each is retrained with the other's
high-confidence predictions as pseudo-labels. Both are calibrated on held-out labels.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    size,
    split,
    tanh,
    xxhash64,
)

from postwharf.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    get_positions_in_row,
    get_byte_view,
    get_row_indices,
    row_sums,
    run_length_encode,
)
from postwharf.llm.frames import (
    make_batched_udf,
    sample_per_group,
    text_or_empty,
    deterministic_uniform,
    workspace,
)
from postwharf.llm.linear import SparseRows, fit_calibration, fit_classifiers
from postwharf.llm.words import hash_words
from postwharf.operators.joins import lookup_join
from postwharf.operators.picking import greatest_per_key
from postwharf.sources.scratch import materialize

_NUM_FEATURES = 2**16
_SLICE_BYTES = 2**19
_CALIBRATION_FRACTION = 0.3

# Each style metric is binned at coarse, medium and fine resolution.
_BINS = (5, 12, 30)
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_STYLE_FEATURES = len(_BINS) * (len(_CHARACTER_CLASSES) + 4)


@dataclass(frozen=True)
class _View:
    """A calibrated classifier for one feature column."""

    column: str
    read: Callable[[pa.Array], SparseRows]
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        column: str,
        decode: Callable,
        train_set: pa.Table,
        calibration_set: pa.Table,
    ) -> "_View":
        train_rows, calibration_rows = (
            decode(table[column].combine_chunks())
            for table in (train_set, calibration_set)
        )
        weights = fit_classifiers(
            train_rows,
            train_set["label"].to_numpy()[:, None],
            _NUM_FEATURES,
            epochs=3,
            rate=0.2,
        )
        slope, intercept = fit_calibration(
            calibration_rows.margins(weights), calibration_set["label"].to_numpy()
        )
        return cls(column, decode, weights * np.float32(slope), intercept)

    def log_odds(self, features: pa.Array) -> np.ndarray:
        return self.read(features).margins(self.weights)[:, 0] + self.intercept

    def log_odds_column(self) -> Column:
        @arrow_udf("double")
        def predict_log_odds(features: pa.Array) -> pa.Array:
            return pa.array(self.log_odds(features))

        return predict_log_odds(self.column)


def score_quality(
    documents_df: DataFrame,
    labels_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata_columns: Sequence[str] = ("source", "lang"),
    max_labelled: int = 6000,
    rounds: int = 3,
    max_pseudo_labels: int = 300,
    min_confidence: float = 0.95,
) -> DataFrame:
    """Score the quality of every document, training on the IDs that ``labels_df`` marks as good (1) or bad (0).

    Returns one row per input row: the ID, the probability of being good from each view (``content_score``,
    ``metadata_score``) and from both combined (``score``), ``keep`` (``score`` is at least 0.5) and ``labelled``. The
    classifiers are fitted on at most ``max_labelled`` labelled documents. Each round adds at most ``max_pseudo_labels``
    examples per view and class, sampled from the remaining documents that the other view classifies with at least
    ``min_confidence``.

    Null text is treated as empty, and null metadata as a separate category. Labels with a null value or ID are
    ignored. Multiple labels for an ID are resolved by majority vote, with ties counted as good. Duplicate rows get the
    same scores. With no labels all scores are 0.5, and empty input gives an empty result.
    """
    text = text_or_empty(text_column)
    content = make_batched_udf(_content_features, "features binary", _SLICE_BYTES)(
        text
    )["features"]
    metadata = _metadata_features(text, metadata_columns)
    majority_label = (avg(col(label_column).cast("double")) >= 0.5).cast("int")
    resolved_labels_df = (
        labels_df.groupBy(id_column).agg(majority_label).toDF("id", "label").dropna()
    )
    with workspace(documents_df.sparkSession) as scratch:
        features_df = scratch.keep(
            documents_df.select(id_column, content, metadata).toDF(
                "id", "content", "metadata"
            )
        )
        sampled_labels_df = sample_per_group(
            resolved_labels_df.join(features_df.select("id"), "id", "left_semi"),
            lit(0),
            max_labelled,
        )
        sampled_labels_df = broadcast(scratch.keep(sampled_labels_df))
        labelled = greatest_per_key(
            features_df.join(sampled_labels_df, "id"),
            ["id"],
            ["content", "metadata", "label"],
        ).drop("id")
        labelled = _collect_in_hash_order(
            labelled.withColumn(
                "held_back", deterministic_uniform("content") < _CALIBRATION_FRACTION
            )
        )
        calibration_set = labelled.filter(pc.field("held_back"))
        train_set = labelled.filter(~pc.field("held_back"))
        unlabelled_df = features_df.join(sampled_labels_df, "id", "left_anti").drop(
            "id"
        )
        views = _co_train(
            train_set,
            calibration_set,
            unlabelled_df,
            rounds,
            max_pseudo_labels,
            min_confidence,
        )

        view_log_odds = np.column_stack(
            [
                view.log_odds(calibration_set[view.column].combine_chunks())
                for view in views
            ]
        )
        content_weight, metadata_weight, intercept = fit_calibration(
            view_log_odds, calibration_set["label"].to_numpy()
        ).tolist()
        scored_df = features_df.withColumns(
            {view.column: view.log_odds_column() for view in views}
        )
        scored_df = materialize(lookup_join(scored_df, resolved_labels_df, ["id"]))
    combined_log_odds = (
        content_weight * col("content") + metadata_weight * col("metadata") + intercept
    )
    return scored_df.select(
        col("id").alias(id_column),
        _sigmoid(col("content")).alias("content_score"),
        _sigmoid(col("metadata")).alias("metadata_score"),
        _sigmoid(combined_log_odds).alias("score"),
        (combined_log_odds >= 0).alias("keep"),
        col("label").isNotNull().alias("labelled"),
    )


def _co_train(
    train_set: pa.Table,
    calibration_set: pa.Table,
    unlabelled_df: DataFrame,
    rounds: int,
    max_pseudo_labels: int,
    min_confidence: float,
) -> list[_View]:
    decoders = {
        "content": _content_to_sparse_rows,
        "metadata": _metadata_to_sparse_rows,
    }
    train_by_view = {column: train_set.select([column, "label"]) for column in decoders}
    views = [
        _View.fit(column, decode, train_by_view[column], calibration_set)
        for column, decode in decoders.items()
    ]
    for round_index in range(rounds):
        view_log_odds = array(*(view.log_odds_column() for view in views))
        scored_df = unlabelled_df.select(
            "*", posexplode(view_log_odds).alias("teacher", "log_odds")
        )
        confident_df = scored_df.filter(
            F.abs("log_odds") >= math.log(min_confidence / (1 - min_confidence))
        )
        confident_df = confident_df.withColumn(
            "label", (col("log_odds") > 0).cast("int")
        ).drop("log_odds")
        pseudo_labelled = _collect_in_hash_order(
            sample_per_group(
                confident_df,
                2 * col("teacher") + col("label"),
                max_pseudo_labels,
                round_index,
            )
        )
        for view_index, column in enumerate(decoders):
            new_examples = pseudo_labelled.filter(
                pc.not_equal(pseudo_labelled["teacher"], view_index)
            ).select([column, "label"])
            train_by_view[column] = pa.concat_tables(
                [train_by_view[column], new_examples], promote_options="permissive"
            )
        views = [
            _View.fit(column, decode, train_by_view[column], calibration_set)
            for column, decode in decoders.items()
        ]
    return views


def _collect_in_hash_order(sample_df: DataFrame) -> pa.Table:
    return (
        sample_df.withColumn("order", xxhash64("*"))
        .toArrow()
        .sort_by("order")
        .drop_columns("order")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)


def _metadata_features(text: Column, columns: Sequence[str]) -> Column:
    """Hash the metadata columns and log2-bucketed size and layout metrics into feature indices."""
    num_bytes = octet_length(text)
    num_lines = size(split(text, "\n"))
    layout_buckets = [
        floor(log2(metric + 1))
        for metric in (num_bytes, num_lines, num_bytes / num_lines)
    ]
    values = [lit(0), *map(col, columns), *layout_buckets]
    hashes = [
        xxhash64(lit(index), value.cast("string")) for index, value in enumerate(values)
    ]
    return array(*(pmod(value, lit(_NUM_FEATURES)) for value in hashes)).cast(
        "array<int>"
    )


def _metadata_to_sparse_rows(column: pa.Array) -> SparseRows:
    features = column.flatten().to_numpy()
    return SparseRows(
        features, np.ones(len(features), np.float32), column.value_lengths().to_numpy()
    )


def _content_features(texts: pa.Array) -> dict:
    """Encode each text as 16-bit feature hashes: its binned style metrics followed by its distinct words."""
    (data, sizes), (hashes, lengths) = get_byte_view(texts), hash_words(texts)
    row_indices = get_row_indices(lengths)
    token_counts = np.maximum(lengths, 1)
    prev_hashes = np.where(get_positions_in_row(lengths) > 0, np.roll(hashes, 1), 0)
    word_keys, _ = run_length_encode(
        np.sort(row_indices * _NUM_FEATURES + (hashes % _NUM_FEATURES).astype(np.int64))
    )
    bigram_keys, _ = run_length_encode(
        np.sort(
            row_indices << 32
            | (splitmix64(prev_hashes) + hashes >> 32).astype(np.int64)
        )
    )
    num_distinct_words = np.bincount(word_keys // _NUM_FEATURES, minlength=len(sizes))
    byte_counts = np.bincount(
        get_row_indices(sizes) * 256 + data, minlength=len(sizes) * 256
    ).reshape(-1, 256)
    style_ratios = np.column_stack(
        [
            *(
                byte_counts[:, list(char_class)].sum(axis=1) / np.maximum(sizes, 1)
                for char_class in _CHARACTER_CLASSES
            ),
            lengths / np.maximum(sizes, 1),
            num_distinct_words / token_counts,
            np.bincount(bigram_keys >> 32, minlength=len(sizes)) / token_counts,
            row_sums(hashes == prev_hashes, lengths) / token_counts,
        ]
    )
    bins = np.hstack([np.sqrt(style_ratios) * num_bins for num_bins in _BINS]).astype(
        np.uint64
    )
    style_features = splitmix64(
        bins * _NUM_STYLE_FEATURES + np.arange(_NUM_STYLE_FEATURES, dtype=np.uint64)
    ).astype(np.uint16)
    insert_offsets = np.repeat(
        lengths_to_offsets(num_distinct_words)[:-1], _NUM_STYLE_FEATURES
    )
    features = np.insert(
        word_keys.astype(np.uint16), insert_offsets, style_features.ravel()
    )
    return {
        "features": [
            row.tobytes()
            for row in np.split(
                features, np.cumsum(num_distinct_words + _NUM_STYLE_FEATURES)[:-1]
            )
        ]
    }


def _content_to_sparse_rows(column: pa.Array) -> SparseRows:
    """Decode content features, L2-normalizing each text's word features to match the weight of one style feature."""
    data, sizes = get_byte_view(column)
    lengths = sizes // 2
    values = np.repeat(
        np.maximum(lengths - _NUM_STYLE_FEATURES, 1).astype(np.float32) ** -0.5, lengths
    )
    values[lengths_to_offsets(lengths)[:-1, None] + np.arange(_NUM_STYLE_FEATURES)] = 1
    return SparseRows(data.view(np.uint16), values, lengths)
