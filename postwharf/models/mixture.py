"""Mixture of unigrams (Nigam et al., 2000): a topic model for short texts that assumes one topic per document.

The model is fitted by expectation maximization (EM). Each iteration scans all documents: every task computes the
expected word counts per topic for its partition, and Spark sums them. Only the aggregated counts are collected to the
driver. The vocabulary is not pruned; feature hashing bounds the size of the count matrix.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, lit, pmod, transform

from postwharf.sources.scratch import ScratchSpace

_NUM_BUCKETS = 2**19
_SMOOTHING = 0.1
_CONVERGENCE_THRESHOLD = 0.01


class TopicMixture:
    """Topic model fitted to ``documents``, which must have an array column ``words``.

    ``weight_fn`` assigns each word a weight of at most 1. Very common words are further down-weighted, as are rare
    words, which only reinforce their own topic assignment. EM iterates until the expected counts converge.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight_fn: Callable[[Column], Column],
        topics: int,
        seed: int,
        scratch: ScratchSpace,
    ) -> None:
        by_bucket = documents.select(explode("words").alias("word")).groupBy(
            _hash_to_bucket(col("word")).alias("bucket")
        )
        bucket_stats = (
            by_bucket.agg(count("*"), F.max(weight_fn(col("word"))))
            .toArrow()
            .sort_by("bucket")
        )
        buckets, frequencies, weights = (
            column.to_numpy() for column in bucket_stats.columns
        )
        rarity = np.maximum(1 - frequencies / (documents.count() + 1), 0.1)
        self._weights = weights * frequencies / (frequencies + 1) * rarity**2
        self._topics = topics
        word_ids = _make_bucket_index_udf(buckets)(transform("words", _hash_to_bucket))
        self._documents = scratch.keep(documents.withColumn("numbers", word_ids))
        # Initialize with random word weights: random document assignments give near-identical topics on large inputs.
        self._counts = np.random.default_rng(seed).gamma(
            100.0, size=(len(buckets), topics)
        )
        delta = np.inf
        while len(buckets) and delta > _CONVERGENCE_THRESHOLD * (
            frequencies @ self._weights
        ):
            previous_counts = self._counts
            self._counts = self._expected_counts()
            delta = np.abs(self._counts - previous_counts).sum() / 2

    def labelled(self) -> DataFrame:
        """Return the documents with their most likely ``topic``, which is null for empty documents."""
        if not len(self._counts):
            return self._documents.withColumn("topic", lit(None).cast("int"))
        compute_posteriors = self._memberships()

        @arrow_udf("int")
        def predict_topic(words: pa.Array) -> pa.Array:
            is_empty = np.diff(words.offsets) == 0
            return pa.array(
                compute_posteriors(words).argmax(axis=0), pa.int32(), mask=is_empty
            )

        return self._documents.withColumn("topic", predict_topic("numbers"))

    def _memberships(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a serializable function that computes a batch's topic posteriors, with shape (topics, documents)."""
        totals = self._counts.sum(axis=0)
        word_log_probs = np.log(self._counts / totals).T.copy() * self._weights
        log_priors = np.log(totals)[:, None]

        def compute_posteriors(words: pa.Array) -> np.ndarray:
            word_ids = words.flatten().to_numpy()
            doc_ids = np.repeat(np.arange(len(words)), np.diff(words.offsets))
            log_joint = log_priors + [
                np.bincount(doc_ids, topic[word_ids], len(words))
                for topic in word_log_probs
            ]
            unnormalized = np.exp(log_joint - log_joint.max(axis=0))
            return unnormalized / unnormalized.sum(axis=0)

        return compute_posteriors

    def _expected_counts(self) -> np.ndarray:
        compute_posteriors = self._memberships()
        vocab_size = len(self._weights)
        topic_cols = [f"topic_{topic_id}" for topic_id in range(self._topics)]

        def accumulate_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(topic_cols), vocab_size))
            for batch in batches:
                words = batch["numbers"]
                word_ids = words.flatten().to_numpy()
                doc_lengths = np.diff(words.offsets)
                for topic, probabilities in enumerate(compute_posteriors(words)):
                    counts[topic] += np.bincount(
                        word_ids, probabilities.repeat(doc_lengths), vocab_size
                    )
            seen_ids = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                [seen_ids, *counts[:, seen_ids]], ["word", *topic_cols]
            )

        schema = ", ".join(["word long", *(f"{name} double" for name in topic_cols)])
        partial_counts = self._documents.select("numbers").mapInArrow(
            accumulate_counts, schema
        )
        totals = partial_counts.groupBy("word").sum(*topic_cols).toArrow()
        counts = np.zeros((vocab_size, self._topics))
        counts[totals["word"].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in totals.columns[1:]]
        )
        return counts * self._weights[:, None] + _SMOOTHING


def _hash_to_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_NUM_BUCKETS))


def _make_bucket_index_udf(buckets: np.ndarray) -> Callable:
    """Create a UDF that maps each hash bucket in an array to its index in the observed ``buckets``."""

    @arrow_udf("array<int>")
    def to_word_ids(words: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            words.offsets, pc.index_in(words.values, pa.array(buckets))
        )

    return to_word_ids
