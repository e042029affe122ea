"""Tests for the Pitman-Yor language model against exact counts, enumerated seatings and a sequential Gibbs sampler."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from postwharf.llm.pitman_yor import score_texts
from postwharf.llm.queries import pitman_yor_scores
from postwharf.llm.seating import sample_gamma, sample_table_counts, log_stirling
from tests.compare import assert_matches_reference_query, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
    tokenize_words,
    write_table,
)
from tests.made_up import make_df

KEYS = np.arange(40_000, dtype=np.uint64)
BOUNDARY_TOKEN = " "


def generate_markov_texts(num_texts):
    """Generate synthetic texts from a Markov chain in which each word often determines the next."""
    rng = random.Random(1)

    def sample_text():
        word_ids = [0]
        for _ in range(rng.randint(5, 40)):
            word_ids.append(
                word_ids[-1] * 7 % 50 + 1
                if rng.random() < 0.4
                else int(rng.paretovariate(0.6))
            )
        return " ".join(f"w{word_id}" for word_id in word_ids[1:])

    return [sample_text() for _ in range(num_texts)]


def extract_bigrams(text):
    words = tokenize_words(text)
    return list(zip([BOUNDARY_TOKEN, *words], [*words, BOUNDARY_TOKEN]))


class ReferenceRestaurant:
    """Reference Chinese restaurant process that stores a list of table sizes for each word (dish)."""

    def __init__(self, discount, parent, rng):
        self.discount = discount
        self.parent = parent
        self.draw = rng
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def opening(self, word):
        parent_probability = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        return (1 + self.discount * self.tables) * parent_probability

    def probability(self, word):
        return (
            sum(size - self.discount for size in self.sizes[word]) + self.opening(word)
        ) / (1 + self.customers)

    def move(self, word, delta):
        sizes = self.sizes[word]
        weights = (
            [size - self.discount for size in sizes] + [self.opening(word)]
            if delta > 0
            else sizes
        )
        (table,) = self.draw.choices(range(len(weights)), weights)
        previous_table_count = len(sizes)
        sizes.append(0)
        sizes[table] += delta
        sizes[:] = filter(None, sizes)
        self.customers, self.tables = (
            self.customers + delta,
            self.tables + len(sizes) - previous_table_count,
        )
        if len(sizes) != previous_table_count and isinstance(
            self.parent, ReferenceRestaurant
        ):
            self.parent.move(word, delta)


def compute_reference_scores(training_texts, texts):
    def estimate_discount(counts):
        singletons, doubletons = (
            sum(count == frequency for count in counts.values()) for frequency in (1, 2)
        )
        return min((singletons + 1) / (singletons + 2 * doubletons + 2), 0.9)

    rng = random.Random(2)
    bigrams = [bigram for text in training_texts for bigram in extract_bigrams(text)]
    word_counts = Counter(word for _, word in bigrams)
    bigram_discount = estimate_discount(Counter(bigrams))
    root = ReferenceRestaurant(
        estimate_discount(word_counts), 1 / (len(word_counts) + 1), rng
    )
    restaurants = defaultdict(lambda: ReferenceRestaurant(bigram_discount, root, rng))
    mean_probabilities = Counter()
    for sweep in range(12):
        for context, word in bigrams:
            for delta in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, delta)
        for context, word in (
            {bigram for text in texts for bigram in extract_bigrams(text)}
            if sweep >= 6
            else ()
        ):
            mean_probabilities[context, word] += (
                restaurants[context].probability(word) / 6
            )
    return [
        sum(math.log10(mean_probabilities[bigram]) for bigram in extract_bigrams(text))
        for text in texts
    ]


TEXTS = generate_markov_texts(200) + EDGE_CASE_TEXTS * 2


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("texts"),
        "documents",
        list(enumerate(TEXTS)),
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def scores(spark, folder):
    return pitman_yor_scores(spark, folder)


def test_table_count_distribution_matches_exact_enumeration():
    discount, new_table_weight, seatings = 0.6, 1.7, [((), 1.0)]
    for _ in range(6):
        seatings = [
            ((*sizes, 1), weight * new_table_weight) for sizes, weight in seatings
        ] + [
            (
                (*sizes[:table], size + 1, *sizes[table + 1 :]),
                weight * (size - discount),
            )
            for sizes, weight in seatings
            for table, size in enumerate(sizes)
        ]
    exact_weights = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    samples = sample_table_counts(
        np.full(len(KEYS), 6), np.full(len(KEYS), new_table_weight), discount, KEYS
    )
    assert np.bincount(samples) / len(KEYS) == pytest.approx(
        exact_weights / exact_weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("discount", [0.1, 0.5, 0.9])
@pytest.mark.parametrize("opening", [1e-6, 5.0, 150.0, 3000.0, 1e9])
def test_table_counts_approximate_exact_moments_for_many_customers(discount, opening):
    table_counts = np.arange(601)
    log_weights = log_stirling(600, discount)[600] + table_counts * math.log(opening)
    weights = np.exp(log_weights - log_weights.max())
    expected_mean = np.average(table_counts, weights=weights)
    samples = sample_table_counts(
        np.full(len(KEYS), 600), np.full(len(KEYS), opening), discount, KEYS
    )
    assert samples.mean() == pytest.approx(expected_mean, rel=0.02, abs=0.5)
    assert samples.std() == pytest.approx(
        np.average((table_counts - expected_mean) ** 2, weights=weights) ** 0.5,
        rel=0.1,
        abs=0.05,
    )


def test_gamma_sample_mean_and_variance_match_shape():
    samples = sample_gamma(np.full(len(KEYS), 2.5), KEYS)
    assert (samples.mean(), samples.var()) == pytest.approx((2.5, 2.5), rel=0.03)


@pytest.mark.parametrize("shape", [0.1, 0.5, 1.0, 7.0, 1e9])
def test_gamma_samples_match_distribution_and_are_independent_of_batching(shape):
    samples = sample_gamma(np.full(len(KEYS), shape), KEYS)
    levels = np.linspace(0.01, 0.99, 50)
    quantiles = np.quantile(np.random.default_rng(1).gamma(shape, size=400_000), levels)
    assert (samples[:, None] <= quantiles).mean(axis=0) == pytest.approx(
        levels, abs=0.01
    )
    assert sample_gamma(np.full(100, shape), KEYS[500:600]) == pytest.approx(
        samples[500:600], rel=1e-12
    )


@pytest.mark.parametrize("discount", [0.1, 0.9])
def test_negligible_parent_probability_yields_one_table(discount):
    customer_counts = np.array([2, 128, 129, 10**9])
    assert (
        sample_table_counts(
            customer_counts, np.full(4, 1e-110), discount, KEYS[:4]
        ).tolist()
        == [1] * 4
    )


def test_counts_and_base_scores_match_reference_query(scores, folder):
    assert_matches_reference_query(
        scores.drop("score", "perplexity"), "unigram_scores", folder
    )


def test_scores_match_reference_gibbs_sampler(scores):
    scores_by_id = collect_by_id(scores)
    expected = compute_reference_scores(
        [
            text
            for doc_id, text in enumerate(TEXTS)
            if not scores_by_id[doc_id].held_out
        ],
        TEXTS,
    )
    assert [
        scores_by_id[doc_id].score for doc_id in range(len(TEXTS))
    ] == pytest.approx(expected, rel=0.03, abs=0.6)
    assert sum(row.score for row in scores_by_id.values()) == pytest.approx(
        sum(expected), rel=0.003
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(scores):
    held_out_rows = scores.filter("held_out").collect()
    assert sum(row.score for row in held_out_rows) > 0.9 * sum(
        row.base_score for row in held_out_rows
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in held_out_rows
    )


def test_scores_are_independent_of_partitioning_and_non_training_rows(spark, scores):
    scores_by_id = collect_by_id(scores)
    rows = [
        (doc_id, text, not scores_by_id[doc_id].held_out)
        for doc_id, text in enumerate(TEXTS)
    ]
    extra_rows = [
        (None, "w1 w8 never seen " * 1000, False),
        (-1, "w1", None),
        (-1, "w1", None),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, rows + extra_rows, "doc_id long, text string, learn boolean")
    )
    rescored_df = score_texts(documents_df.repartition(5), col("learn"), shard_size=250)
    assert collect_sorted_rows(
        rescored_df.filter("doc_id >= 0").select("doc_id", "score")
    ) == collect_sorted_rows(scores.select("doc_id", "score"))
    extra_df = rescored_df.filter("doc_id < 0 OR doc_id IS NULL").select(
        "doc_id", "trained_on", "n_tokens", "n_known"
    )
    assert collect_sorted_rows(extra_df) == [
        (None, False, 4001, 2001),
        (-1, False, 2, 2),
        (-1, False, 2, 2),
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_texts(
        make_documents_df(spark, ["a b", None]), lit(False), burn_in=0, samples=1
    )
    assert collect_sorted_rows(untrained_df) == [
        (0, False, 3, 0, 0, 0.0, 0.0, 1.0),
        (1, False, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
    assert (
        score_texts(
            make_documents_df(spark, []), lit(True), burn_in=0, samples=1
        ).collect()
        == []
    )
