"""Tests that raking matches reference iterative proportional fitting (IPF) and that samples meet their targets."""

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from postwharf.llm import mixing
from postwharf.llm.mixing import TemperedTarget, mix_to_targets, build_mixture_report
from postwharf.llm.queries import source_mixture
from postwharf.llm.topics import with_topics
from postwharf.session import overriding
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    tokenize_words,
    write_table,
)
from tests.made_up import make_df

SIZED_DOCUMENT_SCHEMA = (
    "doc_id long, source string, lang string, topic string, n_tokens long"
)


def report(mixed_df, *columns):
    return {
        (row.dimension, row.value): row
        for row in build_mixture_report(mixed_df, list(columns)).collect()
    }


def test_probabilities_match_reference_ipf_and_sample_meets_all_marginals(spark):
    rng = np.random.default_rng(1)
    counts = rng.integers(300, 900, (3, 2, 2)) * np.array([6, 1, 1])[:, None, None]
    cells = [
        cell
        for cell in product(range(3), range(2), range(2))
        for _ in range(counts[cell])
    ]
    rows = [
        (doc_id, *map(str, cell), 5 + 10 * cell[1]) for doc_id, cell in enumerate(cells)
    ]
    shares = {"source": [0.4, 0.3, 0.3], "lang": [0.4, 0.6], "topic": [0.7, 0.3]}
    token_counts = counts * np.array([5, 15])[:, None]
    probabilities = np.ones(counts.shape)
    for _, (axis, target_shares) in product(range(50), enumerate(shares.values())):
        marginal = (token_counts * probabilities).sum(
            axis=tuple({0, 1, 2} - {axis}), keepdims=True
        )
        probabilities *= (
            0.1
            * token_counts.sum()
            * np.reshape(target_shares, marginal.shape)
            / marginal
        )

    targets = {
        column: dict(enumerate(target_shares))
        for column, target_shares in shares.items()
    }
    mixed_df = mix_to_targets(
        make_df(spark, rows, SIZED_DOCUMENT_SCHEMA),
        targets,
        token_share=0.1,
        tolerance=1e-5,
    )
    actual_rows = collect_sorted_rows(
        mixed_df.select(*shares, "probability").distinct()
    )
    assert [row[-1] for row in actual_rows] == pytest.approx(
        probabilities.ravel(), rel=1e-4
    )
    for (column, value), row in report(mixed_df, *shares).items():
        assert row.expected == pytest.approx(
            0.1 * token_counts.sum() * shares[column][int(value)], rel=1e-4
        )
        assert row.sampled == pytest.approx(row.expected, rel=0.12)


def test_compensates_for_saturated_cell_and_fully_samples_undersized_source(spark):
    sizes = {
        ("a", "x"): 900,
        ("a", "y"): 100,
        ("b", "x"): 400,
        ("b", "y"): 150,
        ("short", "x"): 10,
    }
    rows = [
        (doc_id, *cell, None, size) for doc_id, (cell, size) in enumerate(sizes.items())
    ]
    targets = {
        "source": {"a": 380, "b": 380, "short": 20, "absent": 500},
        "lang": {"x": 0.7, "y": 0.3},
    }
    mixed_df = mix_to_targets(make_df(spark, rows, SIZED_DOCUMENT_SCHEMA), targets)
    assert collect_sorted_rows(
        mixed_df.filter("probability > 0.97").select("doc_id")
    ) == [(3,), (4,)]
    expected_tokens = {
        value: row.expected
        for (_, value), row in report(mixed_df, "source", "lang").items()
    }
    assert expected_tokens == pytest.approx(
        {"a": 380, "b": 380, "short": 10, "x": 539, "y": 231}, rel=0.02
    )


def test_handles_nulls_duplicates_and_extra_columns(spark):
    rows = [
        (None, None, "x", None, 100),
        (1, "a", "x", None, None),
        (2, "b", "x", None, -5),
        (3, "c", "y", None, 0),
    ]
    rows += [(doc_id, "a", "x", None, 10) for doc_id in range(10, 30)] * 2
    documents_df = with_conflicting_columns(make_df(spark, rows, SIZED_DOCUMENT_SCHEMA))
    mixed_df = mix_to_targets(
        documents_df,
        {"source": TemperedTarget(0.5), "topic": TemperedTarget(0)},
        token_share=0.3,
    )
    assert mixed_df.columns == [*documents_df.columns, "probability", "selected"]
    probabilities = dict(collect_sorted_rows(mixed_df.select("source", "probability")))
    assert probabilities == pytest.approx({None: 0.5, "a": 0.25, "b": 0.3, "c": 0.3})
    assert (
        mixed_df.count(),
        mixed_df.select("doc_id", "selected").distinct().count(),
    ) == (44, 24)


def test_cells_of_skewed_language_stay_distributed_across_tasks(spark):
    cells_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "'x' AS lang", "1 AS tokens", "0.5D AS probability"
    )
    scaled_df = mixing._Dimension(
        "lang", {"x": 1}, tokens_per_weight=1000, small=True
    ).scale(cells_df)
    task_counts_df = (
        scaled_df.select(spark_partition_id().alias("task"), "probability")
        .groupBy("task", "probability")
        .count()
    )
    assert collect_sorted_rows(task_counts_df) == [
        (task, 0.25, 1000) for task in range(4)
    ]


def test_raking_handles_dimension_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 1000)
    columns = (
        "id AS doc_id",
        "id % 2000 AS source",
        "id DIV 2000 AS lang",
        "10 + id % 2 * 20 AS n_tokens",
    )
    targets = {"source": TemperedTarget(0), "lang": TemperedTarget(1)}
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_to_targets(
            spark.range(6000).selectExpr(*columns), targets, token_share=0.3
        )
    assert collect_sorted_rows(
        mixed_df.select("n_tokens", F.round("probability", 9)).distinct()
    ) == [(10, 0.6), (30, 0.2)]


def test_top_weighted_keywords_become_topic_labels(spark):
    texts = [
        "The Harbour, the harbour and the weather",
        "harbour weather",
        "weather " * 50_000,
        "garden",
        "to be",
    ]
    topics_df = with_topics(
        with_conflicting_columns(make_documents_df(spark, texts + EDGE_CASE_TEXTS[:4])),
        topics=2,
    )
    assert collect_sorted_rows(topics_df.select("doc_id", "topic")) == list(
        enumerate(["harbour", *["weather"] * 2, *["other"] * 6])
    )


def test_mixture_preserves_topic_proportions(spark, tmp_path):
    keywords = [f"subject{letter}" for letter in "abcdefghijklmnopqrst"]
    keyword_sources = [
        (word, source)
        for i, word in enumerate(keywords)
        for source in ["web"] * (i + 2) + ["books"] * 8
    ]
    rows = [
        (doc_id, word, "north", source)
        for doc_id, (word, source) in enumerate(keyword_sources)
    ]
    marginals = report(
        source_mixture(
            spark, write_table(tmp_path, "documents", rows, DOCUMENT_SCHEMA)
        ),
        "topic",
    )
    sampling_rates = {
        topic: row.expected / row.tokens for (_, topic), row in marginals.items()
    }
    assert sampling_rates == pytest.approx(dict.fromkeys(keywords, 0.5), rel=0.01)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_computes_token_counts_and_probabilities_without_python_udfs(
    spark, tmp_path, capsys, texts
):
    mixed_df = source_mixture(
        spark,
        write_table(tmp_path, "documents", list(enumerate(texts)), DOCUMENT_SCHEMA),
    )
    token_counts = collect_sorted_rows(
        mixed_df.filter("probability BETWEEN 0 AND 1").select("doc_id", "n_tokens")
    )
    assert token_counts == [
        (doc_id, len(tokenize_words(text))) for doc_id, text in enumerate(texts)
    ]
    mixed_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
