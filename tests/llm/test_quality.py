"""Test the co-trained quality classifier's accuracy on unlabelled and held-out documents."""

import random

import numpy as np
import pytest

from postwharf.llm.linear import fit_calibration, sigmoid
from postwharf.llm.quality import score_quality
from postwharf.llm.queries import read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

LABEL_SCHEMA = "doc_id long, quality int"


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(1)
    margins = rng.normal(scale=4, size=(20_000, 1))
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins[:, 0] - 1)
    assert fit_calibration(margins, labels) == pytest.approx([0.5, -1], abs=0.05)


def test_co_training_propagates_labels_between_views(spark):
    rng = random.Random(2)

    def generate_spam():
        return "!! ".join(generate_text(rng, 40).upper().split())

    # Synthetic pages. Only the first two categories are labelled; each of the others resembles them in only one view.
    categories = [
        (lambda: generate_text(rng, 56), "library"),
        (generate_spam, "farm"),
        (lambda: generate_text(rng, 45, "west"), "farm"),
        (generate_spam, "mill"),
    ]
    rows = [
        (1000 * k + n, make_text(), "north", source)
        for k, (make_text, source) in enumerate(categories)
        for n in range(300)
    ]
    probes = [
        (-1, generate_text(rng, 45, "west"), "north", "elsewhere"),
        (-2, generate_text(rng, 56), "north", "mill"),
    ]
    documents = make_df(spark, rows + probes, DOCUMENT_SCHEMA)
    labels = make_df(
        spark,
        [(doc_id, int(doc_id < 1000)) for doc_id, *_ in rows if doc_id < 2000],
        LABEL_SCHEMA,
    )
    baseline, co_trained = (
        collect_by_id(score_quality(documents, labels, rounds=rounds))
        for rounds in (0, 2)
    )
    assert baseline[-1].content_score > 0.5 > co_trained[-1].content_score
    assert co_trained[-2].metadata_score < min(0.2, baseline[-2].metadata_score)
    assert all(co_trained[doc_id].keep for doc_id in range(300))


def test_edge_case_rows_get_one_score_each(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, "long text " * 100_000),
    ]
    labels = [(1, 0), (3, 1), (3, 0), (3, 1), (4, None), (None, 0), (50, 1), (99, 0)]
    scores = score_quality(
        with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)),
        make_df(spark, labels, LABEL_SCHEMA),
        rounds=1,
    )
    scores = scores.collect()
    assert len(scores) == len(rows) == len(set(scores)) + 1
    assert {row.doc_id for row in scores if row.labelled} == {1, 3, 50}
    assert all(0 <= row.score <= 1 and row.keep == (row.score >= 0.5) for row in scores)


def test_scores_are_neutral_without_labels(spark):
    labels = make_df(spark, [], LABEL_SCHEMA)
    assert collect_sorted_rows(
        score_quality(make_df(spark, [(1, "a")], DOCUMENT_SCHEMA), labels)
    ) == [(1, 0.5, 0.5, 0.5, True, False)]
    assert (
        score_quality(make_df(spark, [], DOCUMENT_SCHEMA), labels, rounds=1).collect()
        == []
    )


@pytest.mark.sample_data
def test_held_out_accuracy_and_calibration_on_sample_data(spark, data_root):
    documents, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores = score_quality(documents, labels.filter("doc_id % 3 != 0"))
    held_out = scores.filter("NOT labelled").join(labels, "doc_id").toArrow()
    score, keep, quality = (
        held_out[name].to_numpy() for name in ("score", "keep", "quality")
    )
    assert keep[quality == 1].mean() >= 0.99 and keep[quality == 0].mean() <= 0.1
    assert np.mean((score - quality) ** 2) <= 0.01
