"""Tests for language identification, including accuracy on held-out texts."""

import random

import numpy as np
import pytest

from postwharf.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_language,
    is_identified,
)
from postwharf.llm.queries import language_codes, read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.made_up import make_df


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, rng.randint(1, 80), language), language)
        for language in list(SYLLABLES) * 60
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, [*rows, (1, None, "x"), (2, "a", None)], DOCUMENT_SCHEMA)
        )
    )


@pytest.mark.parametrize(("languages", "wrong_bits"), [(2, 0), (4, 1), (6, 7), (40, 6)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = build_codewords(languages)
    decoder = LanguageModel(
        [], codewords, np.zeros(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    margins = 4.0 * codewords
    margins[:, :wrong_bits] *= -1
    assert decoder.probabilities(margins).argmax(axis=1).tolist() == list(
        range(languages)
    )


def test_unreliable_bits_are_downweighted():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[3.0, -1.0]])
    uniform_model, skewed_model = (
        LanguageModel([], codewords, np.zeros(0), np.array([bit_weights] * 2))
        for bit_weights in ([0.5] * 2, [0.1, 0.9])
    )
    assert (
        uniform_model.probabilities(margins).argmax(),
        skewed_model.probabilities(margins).argmax(),
    ) == (0, 1)


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [
        (language, generate_text(rng, size, language))
        for language in SYLLABLES
        for size in (4, 4, 20, 100_000)
    ]
    cases += [
        (
            "south",
            f"{generate_text(rng, 300)} {generate_text(rng, 9000, 'south').upper()}",
        )
    ]
    predictions_df = identify_language(
        with_conflicting_columns(make_documents_df(spark, [text for _, text in cases])),
        model,
    )
    assert model.languages == sorted(SYLLABLES)
    assert collect_sorted_rows(
        predictions_df.filter(is_identified()).select("doc_id", "lang_pred", "label")
    ) == [(doc_id, language, "extra") for doc_id, (language, _) in enumerate(cases)]


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "!? 42 😀", "One"]
    predictions = collect_by_id(
        identify_language(make_documents_df(spark, texts), model)
    )
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (predictions[doc_id].lang_pred != "und")
            == has_letter
            == (predictions[doc_id].score > 0)
        )
        assert 0 <= predictions[doc_id].score <= 1
    assert predictions[len(texts) - 1][1:] == predictions[texts.index("One")][1:]
    assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_tie_is_flagged_and_resolves_to_first_label(spark, model):
    zero_weight_model = LanguageModel(
        ["a", "b"], build_codewords(2), 0 * model.weights[:1], np.ones((2, 1))
    )
    assert collect_sorted_rows(
        identify_language(make_documents_df(spark, ["x"]), zero_weight_model)
    ) == [(0, "x", "a", 0.5, "b", True)]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([(1, "some words", "north")], ("north", 1.0))],
)
def test_handles_empty_and_single_language_training_data(spark, rows, expected):
    predictions_df = identify_language(
        make_documents_df(spark, ["x"]),
        fit_language_model(make_df(spark, rows, DOCUMENT_SCHEMA)),
    )
    assert collect_sorted_rows(predictions_df) == [(0, "x", *expected, None, False)]


@pytest.mark.sample_data
def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = (
        language_codes(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "documents"), "doc_id")
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out_df.collect()]) >= 0.98
