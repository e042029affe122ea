"""Tests for the corpus pipeline on documents with injected data quality issues. The credential used here is fake."""

import random

import pytest

import corpus_pipeline
from postwharf.llm.byte_bpe import decode_tokens
from postwharf.llm.queries import RANK_FILE
from postwharf.llm.vocabularies import resolve_vocabulary_path
from postwharf.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.made_up import make_df

CLEAN_DOC_IDS = range(400)
LEAK, UNLABELLED, LONG = 500, 501, 502


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    languages = [rng.choice(["north", "south"]) for _ in CLEAN_DOC_IDS]
    clean_rows = [
        (
            n,
            generate_text(rng, 80, languages[n]),
            languages[n],
            "large" if n % 10 else "small",
        )
        for n in CLEAN_DOC_IDS
    ]
    return [
        *clean_rows,
        clean_rows[0],
        (LEAK, f"{generate_text(rng, 40)} password: {'x7' * 8}", "north", "small"),
        (UNLABELLED, generate_text(rng, 40, "south"), None, None),
        (LONG, generate_text(rng, 20_000), "north", "large"),
        (None, generate_text(rng, 40), "north", "small"),
        (600, None, "north", "small"),
        (601, "12 !?", "north", "small"),
        (602, "", None, None),
        (700, *clean_rows[1][1:]),
        (701, replace_random_words(rng, clean_rows[2][1], 1), *clean_rows[2][2:]),
    ]


@pytest.fixture(scope="module")
def outputs(spark, rows, tokenizer_dir):
    documents_df = make_df(spark, rows, DOCUMENT_SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = stage_outputs[name] = materialize(
            stage(spark, with_conflicting_columns(documents_df), "")
        )
    return stage_outputs


def test_intermediate_stages_preserve_document_schema(spark, outputs):
    assert [df.dtypes for df in list(outputs.values())[:-1]] == [
        make_df(spark, [], DOCUMENT_SCHEMA).dtypes
    ] * 4


def test_filters_remove_only_invalid_and_duplicate_documents(outputs):
    valid_ids = {*CLEAN_DOC_IDS, LEAK, UNLABELLED, LONG, None}
    identified_by_id = collect_by_id(outputs["language_id"])
    assert (
        set(identified_by_id) == valid_ids | {700, 701}
        and identified_by_id[UNLABELLED].lang == "south"
    )
    assert set(collect_by_id(outputs["near_duplicates"])) == valid_ids and outputs[
        "near_duplicates"
    ].count() == len(valid_ids)


def test_language_filter_classifies_each_text_once(spark, rows, capsys):
    corpus_pipeline.keep_known_languages(
        spark, make_df(spark, rows, DOCUMENT_SCHEMA), ""
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_only_the_secret_is_masked(outputs):
    before = collect_by_id(outputs["near_duplicates"])
    after = collect_by_id(outputs["secret_scan"])
    assert [
        doc_id for doc_id in before if before[doc_id].text != after[doc_id].text
    ] == [LEAK]
    assert after[LEAK].text.endswith(" password: <SECRET>") and after[
        LEAK
    ].n_chars == len(after[LEAK].text)


def test_mixing_samples_small_source_at_higher_rate(outputs):
    sampled_by_id = collect_by_id(outputs["source_mixing"])
    assert set(sampled_by_id.values()) < set(outputs["secret_scan"].collect())
    assert (
        sum(n in sampled_by_id for n in CLEAN_DOC_IDS if n % 10 == 0) / 40
        > 1.5 * sum(n in sampled_by_id for n in CLEAN_DOC_IDS if n % 10) / 360
        > 0.3
    )


def test_token_ids_decode_to_sampled_texts(outputs):
    decoded_by_id = collect_by_id(
        decode_tokens(
            outputs["byte_bpe"].filter("round_trip"), resolve_vocabulary_path(RANK_FILE)
        )
    )
    expected_texts = {
        doc_id: row.text
        for doc_id, row in collect_by_id(outputs["source_mixing"]).items()
    }
    assert {
        doc_id: row.decoded.decode() for doc_id, row in decoded_by_id.items()
    } == expected_texts


def test_end_to_end_run_matches_stage_by_stage_output(spark, tmp_path, rows, outputs):
    result_df = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", rows, DOCUMENT_SCHEMA)
    )
    assert_same_rows(result_df.drop("token_ids"), outputs["byte_bpe"].drop("token_ids"))


def test_downstream_stages_handle_null_texts(spark, tokenizer_dir):
    documents_df = make_df(spark, [(None, None), (1, "")], DOCUMENT_SCHEMA)
    assert [
        row.n_chars
        for row in corpus_pipeline.mask_credentials(spark, documents_df, "").collect()
    ] == [None, 0]
    assert [
        row[-3:]
        for row in corpus_pipeline.encode_tokens(spark, documents_df, "").collect()
    ] == [([], 0, True)] * 2


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_dir):
    assert (
        corpus_pipeline.run(
            spark, write_table(tmp_path, "documents", [], DOCUMENT_SCHEMA)
        ).collect()
        == []
    )
