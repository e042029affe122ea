"""Test token counts and byte-level BPE encoding against the tokenizers and tiktoken reference implementations."""

import base64
import random
import string
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postwharf.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    split_at_safe_boundaries,
)
from postwharf.llm.queries import (
    RANK_FILE,
    TOKENIZER_FILE,
    byte_bpe_digests,
    document_token_counts,
)
from postwharf.llm.token_counts import MergeRules, TokenCounter, count_tokens
from postwharf.llm.vocabularies import resolve_vocabulary_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    write_table,
)
from tests.made_up import make_df

FRAGMENTS = [
    *"aaeS'Σé1!. \n\t\u00a0\u2028\u0301\x1c日。",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(generate_text(random.Random(1), 12_000, language) for language in SYLLABLES),
]
TEXTS += ["x" + " " * 40_000 + "y"]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def counter_and_library(request, tokenizer_dir):
    path = resolve_vocabulary_path(request.param, tokenizer_dir)
    return TokenCounter.from_file(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return resolve_vocabulary_path(RANK_FILE, tokenizer_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("texts"),
        "documents",
        list(enumerate(TEXTS)),
        DOCUMENT_SCHEMA,
    )


@settings(deadline=None, database=None, max_examples=150)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_vectorized_counts_match_reference_tokenizer(counter_and_library, texts):
    counter, reference = counter_and_library
    expected = [len(reference.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count(pa.array(texts)).tolist() == expected


@pytest.mark.parametrize(
    "parts",
    [string.ascii_lowercase, "acgt", "a", "=-*", "日本語の文章", *SYLLABLES.values()],
)
def test_splitting_long_pre_tokens_preserves_token_count(counter_and_library, parts):
    (counter, reference), rng = counter_and_library, random.Random(2)
    texts = ["".join(rng.choices(parts, k=size)) for size in (1, 70, 3, 20_000, 500)]
    expected = [len(reference.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count(pa.array(texts)).tolist() == expected


def test_long_pre_token_needs_few_merge_rounds(counter_and_library, monkeypatch):
    calls, original_ranks = [], MergeRules._ranks
    monkeypatch.setattr(
        MergeRules, "_ranks", lambda *args: calls.append(1) or original_ranks(*args)
    )
    counter_and_library[0].count(
        pa.array(["".join(random.Random(3).choices(string.ascii_lowercase, k=200_000))])
    )
    assert len(calls) < 200


def test_document_tokens_are_counted_without_truncation(spark, folder, tokenizer_dir):
    reference = Tokenizer.from_file(
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    counts = [
        len(reference.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]
    expected = [
        (n, len((text or "").encode()), counts[n], counts[n] > 2048)
        for n, text in enumerate(TEXTS)
    ]
    assert (
        collect_sorted_rows(document_token_counts(spark, folder, tokenizer_dir))
        == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 4))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, length):
    matches = [
        match
        for chunk in split_at_safe_boundaries(text, length)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_token_ids_match_tiktoken_and_round_trip(
    spark, folder, tokenizer_dir, rank_file
):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(rank_file).read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def compute_digests(text):
        ids = reference.encode_ordinary(text)
        return len(ids), *(
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_digests(text or "")) for doc_id, text in enumerate(TEXTS)
    ]
    assert (
        collect_sorted_rows(byte_bpe_digests(spark, folder, tokenizer_dir)) == expected
    )


def test_pre_tokens_over_a_million_characters_round_trip(spark, rank_file):
    texts = ["a" + "\n" * 1_100_000 + "b", "z" * 1_100_000]
    decoded = decode_tokens(
        encode_texts(make_documents_df(spark, texts), rank_file), rank_file
    )
    assert collect_sorted_rows(decoded.select("decoded")) == [
        (text.encode(),) for text in texts
    ]


def test_decoding_returns_raw_bytes_and_null_for_unknown_ids(spark, rank_file):
    (emoji_ids,) = (
        encode_texts(make_documents_df(spark, ["😀"]), rank_file)
        .select("token_ids")
        .first()
    )
    token_id_lists = [emoji_ids[:1], emoji_ids[1:], [], None, [None], [-1], [10**6]]
    result = decode_tokens(
        make_df(
            spark, list(enumerate(token_id_lists)), "number int, token_ids array<int>"
        ),
        rank_file,
    )
    prefix, suffix, *others = (
        decoded for _, decoded in collect_sorted_rows(result.drop("token_ids"))
    )
    assert prefix and suffix and (prefix + suffix).decode() == "😀"
    assert others == [b"", None, None, None, None]


def test_handles_extra_columns_null_ids_and_empty_tables(
    spark, tokenizer_dir, rank_file
):
    documents = with_conflicting_columns(
        make_df(spark, [(None, "a b")] * 2, "doc_id long, text string")
    )
    for operator, path in (
        (count_tokens, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)),
        (encode_texts, rank_file),
    ):
        assert (
            collect_sorted_rows(
                operator(documents, path).select("doc_id", "n_tokens", "`a.b`")
            )
            == [(None, 2, "extra")] * 2
        )
        assert operator(make_documents_df(spark, []), path).collect() == []
