"""Test secret scanning against reference regexes and on unseen tokens. All credentials in this file are fake."""

import random
import re
import string
from hashlib import sha256

import pytest

from postwharf.llm.markov import fit_randomness_model, build_labelled_tokens
from postwharf.llm.queries import secret_spans
from postwharf.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    write_table,
)
from tests.made_up import make_df

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = ["token", "API_key", "Passwd", "ſecret", "=", " = ", '": "', "'", " ", "😀"]
FRAGMENTS += ["AKIA", "EXAMPLE", "0123456", "abcdef01"]
FAKE_API_KEY = "q7Zx2LmV9pRt4KbW8sYd1HcN"


def find_pattern_spans(text):
    return [
        (kind, start, end)
        for start, _, end, kind in sorted(
            (match.start(), rule_index, match.end(), kind)
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        build_labelled_tokens(
            make_documents_df(spark, [generate_text(random.Random(1), 3000), None])
        )
    )


def test_pattern_spans_match_reference_regexes(spark, tmp_path, capsys):
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in [60] * 300 + [200_000]]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        "secret=" + "f" * 16,
        "token=" + "x" * 11,
    ]
    result = secret_spans(
        spark,
        write_table(tmp_path, "documents", list(enumerate(texts)), DOCUMENT_SCHEMA),
    )
    rows_by_id = collect_by_id(result)
    for doc_id, text in enumerate(texts):
        spans, row = find_pattern_spans(text), rows_by_id[doc_id]
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
    assert all(
        sum(row[f"n_{kind}"] for row in rows_by_id.values()) > 10 for kind in RULES
    )
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f'😀 Token = "{"f" * 16}"',
        f"{'0' * 15}api_key:{'x' * 12}",
        f"password = {'x' * 11}",
    ]
    rows_by_id = collect_by_id(
        secret_spans(
            spark,
            write_table(tmp_path, "documents", list(enumerate(texts)), DOCUMENT_SCHEMA),
        )
    )
    for doc_id, expected in enumerate(
        ["assign:2:27,hex:11:27", "hex:0:16,assign:15:35", ""]
    ):
        assert (
            ",".join(
                span
                for span in rows_by_id[doc_id].spans.split(",")
                if not span.startswith("random")
            )
            == expected
        )
        assert rows_by_id[doc_id].base_sha256 == sha256(expected.encode()).hexdigest()


def test_markov_model_distinguishes_unseen_random_strings_from_identifiers(
    spark, model
):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        string.ascii_letters,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 44)))
        for alphabet in alphabets
        for _ in range(50)
    ]
    identifiers = """
        internationalization calculateMonthlyInterestRate MAX_RETRY_ATTEMPTS_EXCEEDED find_shortest_route_between
        usr/share/doc/examples how-to-bake-sourdough-bread Donaudampfschifffahrt counterrevolutionaries
        XMLHttpRequestUpload quarterly-report-2024-03-31 ---------------------- convertUtf8ToLatin1
    """.split()
    rows_by_id = collect_by_id(
        find_secrets(
            make_documents_df(spark, [f"see {token}." for token in keys + identifiers]),
            model,
        )
    )
    assert sum(
        rows_by_id[n].secrets == [("random", 4, 4 + len(key))]
        for n, key in enumerate(keys)
    ) >= 0.95 * len(keys)
    assert [
        word for n, word in enumerate(identifiers, len(keys)) if rows_by_id[n].secrets
    ] == []


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f'😀 token = "{"0a" * 20}" é {FAKE_API_KEY}': '😀 token = "<SECRET>" é <SECRET>',
        f"secret:x.{'1' * 16}.{'2' * 16}.y z": "secret:<SECRET> z",
        "f" * 16: "<SECRET>",
        f"{'e' * 16} " * 20_000: "<SECRET> " * 20_000,
        **{text: text for text in EDGE_CASE_TEXTS[:8]},
    }
    documents = with_conflicting_columns(
        make_df(spark, [(None, text) for text in cases] * 2, "doc_id long, text string")
    )
    masked = mask_secrets(documents, model)
    assert masked.columns == documents.columns
    assert [row.text for row in masked.collect()] == list(cases.values()) * 2


def test_untrained_model_detects_only_pattern_matches(spark):
    samples = make_df(
        spark, [(None, True), ("unlabelled", None)], "token string, is_random boolean"
    )
    untrained_model = fit_randomness_model(samples)
    result = find_secrets(
        with_conflicting_columns(
            make_documents_df(spark, [f"{'a' * 16} {FAKE_API_KEY}"])
        ),
        untrained_model,
    )
    assert result.first().secrets == [("hex", 0, 16)]
    assert find_secrets(make_documents_df(spark, []), untrained_model).collect() == []
