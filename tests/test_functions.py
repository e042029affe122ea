import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from postwharf.functions import clock, text, wire
from postwharf.operators.lines import parse_lines
from postwharf.operators.vocabulary import Vocabulary
from postwharf.plans.collection import collect_post_records, export_post_lines
from postwharf.schemas import RECORD
from tests.compare import assert_same_rows
from tests.made_up import at, make_df, record, write_data_folder


def apply(spark, function, values):
    df = make_df(spark, [(value,) for value in values], "value string")
    return dict(zip(values, df.select(function(col("value"))).toArrow()[0].to_pylist()))


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.words,
            {
                "Egypt's 2nd_day!": ["egypt", "s", "2nd", "day"],
                "ПЕРУ😀日本𝐀": ["перу", "日本𝐀"],
                "…": [],
            },
        ),
        (text.tokens, {"A  b,\nc ": ["a", "b,\nc"], "": [], None: None}),
        (
            text.hashtags,
            {
                "#One#two a#b # #c_1!": ["one", "c_1"],
                "😀#a #b\x0b#É": ["é"],
                "x": [],
                None: None,
            },
        ),
        (text.handles, {"@Ann x@b\t@böb @": ["ann", "b"]}),
        (text.hashtag_count, {"#a b": 1, "a #b#c": 1, "a # b": 0, None: None}),
        (
            text.spaced_hash_count,
            {"#a b": 0, "a #b  #c": 2, "a #b#c": 1, "a # b": 1, "": 0, None: None},
        ),
        (
            lambda value: text.has_phrase(value, " New  Zealand"),
            {"#new-ZEALAND.": True, "new zealander": False},
        ),
        (lambda value: text.has_phrase(value, "!"), {"!": False, "": False}),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply(spark, function, list(cases)) == cases


def test_default_countries_match_sample_data(spark, data_root):
    assert_same_rows(
        Vocabulary.of_countries(spark).terms,
        Vocabulary.of_countries(spark, data_root / "sf0.001").terms,
    )


def test_service_timestamps_are_truncated_to_milliseconds_and_formatted_in_utc(spark):
    cases = {
        "2024-03-10T02:30:00.9999999Z": "2024-03-10 02:30:00.999",
        "2024-02-29T00:00:00Z": "2024-02-29 00:00:00.000",
        "1969-12-31T23:59:59.0015Z": "1969-12-31 23:59:59.001",
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T24:00:00Z": None,
        "2024-01-01T00:00:00Z\n": None,
        "2024-01-01": None,
    }
    assert (
        apply(
            spark,
            lambda value: clock.format_wire_time(clock.parse_service_time(value)),
            list(cases),
        )
        == cases
    )


def test_json_validation_matches_strict_parser(spark):
    # A synthetic response, deliberately corrupted at every position.
    valid_json = r'{"data":[{"id":"1","text":"a, é}"},{"id":2.5}],"meta":{"ok":true}}'
    replacements = ["", *"{}[]\",:\\x \t'"]
    documents = {
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in range(len(valid_json) + 1)
        for replacement in replacements
    }
    documents |= {valid_json[:i] for i in range(len(valid_json))} | {
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "null",
        "{}",
    }
    documents |= {
        f'{{"_end_of_document":{value},"id":1}}'
        for value in ("false", "7", '"x"', '{"a":[1]}', "1e99")
    }
    documents |= {
        f'{valid_json},{{"_end_of_document":{value}}}] junk' for value in ("true", "7")
    }

    def is_object(document):
        try:
            return isinstance(json.loads(document), dict)
        except ValueError:
            return False

    assert apply(spark, wire.is_json_object, list(documents)) == {
        document: is_object(document) for document in documents
    }


def test_invalid_fields_become_null_and_valid_fields_are_preserved(spark):
    fields = {
        "tweet_id": 7,
        "text": {"a": [1]},
        "like_count": "1",
        "reply_count": 2**31,
        "quote_count": 3,
    }
    line = json.dumps(
        {
            **fields,
            "verified": 1,
            "Author_Id": "a",
            "created_at": "2024-01-01 00:30:00.000",
        }
    )
    parsed = (
        parse_lines(make_df(spark, [(line,)], "value string"))
        .drop("value")
        .toArrow()
        .to_pylist()[0]
    )
    assert {name: value for name, value in parsed.items() if value is not None} == {
        **{
            "tweet_id": "7",
            "text": '{"a":[1]}',
            "quote_count": 3,
            "created_at": at(1, 0, 30),
        },
        **{"year": 2024, "month": 1, "day": 1, "hour": 0, "outcome": "landed"},
    }


def test_exported_lines_round_trip_every_record(spark, tmp_path, odd_tables):
    edge_case_record = record(
        "1",
        datetime(2024, 1, 1, 0, 0, 0, 999_999, tzinfo=UTC),
        '"\\\r\n\x00 \u0085😀' * 5000,
    )
    staged = [
        *odd_tables["staged_posts"],
        edge_case_record,
        {**dict.fromkeys(RECORD.names), "landed_at": at(1)},
    ]
    exported = export_post_lines(
        spark, write_data_folder(tmp_path, staged_posts=staged)
    ).collect()

    def serialize_record(row):
        timestamp = (
            row["created_at"] and f"{row['created_at']:%Y-%m-%d %H:%M:%S.%f}"[:-3]
        )
        return json.dumps(
            {
                name: timestamp if name == "created_at" else row[name]
                for name in RECORD.names
            }
        )

    assert sorted(json.dumps(json.loads(row.line)) for row in exported) == sorted(
        map(serialize_record, staged)
    )
    for row in exported:
        assert row.line.splitlines() == [row.line]
        assert (row.tweet_id, row.wire_time) == tuple(
            json.loads(row.line)[name] for name in ("tweet_id", "created_at")
        )


def test_invalid_responses_are_quarantined_with_their_id(spark, tmp_path, warehouse):
    # Synthetic responses: valid, error status with posts, truncated, null body, and no posts.
    valid_body = '{"data":[{"id":"1"}]}'
    cases = [
        (200, valid_body),
        (500, valid_body),
        (200, valid_body[:-1]),
        (200, None),
        (200, "{}"),
    ]
    responses = [
        {
            "response_id": response_id,
            "fetched_at": at(1),
            "status_code": status,
            "body": body,
        }
        for response_id, (status, body) in enumerate(cases)
    ]
    assert (
        collect_post_records(
            spark, write_data_folder(tmp_path, api_responses=responses), warehouse
        ).count()
        == 1
    )
    rejected_df = spark.read.json(warehouse.folder("collected_lines/kind=rejected"))
    assert dict(rejected_df.select("response_id", "outcome").collect()) == {
        1: "failed",
        2: "unreadable",
        3: "unreadable",
    }
