"""Helpers for building small test data folders. All posts, profiles and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postwharf import schemas
from postwharf.sources import inputs

INPUTS = {table.name: table for table in inputs.INPUTS}

COUNTRIES = [
    "France",
    "India",
    "Japan",
    "New Zealand",
    "Oman",
    "Peru",
    "Peru",
    "South Sudan",
    "Sudan",
]

_TEXT_FRAGMENTS = [
    *(
        "France",
        "INDIA",
        "#india",
        "Peru.",
        "oman",
        "woman",
        "New-Zealand",
        "new  zealand",
        "#NewZealand",
    ),
    *(
        "south\nsudan",
        "Sudan",
        "Perú",
        "egypt",
        "Egypt's",
        "#Egypt",
        "Egyptian",
        "news",
        "the",
        "日本",
        "😀",
    ),
    *(
        "#one#two",
        "a#b",
        "#",
        "#c_1!",
        "#Тег",
        " #hidden",
        "\t#tab",
        "#One",
        "@Ann",
        "@bob_1",
        "x@ann",
        "RT @ann:",
    ),
]

# Boundary timestamps where job behaviour changes: range bounds, batch cutoffs, midnight and the year rollover.
_BASE_TIMESTAMPS = [
    datetime(2023, 12, 30, 23, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 1, 2, tzinfo=UTC),
    datetime(2024, 1, 4, 18, tzinfo=UTC),
    datetime(2024, 1, 5, tzinfo=UTC),
]
_OFFSETS_MS = [-1_800_000, -1, 0, 0, 300_000, 1_800_000, 3_600_001]


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in January 2024."""
    return datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def record(
    tweet_id: str | None,
    created_at: datetime | None,
    text: str | None = "",
    **overrides,
) -> dict:
    """Build a staged record with a complete author profile and zeroed counters, then apply ``overrides``."""
    profile = {"author_id": "a", "author_username": "ann", "verified": False}
    counters = {
        field.name: 0 for field in schemas.RECORD if field.dataType == schemas.INT
    }
    timestamps = {"created_at": created_at, "landed_at": created_at or at(1)}
    return {
        "tweet_id": tweet_id,
        "text": text,
        **profile,
        **counters,
        **timestamps,
        **overrides,
    }


def entry(post_id: str | None, **overrides) -> dict:
    """Build a page entry for an English post created at 10:00 UTC on 1 January 2024, then apply ``overrides``."""
    return {
        "id": post_id,
        "author_id": "a",
        "lang": "en",
        "created_at": "2024-01-01T10:00:00Z",
        **overrides,
    }


def make_reply_references(post_id: str) -> list[dict]:
    """Build the ``referenced_tweets`` value for a reply to ``post_id``."""
    return [{"type": "replied_to", "id": post_id}]


def page(page_id: int, *entries: dict | None, **includes: list) -> dict:
    """Build a stored search page with the given posts and ``includes`` lookup lists."""
    return {
        "page_id": page_id,
        "run_id": 1,
        "fetched_at": at(1),
        "data": entries,
        "includes": includes,
    }


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def add_parquet_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table in the data folder."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUTS[table_name].schema))
    # Write under a name that Spark ignores, then rename, so a running stream never reads a partial file.
    temp_path = table_dir / "_incoming"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write a data folder with the given tables and default country names; all other tables are empty."""
    tables.setdefault("country_words", [{"country_name": name} for name in COUNTRIES])
    for name in INPUTS:
        add_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


class EdgeCaseRowGenerator:
    """Generate low-cardinality rows so that ties, duplicates, nulls, cycles and conflicting versions are common."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        pages = [self._page(page_id) for page_id in range(40)]
        staged = [{**self._record(), "landed_at": self._time()} for _ in range(300)]
        stored = [
            self._stored(self._random.choice([self._record(), row]))
            for row in staged[:60]
        ]
        keywords = [
            "egypt",
            " EGYPT ",
            "#india",
            "new zealand",
            "zealand new",
            "south  Sudan",
            "!!",
            "",
            "x1",
            "日本",
        ]
        return {
            "api_responses": [self._response(response_id) for response_id in range(40)],
            "search_pages": pages + pages[:5],
            "post_lines": [self._line(line_id) for line_id in range(200)],
            "staged_posts": staged + staged[:20],
            "stored_posts": stored + stored[:5],
            "stored_authors": stored[:40] + stored[:5],
            "search_rules": [
                {
                    "rule_id": rule_id,
                    "keyword": keyword,
                    "lang": self._pick("en", "fr", None),
                }
                for rule_id, keyword in enumerate(keywords * 2)
            ],
        }

    def _pick(self, *values):
        return self._or_null(self._random.choice(values))

    def _or_null(self, value):
        return None if self._random.random() < 0.07 else value

    def _some(self, factory, max_size: int):
        return self._or_null(
            [self._or_null(factory()) for _ in range(self._random.randint(0, max_size))]
        )

    def _time(self) -> datetime:
        return self._random.choice(_BASE_TIMESTAMPS) + timedelta(
            milliseconds=self._random.choice(_OFFSETS_MS)
        )

    def _post_id(self):
        return self._pick("7", *(str(self._random.randint(60, 140)) for _ in range(3)))

    def _author_id(self):
        return self._pick("9", "9", "10", "", str(self._random.randint(11, 30)))

    def _text(self):
        return self._or_null(
            " ".join(
                self._random.choices(_TEXT_FRAGMENTS, k=self._random.randint(0, 9))
            )
        )

    def _counters(self, *names: str) -> dict:
        return {name: self._pick(0, 0, 0, 1, -3, 10, 999, 2**31 - 1) for name in names}

    def _record(self) -> dict:
        return {
            "tweet_id": self._post_id(),
            "text": self._text(),
            "created_at": self._or_null(self._time()),
            "author_id": self._author_id(),
            "author_username": self._pick("ann", "Ann", "bob_1"),
            "verified": self._pick(True, False),
            **self._counters(
                *(
                    field.name
                    for field in schemas.RECORD
                    if field.dataType == schemas.INT
                )
            ),
        }

    def _stored(self, row: dict) -> dict:
        timestamp = self._or_null(row["created_at"]) or self._time()
        return {
            **row,
            **{
                part: self._or_null(getattr(timestamp, part))
                for part in schemas.HOUR_KEY
            },
        }

    def _damaged(self, document: str) -> str:
        mutations = [
            document[:-1],
            document + " x",
            document * 2,
            f"[{document}]",
            "",
            "null",
            "<html>",
            f" {document}\t",
        ]
        return (
            self._random.choice(mutations) if self._random.random() < 0.2 else document
        )

    def _line(self, line_id: int) -> dict:
        fields = self._record()
        fields["created_at"] = (
            fields["created_at"] and f"{fields['created_at']:%Y-%m-%d %H:%M:%S.%f}"[:-3]
        )
        schema_violations = [
            *(
                {"tweet_id": 7},
                {"author_id": 9},
                {"like_count": "1"},
                {"reply_count": 1.5},
                {"quote_count": 2**31},
            ),
            *(
                {"verified": "true"},
                {"created_at": "2023-02-29 00:00:00.000"},
                {"created_at": "2024-01-01 00:00:00"},
            ),
            {"extra": {"tweet_id": [1]}},
        ]
        fields.update(
            self._random.choice(schema_violations)
            if self._random.random() < 0.3
            else {}
        )
        value = self._damaged(json.dumps(fields))
        return {
            "line_id": line_id,
            "batch_id": line_id % 7 * 500 - 600,
            "received_at": self._time(),
            "value": value,
        }

    def _entry(self) -> dict:
        timestamp = f"{self._time():%Y-%m-%dT%H:%M:%S.%f}"
        return {
            "id": self._post_id(),
            "text": self._text(),
            "created_at": self._pick(
                f"{timestamp}Z",
                f"{timestamp[:23]}Z",
                f"{timestamp[:23]}999Z",
                f"{timestamp[:19]}Z",
                timestamp,
            ),
            "author_id": self._author_id(),
            "lang": self._pick("en", "en", "EN", "fr"),
            "source": self._pick("web", "app"),
            "conversation_id": self._post_id(),
            "in_reply_to_user_id": self._pick(self._author_id(), None),
            "referenced_tweets": self._some(self._link, 3),
            "public_metrics": self._or_null(self._counters(*schemas.COUNTERS.names)),
            "geo": self._or_null({"place_id": self._pick("p", "q")}),
            "attachments": self._or_null(
                {"media_keys": self._some(lambda: self._pick("m", "n", "o"), 3)}
            ),
        }

    def _link(self) -> dict:
        return {
            "type": self._pick(
                "replied_to", "replied_to", "quoted", "retweeted", "Quoted"
            ),
            "id": self._post_id(),
        }

    def _user(self) -> dict:
        metrics = self._or_null(
            self._counters("followers_count", "following_count", "tweet_count")
        )
        profile = {
            "username": self._pick("ann", "bob_1"),
            "verified": self._pick(True, False),
        }
        return {"id": self._author_id(), "public_metrics": metrics, **profile}

    def _body(self) -> dict:
        def make_place():
            details = {
                "name": self._pick("Port", "Quay"),
                "country_code": self._pick("PE", "pe"),
            }
            return {"id": self._pick("p", "q"), **details}

        def make_media():
            return {
                "media_key": self._pick("m", "n"),
                "type": self._pick("photo", "video"),
                "url": self._pick("link"),
            }

        includes = {
            "users": self._some(self._user, 5),
            "places": self._some(make_place, 3),
            "media": self._some(make_media, 3),
        }
        return {
            "data": self._some(self._entry, 10),
            "includes": self._or_null(includes),
        }

    def _page(self, page_id: int) -> dict:
        return {
            "page_id": page_id,
            "run_id": page_id % 6,
            "fetched_at": self._time(),
            "request_token": self._pick(*"abcde", None),
            "meta": self._or_null({"next_token": self._pick(*"abcdef")}),
            **self._body(),
        }

    def _response(self, response_id: int) -> dict:
        body = self._or_null(
            self._damaged(json.dumps(self._body(), indent=self._pick(None, 1)))
        )
        status = self._random.choice([200, 200, 200, 200, 429, 500])
        return {
            "response_id": response_id,
            "fetched_at": self._time(),
            "status_code": status,
            "body": body,
        }
