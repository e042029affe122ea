"""Test jobs on small synthetic inputs against hand-computed results, focusing on ties, nulls and boundary values."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from postwharf.jobs import discover_jobs
from tests.compare import collect_sorted_rows
from tests.made_up import (
    at,
    entry,
    page,
    record,
    make_reply_references,
    write_data_folder,
)

INT_MAX = 2**31 - 1
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))
HOUR_10_KEY = (2024, 1, 1, 10)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(name, staged_posts=(), **tables):
        data_dir = write_data_folder(
            tmp_path_factory.mktemp(name), staged_posts=staged_posts, **tables
        )
        return collect_sorted_rows(discover_jobs()[name](spark, data_dir))

    return run_job


def stored(tweet_id, hour, text="", **fields):
    """Build a row for the stored post or author dimension."""
    return {
        **record(tweet_id, at(1, hour or 0), text, **fields),
        "year": 2024,
        "month": 1,
        "day": 1,
        "hour": hour,
    }


def test_author_profile_history(run):
    snapshots = [
        (1, "ann", False),
        (2, "ann", False),
        (3, "Ann", False),
        (4, None, True),
        (5, "zed", False),
    ]
    snapshots += [(5, "ann", True), (6, "ann", False)]
    rows = [
        record(
            None, None, landed_at=at(1, hour), author_username=name, verified=verified
        )
        for hour, name, verified in snapshots
    ]
    assert run("author_profile_history", rows) == [
        ("a", 1, "ann", False, at(1, 1), at(1, 3)),
        ("a", 2, "Ann", False, at(1, 3), at(1, 5)),
        ("a", 3, "ann", True, at(1, 5), at(1, 6)),
        ("a", 4, "ann", False, at(1, 6), None),
    ]


def test_post_profile_asof(run):
    authors = [
        stored(None, 10, verified=True, author_username=None),
        stored(None, 10),
        stored(None, 13, verified=True),
    ]
    posts = [
        stored("1", 9),
        stored("2", 10),
        stored("2", 10),
        stored("3", 12),
        stored("4", 10, author_id=None),
    ]
    assert run(
        "post_profile_asof",
        stored_posts=[*posts, stored("5", None)],
        stored_authors=authors,
    ) == [
        ("1", "a", 2024, 1, 1, 9, None, None, None, None, "none"),
        ("2", "a", *HOUR_10_KEY, "ann", False, 0, 0, "same_hour"),
        ("3", "a", 2024, 1, 1, 12, "ann", False, 0, 0, "earlier"),
        ("4", None, *HOUR_10_KEY, None, None, None, None, "none"),
    ]


def test_author_posting_sessions(run):
    timestamps = [
        at(1, 23, 45),
        at(2, 0, 15),
        at(2, 0, 15),
        at(2, 0, 45) + ONE_MICROSECOND,
    ]
    rows = [
        record(str(i), ts, like_count=INT_MAX, reply_count=None)
        for i, ts in enumerate(timestamps)
    ]
    assert run(
        "author_posting_sessions", [*rows, record("x", at(2), author_id=None)]
    ) == [
        ("a", timestamps[0], timestamps[1], 3, 3 * INT_MAX),
        ("a", timestamps[3], timestamps[3], 1, INT_MAX),
    ]


def test_country_mention_spikes(run):
    timestamps = [at(1, 0, 59)] * 24 + [at(2)] * 3 + [at(2, 1)]
    actual = run(
        "country_mention_spikes",
        [record(str(i), ts, "Peru") for i, ts in enumerate(timestamps)],
    )
    assert [row[:3] for row in actual] == [("peru", at(2), 3), ("peru", at(2, 1), 1)]
    assert actual[0][3:] == pytest.approx((1, math.sqrt(23), 2 / math.sqrt(23)))
    assert actual[1][3:] == pytest.approx((1 / 8, math.sqrt(23) / 8, 7 / 8))


def test_daily_follower_growth(run):
    snapshots = [
        (at(1, 5), 99),
        (at(1, 9), 7),
        (at(1, 9), 8),
        (at(2), None),
        (at(3), -INT_MAX),
    ]
    rows = [
        record(None, None, landed_at=ts, author_followers_count=count)
        for ts, count in snapshots
    ]
    expected = [
        ("a", FIRST, 8, True, None),
        ("a", SECOND, 8, False, 0),
        ("a", THIRD, -INT_MAX, True, -INT_MAX - 8),
    ]
    assert run("daily_follower_growth", rows) == expected


def test_ingest_lag_profile(run):
    event_times = [
        at(2, 10, 31),
        at(2, 10),
        at(2, 10) - timedelta(milliseconds=500),
        at(1, 10, 30),
        None,
    ]
    rows = [record(None, ts, landed_at=at(2, 10, 30)) for ts in event_times]
    assert run("ingest_lag_profile", rows) == [
        (at(2, 10), 4, 2, 3, 1800.0, 86400.0, 86400.0)
    ]


def test_engagement_by_audience(run):
    posts = [
        ("1", 999, 0),
        ("1", 1000, 1),
        ("2", 9999, 4),
        ("3", 999, 0),
        ("4", -3, 2),
        ("5", None, None),
    ]
    rows = [
        record(post_id, None, author_followers_count=followers, like_count=likes)
        for post_id, followers, likes in posts
    ]
    assert run("engagement_by_audience", rows) == [
        (False, None, 1, 0.0, 0.0, 1),
        (False, 0, 1, 2.0, 2.0, 0),
        (False, 100, 1, 0.0, 0.0, 1),
        (False, 1000, 2, 2.5, 2.5, 0),
    ]


def test_activity_rollup(run):
    rows = [
        record("1", at(1, 10), like_count=2),
        record("2", at(1, 11)),
        record("3", at(1, 11), author_id=None),
    ]
    assert run("activity_rollup", [*rows, record("1", at(2)), record("4", None)]) == [
        ("day", 2024, 1, 1, None, 3, 1, 2),
        ("hour", *HOUR_10_KEY, 1, 1, 2),
        ("hour", 2024, 1, 1, 11, 2, 1, 0),
        ("month", 2024, 1, None, None, 3, 1, 2),
        ("total", None, None, None, None, 3, 1, 2),
        ("year", 2024, None, None, None, 3, 1, 2),
    ]


def test_search_rule_hits(run):
    pages = [
        page(
            1,
            entry("1", text="new zealand"),
            entry("2", text="#NEW-Zealand!", lang="fr", author_id=None),
        )
    ]
    pages += [
        page(
            2,
            entry("1", text="zealand new"),
            entry("3", text="new zealand new zealand", lang="EN"),
        )
    ]
    criteria = [
        (" New  zealand", None),
        ("new zealand", "fr"),
        ("new zealand", "en"),
        ("!", None),
    ]
    rules = [
        {"rule_id": rule_id, "keyword": keyword, "lang": lang}
        for rule_id, (keyword, lang) in enumerate(criteria)
    ]
    actual = run("search_rule_hits", search_pages=pages, search_rules=rules)
    assert actual == [(0, 2, 1), (1, 1, 0), (2, 0, 0), (3, 0, 0)]


def test_search_keyword_posts(run):
    entries = (
        None,
        entry("1", text="Egyptian"),
        entry(None, text="#EGYPT's"),
        entry("3", text="egypt", lang=None),
    )
    assert run("search_keyword_posts", search_pages=[page(7, *entries)] * 2) == [
        (7, 3, None, "a", "#EGYPT's")
    ]


def test_search_time_range(run):
    timestamps = [
        at(1, 23) - ONE_MICROSECOND,
        at(1, 23),
        at(6, 18) - ONE_MICROSECOND,
        at(6, 18),
        None,
    ]
    actual = run(
        "search_time_range", [record(None, ts, landed_at=at(7, 5)) for ts in timestamps]
    )
    assert actual == [
        (None, "a", "", timestamps[1], 0),
        (None, "a", "", timestamps[2], 114),
    ]


def test_author_retention_cohorts(run):
    active_days = [("a", 3), ("a", 1), ("a", 1), ("b", 1), (None, 1)]
    rows = [
        record("1", at(day, 23), author_id=author_id) for author_id, day in active_days
    ]
    assert run("author_retention_cohorts", rows) == [
        (FIRST, 0, 2, 1.0),
        (FIRST, 2, 1, 0.5),
    ]


def test_author_share_of_voice(run):
    posts = [("1", "9"), ("1", "9"), ("2", "10"), ("3", "8"), ("1", "8"), (None, "9")]
    actual = run(
        "author_share_of_voice",
        [record(post_id, None, author_id=author_id) for post_id, author_id in posts],
    )
    assert actual == [
        ("10", 1, 2, 0.25, 0.75),
        ("8", 2, 1, 0.5, 0.5),
        ("9", 1, 3, 0.25, 1.0),
    ]


COUNTRY_POSTS = [
    record("1", at(1, 10), "Peru. peru, New-Zealand", like_count=3),
    record("1", at(1, 10), "Japan"),
    record("2", at(1, 10), "#peru south\nsudan", like_count=3, author_id="B"),
    record("3", at(1, 10), "woman #NewZealand Perú", like_count=2),
    record("4", at(1, 10), None),
]


def test_post_country_mentions(run):
    mentions = [
        ("1", "new zealand", 2),
        ("1", "peru", 2),
        ("2", "peru", 3),
        ("2", "south sudan", 3),
        ("2", "sudan", 3),
    ]
    assert run("post_country_mentions", COUNTRY_POSTS) == [
        (*row, *HOUR_10_KEY) for row in mentions
    ]


def test_hourly_country_ranks_and_top_countries(run):
    rows = [*COUNTRY_POSTS, record("5", at(1, 10), "sudan")]
    ranks = [
        ("new zealand", 1, 3),
        ("peru", 2, 1),
        ("south sudan", 1, 3),
        ("sudan", 2, 1),
    ]
    assert run("hourly_country_ranks", rows) == [(*HOUR_10_KEY, *row) for row in ranks]
    assert [row[4] for row in run("hourly_top_countries", rows)] == ["peru", "sudan"]


def test_daily_country_share(run):
    actual = run("daily_country_share", [*COUNTRY_POSTS, record("5", at(2), "peru")])
    expected = [(FIRST, "peru", 2, 6, 0.5, 0.75), (SECOND, "peru", 1, 0, 1.0, None)]
    assert [row for row in actual if row[1] == "peru"] == expected


def test_country_co_mentions(run):
    assert run("country_co_mentions", COUNTRY_POSTS) == [
        ("new zealand", "peru", 1, 1, 2, 2.0),
        ("peru", "south sudan", 1, 2, 1, 2.0),
        ("peru", "sudan", 1, 2, 1, 2.0),
        ("south sudan", "sudan", 1, 1, 1, 4.0),
    ]


def test_top_authors_per_country(run):
    rows = [record(str(n), at(1), "oman", author_id=str(n)) for n in range(11)]
    actual = run(
        "top_authors_per_country",
        [*rows, record("x", at(1), "oman", author_id=None, like_count=9)],
    )
    assert actual == [
        ("oman", rank, author_id, 1, 0)
        for rank, author_id in enumerate(["0", "1", "10", *"2345678"], start=1)
    ]


def test_post_hashtags(run):
    rows = [
        record("1", at(1), "#One#two a#b # #c_1! #one"),
        record("2", at(1), None),
        record(None, at(1), "#x"),
    ]
    assert run("post_hashtags", rows) == [
        ("1", 1, "one"),
        ("1", 2, "c_1"),
        ("1", 3, "one"),
    ]


def test_trending_hashtags(run):
    posts = [(1, "#a #A #b"), (2, "#a #b"), (2, "#b"), (4, "#b")]
    rows = [record(str(i), at(1, hour), text) for i, (hour, text) in enumerate(posts)]
    expected = [
        (1, 1, "a", 1, 0),
        (1, 2, "b", 1, 0),
        (2, 1, "b", 2, 1),
        (4, 1, "b", 1, 0),
    ]
    assert run("trending_hashtags", rows) == [
        (at(1, hour), *rest) for hour, *rest in expected
    ]


def test_related_hashtags(run):
    rows = [
        record(str(i), at(1), text)
        for i, text in enumerate(["#a #B #b", "#a #c", "#lone"])
    ]
    expected = [
        ("a", 1, "b", 1, 0.5),
        ("a", 2, "c", 1, 0.5),
        ("b", 1, "a", 1, 0.5),
        ("c", 1, "a", 1, 0.5),
    ]
    assert run("related_hashtags", rows) == expected


def test_daily_top_posts(run):
    rows = [record(str(n), at(1)) for n in range(30)] + [
        record("z", at(1), None, like_count=INT_MAX, quote_count=INT_MAX)
    ]
    actual = run("daily_top_posts", rows)
    assert actual[0] == (FIRST, 1, "z", "a", None, 2 * INT_MAX)
    assert [row[2] for row in actual[1:]] == sorted(map(str, range(30)))[:19]


def test_daily_top_tokens(run):
    actual = run(
        "daily_top_tokens",
        [record("1", at(1), "b  B b a,\nc"), record("2", at(1), "b a")],
    )
    assert actual == [
        (FIRST, 1, "b", 2, 4),
        (FIRST, 2, "a", 1, 1),
        (FIRST, 3, "a,\nc", 1, 1),
    ]


def test_mentioned_handles(run):
    rows = [
        record("1", at(1), "@ANN @ann x@bob @zoë"),
        record("2", at(1), "@Ann", author_id=None),
    ]
    renamed_author = record(
        None, None, author_id="b", author_username="Ann", landed_at=at(2)
    )
    assert run("mentioned_handles", [*rows, renamed_author]) == [
        ("ann", 2, 1, "b"),
        ("zo", 1, 1, None),
    ]


def test_post_counter_growth(run):
    snapshots = [
        ("1", 0, 5),
        ("1", 0, 9),
        ("1", 10, 2),
        ("1", 30, 3),
        ("2", 0, 1),
        ("2", 0, 2),
    ]
    rows = [
        record(post_id, None, landed_at=at(1, 0, minute), like_count=likes)
        for post_id, minute, likes in snapshots
    ]
    assert run("post_counter_growth", rows) == [("1", 3, 9, 3, -12.0, 1)]


def test_hourly_volume_series(run):
    rows = [
        record("1", at(1)),
        record("1", at(3)),
        record("2", at(1)),
        record("3", at(2)),
    ]
    actual = run("hourly_volume_series", rows)
    assert (len(actual), actual[0], actual[1]) == (
        25,
        (at(1), 2, 2, 2.0, None),
        (at(1, 1), 0, 2, 1.0, None),
    )
    assert actual[-2:] == [(at(1, 23), 0, 2, 2 / 24, None), (at(2), 1, 3, 1 / 24, -1)]


def test_hourly_volume_series_fills_gaps_from_outlier_date(spark, tmp_path):
    outlier_ts = datetime(1900, 1, 1, tzinfo=UTC)
    data_dir = write_data_folder(
        tmp_path, staged_posts=[record("1", outlier_ts), record("2", at(1))]
    )
    assert (
        discover_jobs()["hourly_volume_series"](spark, data_dir).count()
        == (at(1) - outlier_ts) // timedelta(hours=1) + 1
    )


def test_staging_quality_profile(run):
    actual = run(
        "staging_quality_profile",
        [record(None, None, text) for text in ("a", "a", "A", "", None)],
    )
    assert len(actual) == 12
    assert {
        (FIRST, "text", 5, 1, 3),
        (FIRST, "tweet_id", 5, 5, 0),
        (FIRST, "verified", 5, 0, 1),
    } <= set(actual)


def test_staging_dimension_reconcile(run):
    staged_rows = [
        stored("1", 1, None),
        stored("2", 1, "x"),
        stored("2", 1, "X"),
        stored("3", 1),
        stored(None, 1),
    ]
    existing_rows = [
        stored("1", 1, None),
        stored("1", 1, None),
        stored("2", 1, "x"),
        stored("4", 1),
    ]
    expected = [
        ("2", "different", 1, 0, 1),
        ("3", "not_stored", 1, 0, 0),
        ("4", "not_staged", 0, 1, 0),
    ]
    assert (
        run("staging_dimension_reconcile", staged_rows, stored_posts=existing_rows)
        == expected
    )


def test_post_author_join_audit(run):
    posts = [
        stored("1", 10, author_id=author_id) for author_id in (None, "z", "a", "b", "c")
    ] + [stored("2", None)]
    authors = [
        stored(None, hour, author_id=author_id)
        for author_id, hour in [("a", None), ("b", 10), ("c", 10), ("c", 10)]
    ]
    actual = run("post_author_join_audit", stored_posts=posts, stored_authors=authors)
    assert actual == [
        (2024, 1, 1, None, 1, 0, 1, 0, 0, 0),
        (*HOUR_10_KEY, 5, 2, 1, 1, 1, 3),
    ]


def test_country_match_comparison(run):
    posts = [
        stored("1", 1, "PERU new zealand"),
        stored("1", 2, "Peru."),
        stored("2", 1, "Peru."),
    ]
    actual = run(
        "country_match_comparison", stored_posts=[*posts, stored(None, 1, "oman")]
    )
    assert (len(actual), [row for row in actual if any(row[1:])]) == (
        8,
        [("new zealand", 0, 1, 1), ("peru", 1, 2, 1)],
    )


PROFILED_POSTS = [
    record(
        "1", at(1, 10), "#a #a", like_count=INT_MAX, verified=True, author_username=None
    ),
    record("2", at(1, 10, 30), None, like_count=INT_MAX, reply_count=None),
    record("3", at(2, 10), verified=True),
    record("4", at(1, 10), author_id=None, verified=True, quote_count=1),
]


def test_user_activity_and_totals(run):
    assert run("user_activity_fact", PROFILED_POSTS) == [
        ("a", 3, 2, at(1, 10), at(2, 10), 2 * INT_MAX, 0, 0)
    ]
    assert run("totals_fact", PROFILED_POSTS) == [(4, 1, 1, 2, 2 * INT_MAX, 0, 1)]


def test_post_author_fact(run):
    actual = [(row[0], *row[4:7]) for row in run("post_author_fact", PROFILED_POSTS)]
    assert actual == [
        ("1", INT_MAX, "ann", False),
        ("2", INT_MAX, "ann", False),
        ("3", 0, "ann", True),
        ("4", 1, None, None),
    ]


def test_author_dim_upsert(run):
    actual = run(
        "author_dim_upsert",
        PROFILED_POSTS,
        stored_authors=[stored(None, 10, author_followers_count=5)],
    )
    assert actual == [
        ("a", "ann", False, 5, 0, *HOUR_10_KEY),
        ("a", "ann", True, 0, 0, 2024, 1, 2, 10),
    ]


def test_author_dim_append(run):
    existing_rows = [
        stored(None, 1, verified=None),
        *[stored(None, 1, author_id="b", author_username=None)] * 2,
    ]
    staged_rows = [
        record(None, at(1, 10), author_id=author_id)
        for author_id in ("a", "b", "c", "c", None)
    ]
    appended = [
        row[0]
        for row in run("author_dim_append", staged_rows, stored_authors=existing_rows)
        if row[-1] == 10
    ]
    assert appended == [None, "b", "b", "c"]


def test_post_dim_append_and_upsert(run):
    existing_rows = [stored("1", 1, "old"), stored("2", 1, None), stored(None, 1)]
    staged_rows = [
        stored("1", 2, "new", like_count=1),
        stored("3", 1, "a"),
        stored("3", 1, "b"),
        *existing_rows[1:],
    ]
    appended = [
        (row[0], row[2])
        for row in run("post_dim_append", staged_rows * 2, stored_posts=existing_rows)
    ]
    assert appended == [
        (None, ""),
        (None, ""),
        ("1", "old"),
        ("2", None),
        ("3", "a"),
        ("3", "b"),
    ]
    merged = [
        (row[0], row[2], *row[-2:])
        for row in run("post_dim_upsert", staged_rows, stored_posts=existing_rows)
    ]
    assert merged == [
        ("1", "new", 2, "updated"),
        ("2", None, 1, "kept"),
        ("3", "b", 1, "inserted"),
    ]


def test_places(run):
    geo = {"place_id": "p"}
    places = [
        {"id": "p", "country_code": "PE"},
        {"id": "p", "country_code": "XX"},
        {"id": "q"},
    ]
    pages = [
        page(
            1,
            entry("1", text="Oman oman", geo=geo),
            entry("2", text=None, geo=geo),
            places=places,
        )
    ]
    pages += [page(2, entry("3", text="oman", geo=geo))]
    assert run("place_mention_flows", search_pages=pages) == [("PE", "oman", 1, 1, 0.5)]
    assert run("place_dim_load", search_pages=pages) == [
        ("p", None, None, None, "PE", None, *HOUR_10_KEY)
    ]


def test_media(run):
    def make_media_post(post_id, *media_keys):
        return entry(
            post_id,
            attachments={"media_keys": media_keys},
            public_metrics={"like_count": len(media_keys)},
        )

    media = [
        {"media_key": "m", "type": "photo", "url": "link"},
        {"media_key": "m", "type": "video"},
    ]
    pages = [
        page(
            1,
            make_media_post("1", "m", "m", None),
            make_media_post("2", "m", "lost"),
            make_media_post("3"),
            media=media,
        )
    ]
    expected_engagement = [
        ("mixed", 1, 2, 2.0),
        ("none", 1, 0, 0.0),
        ("photo", 1, 1, 3.0),
    ]
    assert run("media_engagement", search_pages=pages) == expected_engagement
    expected_dim_rows = [
        ("1", "m", "photo", "link"),
        ("2", "lost", None, None),
        ("2", "m", "photo", "link"),
    ]
    assert run("media_dim_load", search_pages=pages) == [
        (*row, *HOUR_10_KEY) for row in expected_dim_rows
    ]


THREAD = [
    page(1, entry("2", author_id="outdated")),
    page(
        2,
        entry(
            "1",
            conversation_id="1",
            created_at="unreadable",
            referenced_tweets=make_reply_references("0"),
        ),
        entry(
            "2",
            conversation_id="1",
            author_id="b",
            in_reply_to_user_id="a",
            referenced_tweets=make_reply_references("1") * 2,
        ),
        entry(
            "3",
            conversation_id="1",
            in_reply_to_user_id="b",
            referenced_tweets=make_reply_references("2"),
            lang=None,
        ),
        entry(
            "4",
            conversation_id="9",
            author_id="c",
            in_reply_to_user_id="c",
            referenced_tweets=make_reply_references("4"),
        ),
    ),
]


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "conversation_summary": [
            ("1", 3, 2, at(1, 10), at(1, 10), 0, "a"),
            ("9", 1, 1, at(1, 10), at(1, 10), 0, None),
        ],
        "author_reply_edges": [("a", "b", 1, 1), ("b", "a", 1, 1)],
        "author_reply_components": [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)],
        "reply_thread_depths": [
            ("1", "1", 0, True),
            ("2", "1", 1, True),
            ("3", "1", 2, True),
            ("4", None, None, None),
        ],
        "post_reference_counts": [
            ("0", 1, 0, 0, 1, False, None),
            ("1", 1, 0, 0, 1, True, "a"),
            ("2", 1, 0, 0, 1, True, "b"),
            ("4", 1, 0, 0, 1, True, "c"),
        ],
        "language_source_cube": [
            ("lang", None, None, 1, 1, 1),
            ("lang", "en", None, 3, 3, 2),
            ("lang_source", None, None, 1, 1, 1),
            ("lang_source", "en", None, 3, 3, 2),
            ("source", None, None, 4, 3, 3),
            ("total", None, None, 4, 3, 3),
        ],
    }.items(),
)
def test_reply_thread_reports(run, name, expected):
    assert run(name, search_pages=THREAD * 2) == expected


def test_page_chain_audit(run):
    tokens = [
        (1, None, "a"),
        (1, "a", "b"),
        (1, "c", None),
        (2, "a", "a"),
        (3, None, None),
    ]
    pages = [
        {
            **page(i),
            "run_id": run_id,
            "request_token": request_token,
            "meta": {"next_token": next_token},
        }
        for i, (run_id, request_token, next_token) in enumerate(tokens)
    ]
    expected = [(1, 3, 2, False, "b"), (2, 1, 0, False, None), (3, 1, 1, True, None)]
    assert run("page_chain_audit", search_pages=pages) == expected
