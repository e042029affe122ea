"""Test estimates against exact counts, using enough synthetic posts to force the sketches to approximate."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from postwharf.reports import estimates
from tests.compare import collect_sorted_rows
from tests.made_up import at, record, write_data_folder


@pytest.fixture(scope="module")
def posts():
    rng = random.Random(4)
    return [
        record(
            str(post_id),
            at(rng.randint(1, 2), rng.randint(0, 2)),
            f"#t{int(rng.paretovariate(0.7))} #rare{post_id} {rng.choice(['peru', 'peru', 'oman', 'india'])}",
            author_id=str(rng.randrange(200_000)) if post_id else "",
            like_count=int(rng.lognormvariate(6, 3)) % 2**31,
        )
        for post_id in range(150_000)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, posts):
    invalid_record = record(None, None, None, author_id=None)
    return write_data_folder(
        tmp_path_factory.mktemp("estimates"), staged_posts=[*posts, invalid_record]
    )


def test_author_rollup(spark, folder, posts):
    authors = defaultdict(list)
    for post in posts:
        for period in (
            ("hour", post["created_at"]),
            ("day", post["created_at"].replace(hour=0)),
            ("total", None),
        ):
            authors[period].append(post["author_id"])
    actual = collect_sorted_rows(estimates.approx_author_rollup(spark, folder))
    assert len(actual) == len(authors)
    for grain, start, row_count, estimate in actual:
        assert row_count == len(authors[grain, start])
        assert estimate == pytest.approx(len(set(authors[grain, start])), rel=0.05)


def test_engagement_quantiles(spark, folder, posts):
    actual = collect_sorted_rows(estimates.approx_engagement_quantiles(spark, folder))
    assert [row[1] for row in actual] == [*estimates.PERCENTILES] * 2
    for day, percentile, count, value in actual:
        likes = sorted(
            post["like_count"] for post in posts if post["created_at"].date() == day
        )
        rank_tolerance = 0.001 * count + 1
        assert count == len(likes) and value in likes
        assert (
            bisect_left(likes, value) + 1 - rank_tolerance
            <= percentile / 100 * count
            <= bisect_right(likes, value) + rank_tolerance
        )


def test_hashtag_heavy_hitters(spark, folder, posts):
    tag_counts = Counter(
        word[1:] for post in posts for word in post["text"].split()[:2]
    )
    actual = collect_sorted_rows(estimates.approx_heavy_hashtags(spark, folder))
    assert {
        tag for tag, count in tag_counts.items() if count >= 0.005 * 2 * len(posts)
    } <= {row[0] for row in actual}
    for tag, estimate, total in actual:
        assert total == 2 * len(posts)
        assert tag_counts[tag] >= 0.004 * total
        assert abs(estimate - tag_counts[tag]) <= 0.001 * total


def test_country_audience_overlap(spark, folder, posts):
    audiences = defaultdict(set)
    for post in posts:
        audiences[post["text"].split()[2]].add(post["author_id"])
    actual = collect_sorted_rows(
        estimates.approx_country_audience_overlap(spark, folder)
    )
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, intersection_estimate in actual:
        union_size = len(audiences[a] | audiences[b])
        assert abs(union_estimate - union_size) <= 0.03 * union_size
        assert (
            abs(intersection_estimate - len(audiences[a] & audiences[b]))
            <= 0.03 * union_size
        )


def test_estimates_on_empty_input(spark, empty_folder):
    assert collect_sorted_rows(estimates.approx_author_rollup(spark, empty_folder)) == [
        ("total", None, 0, 0)
    ]
    assert estimates.approx_engagement_quantiles(spark, empty_folder).isEmpty()
    assert estimates.approx_heavy_hashtags(spark, empty_folder).isEmpty()
    assert estimates.approx_country_audience_overlap(spark, empty_folder).isEmpty()
