from statistics import mean

import pytest

from postwharf.reports.activity import hourly_post_sample
from tests.compare import collect_sorted_rows
from tests.made_up import at, record, write_data_folder

POSTS_PER_HOUR = 60
POSTS = [
    record(str(hour * 100 + n), at(1, hour, n))
    for hour in range(24)
    for n in range(POSTS_PER_HOUR)
]


def test_sample_is_uniform_within_each_hour(spark, tmp_path):
    sampled_rows = collect_sorted_rows(
        hourly_post_sample(spark, write_data_folder(tmp_path, staged_posts=POSTS))
    )
    assert [row[:2] for row in sampled_rows] == [
        (at(1, hour), rank) for hour in range(24) for rank in range(1, 21)
    ]
    assert len({row[2] for row in sampled_rows}) == len(sampled_rows)
    assert all(
        (int(tweet_id) // 100, size) == (start.hour, POSTS_PER_HOUR)
        for start, _, tweet_id, size in sampled_rows
    )
    assert mean(
        (int(row[2]) % 100 + 0.5) / POSTS_PER_HOUR for row in sampled_rows
    ) == pytest.approx(0.5, abs=0.04)


def test_duplicates_and_row_order_do_not_change_sample(spark, tmp_path):
    later_duplicates = [{**post, "created_at": at(2)} for post in POSTS[::7]]
    reingested_posts = [
        *later_duplicates,
        *POSTS[::-1],
        *POSTS[:30] * 50,
        record(None, at(1)),
        record("9999", None),
    ]
    first, second = (
        collect_sorted_rows(
            hourly_post_sample(
                spark, write_data_folder(tmp_path / name, staged_posts=rows)
            )
        )
        for name, rows in (("first", POSTS), ("second", reingested_posts))
    )
    assert first == second


def test_hour_below_sample_size_keeps_all_posts(spark, tmp_path):
    sample_df = hourly_post_sample(
        spark, write_data_folder(tmp_path, staged_posts=POSTS[:3])
    )
    assert collect_sorted_rows(sample_df.select("tweet_id", "hour_tweets")) == [
        ("0", 3),
        ("1", 3),
        ("2", 3),
    ]
