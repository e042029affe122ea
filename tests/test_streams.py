"""Tests for streaming jobs across batch boundaries, restarts and replayed batches."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from postwharf.jobs import discover_jobs
from postwharf.plans.hourly import HourlyMart
from postwharf.plans.layout import HOURLY_FACT, POST_DIM, STAGING
from postwharf.sources.inputs import POST_LINES
from postwharf.sources.scratch import generate_unique_name
from postwharf.sources.tables import Warehouse
from postwharf.streaming import (
    bursts,
    counters,
    landing,
    ledger,
    new_posts,
    profiles,
    refresh,
    replies,
)
from tests.compare import assert_matches_reference_query, collect_sorted_rows
from tests.failures import failing_write
from tests.made_up import (
    add_parquet_file,
    at,
    entry,
    page,
    record,
    make_reply_references,
    write_data_folder,
)

# Streaming job -> (input table, table whose write is followed by an injected failure to replay the second batch).
STREAMS = {
    "land_post_stream": ("post_lines", None),
    "land_posts_validated": ("post_lines", None),
    "live_warehouse_run": ("post_lines", HOURLY_FACT),
    "stream_author_profiles": ("staged_posts", profiles.PROFILES),
    "stream_batch_ledger": ("post_lines", ledger.LEDGER),
    "stream_hashtag_bursts": ("staged_posts", bursts.HASHTAG_USES),
    "stream_live_counters": ("post_lines", counters.LIVE_MEMBERS),
    "stream_new_posts": ("post_lines", new_posts.NEW_POSTS),
    "stream_page_landing": ("search_pages", landing.PAGE_STAGING),
    "stream_reply_matching": ("search_pages", replies.REPLY_PAIRS),
    "stream_sliding_country_counts": ("post_lines", counters.SLIDING_COUNTS),
    "stream_warehouse_refresh": ("staged_posts", POST_DIM),
}


def reopen_warehouse(warehouse):
    """Simulate a restart by opening the same warehouse directory with an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.root, generate_unique_name("test"))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_after_restarts_and_replay(
    spark, tmp_path, warehouse, odd_tables, name
):
    job, (source, failing_table) = discover_jobs()[name], STREAMS[name]
    data_dir = write_data_folder(tmp_path)
    rows = odd_tables[source]
    batch_size = len(rows) // 3 + 1
    for batch in range(3):
        add_parquet_file(
            tmp_path, source, rows[batch * batch_size : (batch + 1) * batch_size]
        )
        if batch == 1 and failing_table:
            with failing_write(failing_table, after_writing=True), pytest.raises(
                StreamingQueryException, match="Outage"
            ):
                job(spark, data_dir, reopen_warehouse(warehouse))
        result_df = job(spark, data_dir, reopen_warehouse(warehouse))
    assert_matches_reference_query(result_df, name, data_dir)


@pytest.mark.parametrize("parts", [1, 6])
def test_backlog_batching_is_independent_of_file_count(
    spark, tmp_path, odd_tables, monkeypatch, parts
):
    batch_sizes = []
    staged_rows = odd_tables["staged_posts"]
    data_dir = write_data_folder(tmp_path)
    monkeypatch.setattr(
        HourlyMart, "refresh", lambda _, records: batch_sizes.append(records.count())
    )
    for part in range(parts):
        add_parquet_file(tmp_path, "staged_posts", staged_rows[part::parts])
    refresh.stream_warehouse_refresh(spark, data_dir, batches=2)
    first_batch_size = sum(row["landed_at"] < at(3) for row in staged_rows)
    assert batch_sizes == [first_batch_size, len(staged_rows) - first_batch_size]


def test_rerun_and_duplicate_batch_leave_table_files_unchanged(
    spark, tmp_path, odd_tables, warehouse
):
    def refresh_and_get_mtimes():
        fact_df = refresh.stream_warehouse_refresh(
            spark, data_dir, warehouse, batches=1
        )
        assert_matches_reference_query(fact_df, "stream_warehouse_refresh", data_dir)
        return {
            path: path.stat().st_mtime_ns
            for path in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
        }

    data_dir = write_data_folder(tmp_path, staged_posts=odd_tables["staged_posts"])
    initial_mtimes = refresh_and_get_mtimes()
    assert refresh_and_get_mtimes() == initial_mtimes
    add_parquet_file(tmp_path, "staged_posts", odd_tables["staged_posts"])
    assert refresh_and_get_mtimes() == initial_mtimes


def test_late_event_merges_two_bursts_across_midnight(spark, tmp_path, warehouse):
    before_midnight = [
        record(f"e{minute}", at(1, 23, minute), "#tag") for minute in (10, 20, 30)
    ]
    after_midnight = [
        record(f"n{minute}", at(2, 0, minute), "#tag") for minute in (30, 40, 50)
    ]
    data_dir = write_data_folder(
        tmp_path, staged_posts=before_midnight + after_midnight
    )
    assert bursts.stream_hashtag_bursts(spark, data_dir, warehouse).count() == 2

    add_parquet_file(tmp_path, "staged_posts", [record("late", at(2), "#TAG #tag")])
    assert collect_sorted_rows(
        bursts.stream_hashtag_bursts(spark, data_dir, warehouse)
    ) == [("tag", at(1, 23, 10), at(2, 0, 50), 7)]


def test_new_event_extends_multi_day_burst(spark, tmp_path, warehouse):
    timestamps = [
        at(day, hour, minute)
        for day in (1, 2, 3, 4)
        for hour in range(24)
        for minute in (0, 30)
    ]
    data_dir = write_data_folder(
        tmp_path, staged_posts=[record(str(ts), ts, "#tag") for ts in timestamps]
    )
    bursts.stream_hashtag_bursts(spark, data_dir, warehouse)
    add_parquet_file(tmp_path, "staged_posts", [record("last", at(5), "#tag")])
    assert collect_sorted_rows(
        bursts.stream_hashtag_bursts(spark, data_dir, warehouse)
    ) == [("tag", at(1), at(5), len(timestamps) + 1)]


def test_redelivered_pages_add_no_reply_pairs(spark, tmp_path, warehouse, odd_tables):
    data_dir = write_data_folder(tmp_path, search_pages=odd_tables["search_pages"])
    replies.stream_reply_matching(spark, data_dir, warehouse)
    initial_pairs = collect_sorted_rows(warehouse.table(replies.REPLY_PAIRS).read())
    add_parquet_file(tmp_path, "search_pages", odd_tables["search_pages"])
    replies.stream_reply_matching(spark, data_dir, warehouse)
    assert (
        collect_sorted_rows(warehouse.table(replies.REPLY_PAIRS).read())
        == initial_pairs
        == sorted(set(initial_pairs))
    )


def test_reply_pair_duplicated_across_days_is_written_once(spark, tmp_path, warehouse):
    def make_reply_pair_page(day):
        reply_fields = {
            "created_at": f"2024-01-0{day}T10:00:01Z",
            "referenced_tweets": make_reply_references("1"),
        }
        return page(
            day,
            entry("1", created_at=f"2024-01-0{day}T10:00:00Z"),
            entry("2", **reply_fields),
        )

    data_dir = write_data_folder(
        tmp_path, search_pages=[make_reply_pair_page(1), make_reply_pair_page(4)]
    )
    replies.stream_reply_matching(spark, data_dir, warehouse)
    add_parquet_file(tmp_path, "search_pages", [make_reply_pair_page(7)])
    replies.stream_reply_matching(spark, data_dir, warehouse)
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.folder("reply_pairs")).drop("stream_batch")
    ) == [("2", "1", 1000)]


def test_catch_up_reuses_active_landing_query(spark, odd_folder, odd_tables, warehouse):
    lines_df = POST_LINES.stream(spark, odd_folder)
    landing_query = landing.start_landing(lines_df, warehouse, every="100 milliseconds")
    try:
        landing_query.processAllAvailable()
        staging = landing.catch_up_landing(lines_df, warehouse)
        assert [query.runId for query in spark.streams.active] == [landing_query.runId]
        assert spark.table(staging.name).count() == len(odd_tables["post_lines"])
    finally:
        landing_query.stop()


def test_rejects_streaming_and_batch_writes_to_same_directory(spark, odd_folder):
    lines_df = POST_LINES.stream(spark, odd_folder)
    stream_warehouse = Warehouse.fresh(spark)
    batch_warehouse = Warehouse.fresh(spark)
    staging = landing.catch_up_landing(lines_df, stream_warehouse)
    with pytest.raises(ValueError, match="would hide"):
        staging.append(staging.read())
    batch_warehouse.table(STAGING).append(staging.read())
    with pytest.raises(ValueError, match="would hide"):
        landing.start_landing(lines_df, batch_warehouse)


def test_live_run_processes_new_lines_until_stopped(
    spark, tmp_path, odd_tables, warehouse
):
    data_dir = write_data_folder(tmp_path)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            refresh.live_warehouse_run, spark, data_dir, warehouse, "100 milliseconds"
        )
        try:
            add_parquet_file(tmp_path, "post_lines", odd_tables["post_lines"][:100])
            while len(spark.streams.active) < 2 and not future.done():
                time.sleep(0.1)
            add_parquet_file(tmp_path, "post_lines", odd_tables["post_lines"][100:])
            for query in sorted(
                spark.streams.active,
                key=lambda query: not query.name.endswith(STAGING.name),
            ):
                # The first call may return after a trigger that listed its source before the new file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_reference_query(future.result(), "live_warehouse_run", data_dir)
