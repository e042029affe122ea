"""Test the response feed and the lease that prevents concurrent landing streams. All responses are synthetic."""

import json
import os
import time
from pathlib import Path

import pytest

from postwharf.plans import classic
from postwharf.plans.collection import collect_post_records
from postwharf.plans.layout import STAGING
from postwharf.reports.quality import response_health
from postwharf.session import clone_session
from postwharf.sources import lease
from postwharf.sources.inputs import POST_LINES
from postwharf.sources.scratch import generate_unique_name
from postwharf.sources.tables import Warehouse
from postwharf.streaming import landing
from postwharf.streaming.feed import read_rejected_responses, response_feed_run
from tests.compare import assert_matches_reference_query, collect_sorted_rows
from tests.made_up import add_parquet_file, at, write_data_folder


def test_malformed_entry_does_not_drop_other_entries(spark, tmp_path):
    entries = [
        {"id": "1", "referenced_tweets": [7], "author_id": "a"},
        7,
        None,
        "",
        [{"id": "x"}],
        {"id": "2"},
    ]
    body = json.dumps(
        {"data": entries, "includes": {"users": [3, {"id": "a", "username": "ann"}]}}
    )
    response = {"response_id": 1, "fetched_at": at(1), "status_code": 200, "body": body}
    folder = write_data_folder(tmp_path, api_responses=[response])
    for job in (collect_post_records, response_feed_run):
        result = job(spark, folder)
        assert collect_sorted_rows(result.select("tweet_id", "author_username")) == [
            (None, None)
        ] * 3 + [("1", "ann"), ("2", None)]
        assert_matches_reference_query(result, job.__name__, folder)
    assert collect_sorted_rows(response_health(spark, folder)) == [
        (at(1).date(), 200, "ok", 1, 5, 4)
    ]


def test_feed_replay_preserves_existing_lines_without_duplicates(
    spark, tmp_path, odd_tables, warehouse
):
    responses = odd_tables["api_responses"]
    feed_dir = tmp_path / "feed"
    checkpoint = tmp_path / "progress"
    folder = write_data_folder(tmp_path / "data", api_responses=responses[:25])

    def run_feed():
        return response_feed_run(
            spark,
            folder,
            warehouse,
            feed_folder=str(feed_dir),
            feed_checkpoint=str(checkpoint),
        )

    run_feed()
    initial_files = set(feed_dir.rglob("*.txt"))
    assert len(list(feed_dir.iterdir())) == 3
    for commit in (checkpoint / "commits").iterdir():
        commit.unlink()
    add_parquet_file(tmp_path / "data", "api_responses", responses[25:])

    assert_matches_reference_query(run_feed(), "response_feed_run", folder)
    assert initial_files < set(feed_dir.rglob("*.txt"))
    rejected_ids = [
        response_id
        for (response_id,) in collect_sorted_rows(
            read_rejected_responses(spark, str(feed_dir)).select("response_id")
        )
    ]
    error_count_df = (
        response_health(spark, folder)
        .filter("outcome IN ('failed', 'unreadable')")
        .groupBy()
        .sum("responses")
    )
    assert len(rejected_ids) == len(set(rejected_ids)) == error_count_df.first()[0]


def test_scheduled_load_from_another_session_does_not_stop_landing_stream(
    spark, odd_folder, warehouse
):
    with landing.running_landing(
        POST_LINES.stream(spark, odd_folder), warehouse, "200 milliseconds"
    ) as query:
        query.processAllAvailable()
        other_warehouse = Warehouse(
            clone_session(spark), warehouse.root, generate_unique_name("test")
        )
        fact_df = classic.scheduled_load_run(
            other_warehouse.spark, odd_folder, other_warehouse
        )
        assert query.isActive
    assert_matches_reference_query(fact_df, "scheduled_load_run", odd_folder)

    staging = other_warehouse.table(STAGING)
    assert other_warehouse.spark.sql(f"SHOW PARTITIONS {staging.name}").count() == len(
        staging.partitions_of(staging.read())
    )
    for view in (classic.AUTHOR_CANDIDATES, classic.POST_CANDIDATES):
        assert (
            0
            < other_warehouse.spark.sql(f"SELECT * FROM {view}").count()
            < staging.read().count()
        )


def test_lease_held_by_another_process_blocks_startup_until_stale(
    spark, odd_folder, warehouse, tmp_path
):
    lines = POST_LINES.stream(spark, odd_folder)
    checkpoint = str(tmp_path / "progress")
    lease_file = Path(lease.get_lease_folder(checkpoint), "another-process")
    lease_file.parent.mkdir()
    lease_file.touch()
    with pytest.raises(lease.StreamRunning):
        landing.start_landing(lines, warehouse, checkpoint=checkpoint)

    os.utime(lease_file, (0, time.time() - lease.STALE_AFTER_SECONDS - 1))
    assert (
        not landing.catch_up_landing(lines, warehouse, checkpoint=checkpoint)
        .read()
        .isEmpty()
    )
    assert list(lease_file.parent.iterdir()) == [lease_file]


def test_running_stream_renews_its_lease(spark, empty_folder, warehouse, monkeypatch):
    monkeypatch.setattr(lease, "STALE_AFTER_SECONDS", 2)
    lines = POST_LINES.stream(spark, empty_folder)
    with landing.running_landing(lines, warehouse, "1 second"):
        time.sleep(3)
        with pytest.raises(lease.StreamRunning):
            landing.start_landing(lines, warehouse)
