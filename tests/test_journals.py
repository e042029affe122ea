"""Test journals and the streaming jobs that use them to keep each batch's cost proportional to its size."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postwharf.jobs import discover_jobs
from postwharf.schemas import LONG, STRING, struct
from postwharf.sources import files, journal
from postwharf.sources.journal import Journal, JournalSpec
from tests.compare import assert_matches_reference_query, collect_sorted_rows
from tests.failures import Outage
from tests.made_up import (
    add_parquet_file,
    at,
    entry,
    make_df,
    page,
    record,
    make_reply_references,
    write_data_folder,
)

VISITS = JournalSpec(
    "visits",
    struct(place=STRING),
    struct(guest=STRING, total=LONG),
    {"total": "sum(total)"},
)

# Streaming job name -> (input table, expected number of rows written for two new posts).
STREAMS = {
    "stream_author_profiles": ("staged_posts", 2),
    "stream_hashtag_bursts": ("staged_posts", 3),
    "stream_live_counters": ("post_lines", 6),
    "stream_new_posts": ("post_lines", 4),
    "stream_reply_matching": ("search_pages", 8),
    "stream_sliding_country_counts": ("post_lines", 28),
}


def test_entries_survive_replays_and_failed_compaction(spark, warehouse, monkeypatch):
    def record_visit(batch_id):
        Journal(warehouse, VISITS).record(
            batch_id, make_df(spark, [("quay", f"guest {batch_id}", 1)], VISITS.columns)
        )

    def raise_outage(*_):
        raise Outage

    monkeypatch.setattr(journal, "MIN_BATCHES_PER_MERGE", 2)
    for batch_id in (0, 0, 1, 2, 2):
        record_visit(batch_id)
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(files, "write_text", raise_outage)
        record_visit(3)
    record_visit(3)

    visits = Journal(warehouse, VISITS)
    assert (
        collect_sorted_rows(visits.read())
        == collect_sorted_rows(spark.table(visits.name))
        == [("quay", "guest 3", 4)]
    )
    assert collect_sorted_rows(visits.entries_before(3).drop("batch")) == [
        ("quay", "guest 2", 3)
    ]


def make_input_row(source, row_id, offset_minutes):
    """Build a synthetic post in the given source's format: a #peru post, or a reply to post 0 for search pages."""
    created_at = at(1) + timedelta(minutes=offset_minutes)
    post_id = str(row_id)
    staged_record = record(post_id, created_at, "#peru", author_id=post_id)
    line = json.dumps(
        {
            **staged_record,
            "created_at": f"{created_at:%Y-%m-%d %H:%M:%S}.000",
            "landed_at": None,
        }
    )
    reply = entry(
        post_id,
        created_at=f"{created_at:%Y-%m-%dT%H:%M:%SZ}",
        referenced_tweets=make_reply_references("0"),
    )
    return {
        "staged_posts": staged_record,
        "post_lines": {
            "line_id": row_id,
            "batch_id": 0,
            "received_at": created_at,
            "value": line,
        },
        "search_pages": page(row_id, reply),
    }[source]


@pytest.mark.parametrize("name", STREAMS)
def test_late_posts_append_rows_without_rewriting_existing_files(
    spark, tmp_path, warehouse, name
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
        }

    job, (source, expected_row_count) = discover_jobs()[name], STREAMS[name]
    folder = write_data_folder(
        tmp_path, **{source: [make_input_row(source, n, n) for n in range(3000)]}
    )
    job(spark, folder, warehouse)
    mtimes_before = get_file_mtimes()
    add_parquet_file(
        tmp_path,
        source,
        [make_input_row(source, 9001, 70), make_input_row(source, 9002, 700)],
    )
    assert_matches_reference_query(job(spark, folder, warehouse), name, folder)
    assert mtimes_before.items() <= get_file_mtimes().items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in get_file_mtimes().keys() - mtimes_before.keys()
        )
        == expected_row_count
    )
