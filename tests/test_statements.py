"""Test that every job with a reference SQL query returns exactly the same result as that query."""

import pytest

from postwharf.definitions import find_sql_files
from postwharf.jobs import discover_jobs
from tests.compare import assert_matches_reference_query

JOBS_WITH_REFERENCE_QUERY = {
    name: job for name, job in discover_jobs().items() if name in find_sql_files()
}

# Jobs that must return rows even on empty input, plus one for each table write strategy or loop termination condition.
EMPTY_INPUT_JOBS = [
    "activity_rollup",
    "author_influence_rank",
    "collect_post_records",
    "country_match_comparison",
    "language_source_cube",
    "live_warehouse_run",
    "page_chain_audit",
    "reply_thread_depths",
    "search_time_range",
    "star_schema_run",
    "stream_hashtag_bursts",
    "totals_fact",
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_QUERY)
def test_matches_reference_query_on_edge_case_rows(spark, odd_folder, name):
    assert_matches_reference_query(
        JOBS_WITH_REFERENCE_QUERY[name](spark, odd_folder), name, odd_folder
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_JOBS)
def test_matches_reference_query_on_empty_tables(spark, empty_folder, name):
    assert_matches_reference_query(
        JOBS_WITH_REFERENCE_QUERY[name](spark, empty_folder), name, empty_folder
    )


@pytest.mark.sample_data
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_QUERY)
def test_matches_reference_query_on_sample_data(spark, data_root, name):
    folder = str(data_root / "sf0.01")
    assert_matches_reference_query(
        JOBS_WITH_REFERENCE_QUERY[name](spark, folder), name, folder
    )
