from datetime import UTC, date, datetime

import pytest

from postwharf import cli
from postwharf.jobs import discover_jobs
from postwharf.operators.facts import HOURLY_REPORT_COLUMNS
from tests.compare import assert_matches_reference_query, collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_as_their_parameter_type():
    parse = cli.build_parser().parse_args
    assert parse(
        ["search_backfill_run", "data", "--run-date", "2024-02-01"]
    ).run_date == date(2024, 2, 1)
    assert parse(
        ["search_time_range", "data", "--run-at", "2024-02-01"]
    ).run_at == datetime(2024, 2, 1, tzinfo=UTC)


def test_report_is_written_to_output_folder(spark, odd_folder, tmp_path):
    cli.main(
        ["daily_top_posts", odd_folder, "--k", "2", "--output", str(tmp_path / "top")]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "top")).select("post_rank").distinct()
    ) == [(1,), (2,)]


def test_follow_ingests_text_files_into_queryable_warehouse(
    spark, odd_folder, odd_tables, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "lines.txt").write_text(
        "".join(line["value"] + "\n" for line in odd_tables["post_lines"])
    )
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "followed",
    ]
    cli.main(
        [
            "follow",
            "--data-dir",
            odd_folder,
            *warehouse_args,
            "--source-options",
            f"path={input_dir}",
        ]
    )
    assert spark.table("followed.staging").count() == len(odd_tables["post_lines"])
    fact_df = spark.table("followed.hourly_fact").select(*HOURLY_REPORT_COLUMNS)
    assert_matches_reference_query(fact_df, "live_warehouse_run", odd_folder)


def test_sql_queries_existing_warehouse_and_input_tables(spark, odd_folder, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    cli.main(["totals_fact", odd_folder, *warehouse_args, "--database", "earlier_run"])
    post_count_sql = (
        "SELECT count(DISTINCT tweet_id) FROM staged_posts WHERE created_at IS NOT NULL"
    )
    options = [
        "--database",
        "later_run",
        "--data-dir",
        odd_folder,
        "--output",
        str(tmp_path / "answer"),
    ]
    cli.main(
        [
            "sql",
            f"SELECT num_tweets = ({post_count_sql}) AS agrees FROM totals_fact",
            *warehouse_args,
            *options,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (True,)
    ]
