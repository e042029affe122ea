"""Test physical plan properties that affect scalability, and code paths used only for large inputs."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lower

from postwharf.jobs import discover_jobs
from postwharf.operators import joins, ordered
from postwharf.operators.dimensions import current_authors, current_posts
from postwharf.operators.facts import hourly_fact
from postwharf.operators.vocabulary import Vocabulary
from postwharf.session import overriding
from postwharf.sources.inputs import COUNTRY_WORDS, SEARCH_RULES, STAGED_POSTS
from postwharf.sources.scratch import materialize
from tests.compare import (
    assert_matches_reference_query,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.made_up import add_parquet_file, make_df, write_data_folder

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.maxMetadataStringLength": "5000",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with overriding(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def test_lookup_join_enables_skew_optimization_unlike_plain_join(spark, final_plan):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    lookup_df = spark.range(30_000).groupBy(expr("id div 2").alias("key")).count()
    assert "skew=true" not in final_plan(skewed_df.join(lookup_df, "key", "left"))
    assert "skew=true" in final_plan(joins.lookup_join(skewed_df, lookup_df, ["key"]))
    assert "skew=true" in final_plan(
        joins.lookup_join(skewed_df, lookup_df, ["key"])
        .groupBy("key", "count")
        .agg(F.max("load"))
    )


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_semi_join_broadcasts_keys_only_below_threshold(
    spark, final_plan, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    ids_df = spark.range(10).selectExpr("nullif(id, 0) AS id")
    result_df = joins.semi_join(
        ids_df, spark.range(6).selectExpr("nullif(id % 3, 0) AS id"), ["id"]
    )
    assert ("Broadcast" in final_plan(result_df)) == bool(limit)
    assert collect_sorted_rows(result_df) == [(None,), (1,), (2,)]


@pytest.mark.parametrize("match", [Vocabulary.phrase_matches, Vocabulary.token_matches])
def test_vocabulary_returns_same_matches_without_broadcast(
    spark, final_plan, odd_folder, match
):
    rules_df = SEARCH_RULES.read(spark, odd_folder)
    posts_df = STAGED_POSTS.read(spark, odd_folder)
    joined_df = match(Vocabulary(rules_df, "keyword", broadcast_bytes=0), posts_df)
    assert "Broadcast" not in final_plan(joined_df)
    assert not joined_df.isEmpty()
    assert_same_rows(joined_df, match(Vocabulary(rules_df, "keyword"), posts_df))


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTES])
def test_hourly_fact_scans_text_column_once(spark, final_plan, odd_folder, limit):
    staged_df = STAGED_POSTS.read(spark, odd_folder)
    countries_df = COUNTRY_WORDS.read(spark, odd_folder)
    vocabulary = Vocabulary(
        countries_df.select(lower("country_name").alias("country")), "country", limit
    )
    fact_df = hourly_fact(
        materialize(current_posts(staged_df)), current_authors(staged_df), vocabulary
    )
    assert len(re.findall(r"ReadSchema: struct<[^>]*text:", final_plan(fact_df))) == 1
    assert_matches_reference_query(fact_df, "hourly_fact_build", odd_folder)


def test_running_totals_split_skewed_group_and_match_window_function(spark):
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 7) AS key", "id % 13 AS amount"
    )
    result_df = ordered.with_running_totals(
        skewed_df, ["key"], [desc("amount"), "id"], ["amount"]
    )
    assert (
        result_df.filter("key IS NULL").select(ordered.BUCKET_COLUMN).distinct().count()
        > 4
    )

    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(desc("amount"), "id")
    expected_df = skewed_df.select(
        "id", F.sum("amount").over(ordered_window), F.sum("amount").over(key_window)
    )
    assert_same_rows(
        result_df.select("id", "running_amount", "total_amount"), expected_df
    )


@pytest.mark.parametrize(
    "name", ["daily_country_share", "hourly_post_sample", "post_reference_counts"]
)
def test_reused_posts_are_shuffled_once(spark, final_plan, odd_folder, name):
    plan = final_plan(discover_jobs()[name](spark, odd_folder))
    assert len(re.findall(r"FileScan.*(staged_posts|search_pages)", plan)) == 1


@pytest.mark.parametrize(
    "name", ["conversation_summary", "media_engagement", "post_counter_growth"]
)
def test_reports_prune_unused_text_column(spark, final_plan, odd_folder, name):
    assert "text:string" not in final_plan(discover_jobs()[name](spark, odd_folder))


def test_report_uses_skew_join_for_skewed_author_key(spark, final_plan, tmp_path):
    partition_values = {"year": 2024, "month": 1, "day": 1, "hour": 0}
    rows = [
        {
            "tweet_id": str(n),
            "author_id": str(n) if n % 3 else "hot",
            **partition_values,
        }
        for n in range(24_000)
    ]
    folder = write_data_folder(tmp_path, stored_authors=rows[:1000])
    for part in range(8):
        add_parquet_file(tmp_path, "stored_posts", rows[part::8])
    assert "skew=true" in final_plan(
        discover_jobs()["post_profile_asof"](spark, folder)
    )


def test_id_range_filters_are_pushed_down(spark, final_plan, odd_folder):
    staged_df = STAGED_POSTS.read(spark, odd_folder).select("tweet_id")
    result_df = joins.semi_join_by_id(
        staged_df,
        make_df(spark, [("7",), ("100",), ("120",)], "tweet_id string"),
        "tweet_id",
    )
    assert (
        "And(GreaterThanOrEqual(tweet_id,100),LessThanOrEqual(tweet_id,120))"
        in final_plan(result_df)
    )
    assert_same_rows(result_df, staged_df.filter("tweet_id IN ('7', '100', '120')"))


def test_search_time_range_filter_is_pushed_down(spark, final_plan, odd_folder):
    plan = final_plan(discover_jobs()["search_time_range"](spark, odd_folder))
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(created_at.*LessThan\(created_at", plan
    )


def test_top_posts_apply_window_group_limit_before_shuffle(
    spark, final_plan, odd_folder
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        final_plan(discover_jobs()["daily_top_posts"](spark, odd_folder)),
    )
