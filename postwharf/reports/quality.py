"""Data quality checks for the feed and the warehouse, from search requests through to stored dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField

from postwharf.functions.clock import MICROS_PER_SECOND, hour_start, utc_date
from postwharf.functions.measures import total
from postwharf.operators.graph import find_reachable_nodes
from postwharf.operators.joins import lookup_join
from postwharf.operators.ordered import ranked_values, value_at
from postwharf.operators.pages import find_first_by_field, parse_responses
from postwharf.schemas import POST, RECORD, STRING, TIMESTAMP
from postwharf.sources.inputs import (
    API_RESPONSES,
    SEARCH_PAGES,
    STAGED_POSTS,
    STORED_POSTS,
)

__all__ = [
    "ingest_lag_profile",
    "page_chain_audit",
    "response_health",
    "staging_dimension_reconcile",
    "staging_quality_profile",
]

_FIRST_REQUEST = "start"


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, empty and successful responses per day, and the posts with a missing author."""
    entries = array_compact("data")
    orphan_entries = F.filter(
        entries,
        lambda entry: find_first_by_field("users", "id", entry["author_id"]).isNull(),
    )
    return (
        parse_responses(API_RESPONSES.read(spark, data_dir))
        .groupBy(utc_date("fetched_at").alias("fetch_date"), "status_code", "outcome")
        .agg(
            count("*").alias("responses"),
            total(array_size(entries)).alias("entries"),
            total(array_size(orphan_entries)).alias("entries_without_author"),
        )
    )


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each search run's pagination tokens from its first page to detect missing pages.

    A run is complete if the chain reaches a page without a next token. ``resume_token`` is where to resume: a
    reachable next token with no matching stored page.
    """

    def build_node_id(token_col: str) -> Column:
        return concat(col("run_id").cast("string"), lit(":"), col(token_col))

    pages = SEARCH_PAGES.read(spark, data_dir).select(
        "page_id", "run_id", "request_token", "meta.next_token"
    )
    source = coalesce(build_node_id("request_token"), lit(_FIRST_REQUEST))
    edges = pages.distinct().withColumns(
        {
            "source": source,
            "target": build_node_id("next_token"),
            "order": col("page_id"),
        }
    )
    reachable_nodes = find_reachable_nodes(edges, _FIRST_REQUEST).select(
        col("node").alias("source"), lit(True).alias("was_offered")
    )
    requested_nodes = edges.select(
        col("source").alias("target"), lit(True).alias("was_requested")
    ).distinct()

    is_reachable = isnull("request_token") | isnotnull("was_offered")
    return (
        lookup_join(
            lookup_join(edges, reachable_nodes, ["source"]), requested_nodes, ["target"]
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("num_pages"),
            count_if(is_reachable).alias("reached_pages"),
            bool_or(is_reachable & isnull("next_token")).alias("complete"),
            F.min(
                when(is_reachable & isnull("was_requested"), col("next_token"))
            ).alias("resume_token"),
        )
    )


def staging_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values of every staged field per landing date, to detect missing data in the feed."""

    def to_value_struct(field: StructField) -> Column:
        value = (
            unix_micros(field.name) if field.dataType == TIMESTAMP else col(field.name)
        )
        text, number = (
            (value, lit(None)) if field.dataType == STRING else (lit(None), value)
        )
        return struct(
            text.cast("string").alias("text"), number.cast("long").alias("number")
        ).alias(field.name)

    staged = STAGED_POSTS.read(spark, data_dir)
    field_values = staged.select(
        utc_date("landed_at").alias("landing_date"), *map(to_value_struct, RECORD)
    )
    is_null = isnull("text") & isnull("number")
    return (
        field_values.unpivot("landing_date", RECORD.names, "field_name", "value")
        .groupBy("landing_date", "field_name", "value.text", "value.number")
        .agg(count("*").alias("rows"))
        .groupBy("landing_date", "field_name")
        .agg(
            total("rows").alias("num_rows"),
            total(when(is_null, col("rows"))).alias("null_rows"),
            count_if(~is_null).alias("distinct_values"),
        )
    )


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion lag in seconds and the number of affected hourly partitions for each landing hour.

    A record is late if it was created before the hour in which it landed. The median and the 95th percentile are
    exact. ``hours_touched`` is the number of partitions that a refresh for that landing hour must rewrite.
    """
    record_lags = (
        STAGED_POSTS.read(spark, data_dir)
        .filter(isnotnull("created_at"))
        .select(
            hour_start("landed_at").alias("landing_hour"),
            hour_start("created_at").alias("post_hour"),
            (unix_micros("landed_at") - unix_micros("created_at")).alias("lag"),
        )
    )
    hourly_counts = record_lags.groupBy("landing_hour").agg(
        count("*").alias("num_rows"),
        count_if(col("post_hour") < col("landing_hour")).alias("late_rows"),
        count_distinct("post_hour").alias("hours_touched"),
    )
    lag_aggregates = {
        "median_lag": value_at("lag", expr("(total_rows + 1) div 2")),
        "p95_lag": value_at("lag", expr("(95 * total_rows + 99) div 100")),
        "max_lag": F.max("lag"),
    }
    quantiles = (
        ranked_values(record_lags, ["landing_hour"], "lag")
        .groupBy("landing_hour")
        .agg(
            *(
                (micros / MICROS_PER_SECOND).alias(name)
                for name, micros in lag_aggregates.items()
            )
        )
    )
    return hourly_counts.join(quantiles, "landing_hour")


def staging_dimension_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts whose versions in staging differ from those in the stored post dimension.

    ``status`` is not_stored, not_staged or different. Counts are of distinct versions, so exact duplicates are not
    reported as mismatches.
    """
    staged = STAGED_POSTS.read(spark, data_dir).select(
        *POST.names, lit(False).alias("is_stored")
    )
    stored = STORED_POSTS.read(spark, data_dir).select(
        *POST.names, lit(True).alias("is_stored")
    )
    versions = (
        staged.unionByName(stored)
        .filter(isnotnull("tweet_id"))
        .groupBy(*POST.names)
        .agg(
            bool_or(~col("is_stored")).alias("staged"),
            bool_or("is_stored").alias("stored"),
        )
    )
    status = (
        when(~bool_or("stored"), "not_stored")
        .when(~bool_or("staged"), "not_staged")
        .otherwise("different")
    )
    version_counts = versions.groupBy("tweet_id").agg(
        status.alias("status"),
        count_if(~col("stored")).alias("only_staged"),
        count_if(~col("staged")).alias("only_stored"),
        count_if(col("staged") & col("stored")).alias("in_both"),
    )
    return version_counts.filter(col("only_staged") + col("only_stored") > 0)
