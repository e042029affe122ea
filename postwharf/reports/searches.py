"""Keyword, time range and saved-rule searches over the collected posts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from postwharf.functions.clock import HOUR_SECONDS, periods_since_epoch, utc_date
from postwharf.functions.text import normalize_text
from postwharf.operators import search
from postwharf.operators.joins import join_null_safe
from postwharf.operators.pages import get_latest_entries, explode_page_entries
from postwharf.operators.vocabulary import Vocabulary
from postwharf.sources.inputs import SEARCH_PAGES, SEARCH_RULES, STAGED_POSTS

__all__ = ["search_keyword_posts", "search_rule_hits", "search_time_range"]


def search_keyword_posts(
    spark: SparkSession,
    data_dir: str,
    keyword: str = search.DEFAULT_KEYWORD,
    language: str = search.DEFAULT_LANGUAGE,
) -> DataFrame:
    """Find the page entries in ``language`` that contain ``keyword`` as a whole word, ignoring case."""
    entries = explode_page_entries(
        SEARCH_PAGES.read(spark, data_dir), "id", "author_id", "text", "lang"
    )
    hits = search.filter_matching_entries(entries, keyword, language).withColumn(
        "tweet_id", col("entry.id")
    )
    return hits.select(
        "page_id", "entry_no", "tweet_id", "entry.author_id", "entry.text"
    ).distinct()


def search_time_range(
    spark: SparkSession, data_dir: str, run_at: datetime | None = None
) -> DataFrame:
    """Return the staged records in the 115-hour range of a search run at ``run_at`` (default: latest landing time).

    ``range_hour`` is the offset in whole hours from the start of the range.
    """
    staged = STAGED_POSTS.read(spark, data_dir)
    run_time = lit(run_at) if run_at else F.max("landed_at")
    # Use a literal so that the range predicate is pushed down to the Parquet scan.
    run_date = lit(staged.agg(utc_date(run_time)).first()[0]).cast("date")
    range_hour = periods_since_epoch("created_at", HOUR_SECONDS) - periods_since_epoch(
        search.search_range_start(run_date), HOUR_SECONDS
    )
    posts_in_range = staged.filter(search.in_search_range(col("created_at"), run_date))
    return posts_in_range.select(
        "tweet_id",
        "author_id",
        "text",
        "created_at",
        range_hour.cast("int").alias("range_hour"),
    )


def search_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved search rules in one pass over the posts, and count matching posts and authors per rule.

    A post matches if it contains the keyword as a phrase and is in the rule's language, when one is set. Rules with
    no hits are included with zero counts.
    """
    rules = SEARCH_RULES.read(spark, data_dir).select(
        "rule_id",
        normalize_text("keyword").alias("phrase"),
        col("lang").alias("wanted_lang"),
    )
    join_keys = ["phrase", "wanted_lang"]
    posts = get_latest_entries(
        SEARCH_PAGES.read(spark, data_dir), "author_id", "lang", "text"
    ).select("entry.*")
    hit_counts = (
        Vocabulary(rules.select(*join_keys), "phrase")
        .phrase_matches(posts)
        .filter(isnull("wanted_lang") | (col("wanted_lang") == col("lang")))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("num_tweets"),
            count_distinct("author_id").alias("num_authors"),
        )
    )
    return (
        join_null_safe(rules, hit_counts, join_keys, "left")
        .select("rule_id", "num_tweets", "num_authors")
        .fillna(0)
    )
