"""Regression model for predicting post engagement."""

import math
from datetime import UTC, datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, greatest, isnull, length, lit, sin, struct

from postwharf.functions.clock import hour_of_day
from postwharf.functions.measures import engagement
from postwharf.functions.text import hashtag_count
from postwharf.models.features import feature_vector, is_repost, log_count
from postwharf.operators.dimensions import VERSION_ORDER, filter_usable_records
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.scratch import materialize

__all__ = ["engagement_model"]

# Follower counts at which the piecewise linear follower effect can change slope.
_FOLLOWER_KNOTS = (100, 10_000, 1_000_000)


def engagement_model(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = datetime(2024, 1, 4, tzinfo=UTC),
) -> DataFrame:
    """Train on posts created before ``test_from`` and predict ln(1 + engagement) for posts from then on.

    The model is a ridge regression fitted in a single pass. Features are aggregated over all versions of a post,
    rather than taken from the version with the highest counters, to avoid target leakage through version selection.
    """
    versions_by_post = filter_usable_records(
        STAGED_POSTS.read(spark, data_dir)
    ).groupBy("tweet_id")
    aggs = {
        "followers": F.max("author_followers_count"),
        "following": F.max("author_following_count"),
        "author_posts": F.max("author_tweet_count"),
        "verified": F.max("verified"),
        "is_repost": F.max(is_repost("text")),
        "length": F.max(length("text")),
        "hashtags": F.max(hashtag_count("text")),
        "hour": hour_of_day(F.min("created_at")),
    }
    posts = materialize(
        versions_by_post.agg(
            F.max(struct(*VERSION_ORDER)).alias("best"),
            *(aggs[name].alias(name) for name in aggs),
        )
        .select("*", "best.*")
        .select(
            "tweet_id", "created_at", log_count(engagement()).alias("actual"), *aggs
        )
    ).withColumn("features", _build_features())

    is_test = col("created_at") >= lit(test_from)
    train = posts.filter(~is_test)
    test = posts.filter(is_test)
    if train.isEmpty():
        return test.select("tweet_id", "actual", lit(0.0).alias("predicted"))
    model = LinearRegression(labelCol="actual", solver="normal", regParam=1e-3).fit(
        train
    )
    return model.transform(test).select(
        "tweet_id", "actual", greatest("prediction", lit(0.0)).alias("predicted")
    )


def _build_features() -> Column:
    log_followers = log_count("followers")
    spline_terms = [
        log_followers,
        *(greatest(log_followers - math.log(knot), lit(0)) for knot in _FOLLOWER_KNOTS),
    ]
    # Engagement with a repost is credited to the original, so follower features only apply to original posts.
    is_original = (~col("is_repost").eqNullSafe(True)).cast("int")
    hour_angle = col("hour") * (math.tau / 24)
    return feature_vector(
        is_original,
        *(is_original * term for term in spline_terms),
        is_original * isnull("followers").cast("int"),
        *map(log_count, ("following", "author_posts", "length", "hashtags")),
        col("verified"),
        sin(hour_angle),
        cos(hour_angle),
    )
