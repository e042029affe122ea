"""Author scoring and segmentation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from postwharf.functions.measures import engagement
from postwharf.models.features import feature_vector, is_repost, log_count
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.scratch import materialize

__all__ = ["author_segments", "verified_author_model"]

_SEGMENT_FEATURES = ("num_tweets", "followers", "following", "top_likes")


def verified_author_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each author is verified from audience, activity and engagement features.

    ``is_verified`` is true if any of the author's records is marked verified, and null if the flag is null in all of
    them. Unlabelled authors are scored too.

    Authors are split into two folds by a hash of their id, and each fold is scored by a logistic regression trained
    on the other. Out-of-fold scoring keeps an author's own label from leaking into their score.
    """
    feature_exprs = {
        "followers": log_count(F.max("author_followers_count")),
        "least_followers": log_count(F.min("author_followers_count")),
        "followers_unknown": count("author_followers_count") == 0,
        "following": log_count(F.max("author_following_count")),
        "posts": log_count(F.max("author_tweet_count")),
        "response": avg(log_count(engagement())),
        "reposting": avg(is_repost("text").cast("int")),
    }
    authors = materialize(
        STAGED_POSTS.read(spark, data_dir)
        .dropna(subset="author_id")
        .groupBy("author_id")
        .agg(
            F.max("verified").alias("is_verified"),
            *(expr.alias(name) for name, expr in feature_exprs.items())
        )
    ).withColumn("features", feature_vector(*map(col, feature_exprs)))

    is_odd = pmod(xxhash64("author_id"), lit(2)) == 1
    odd_fold = authors.filter(is_odd)
    even_fold = authors.filter(~is_odd)
    return _score_authors(odd_fold, trained_on=even_fold).unionByName(
        _score_authors(even_fold, trained_on=odd_fold)
    )


def author_segments(
    spark: SparkSession, data_dir: str, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster authors with k-means on their post, follower, following and maximum like counts.

    Each feature is transformed with ln(1 + x) and standardized so that none dominates the others.
    """

    def non_negative_max(column: str, name: str) -> Column:
        return greatest(F.max(column), lit(0)).alias(name)

    authors = materialize(
        STAGED_POSTS.read(spark, data_dir)
        .dropna(subset="author_id")
        .groupBy("author_id")
        .agg(
            count_distinct("tweet_id").alias("num_tweets"),
            non_negative_max("author_followers_count", "followers"),
            non_negative_max("author_following_count", "following"),
            non_negative_max("like_count", "top_likes"),
        )
    )
    log_features = [log_count(name) for name in _SEGMENT_FEATURES]
    feature_stats = authors.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    standardized = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, feature_stats)
        if stddev
    ]
    if not standardized:
        return authors.withColumn("segment", lit(0))

    features_df = authors.withColumn("features", feature_vector(*standardized))
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=50, tol=0.01, seed=seed
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _score_authors(authors: DataFrame, trained_on: DataFrame) -> DataFrame:
    """Score ``authors`` with a logistic regression fitted on ``trained_on``.

    If either class is missing from the training data, fall back to the smoothed base rate for every author.
    """
    train_df = trained_on.dropna(subset="is_verified").withColumn(
        "label", col("is_verified").cast("double")
    )
    n_labelled, n_verified = train_df.agg(count("*"), count_if("is_verified")).first()
    if n_verified in (0, n_labelled):
        scored = authors.withColumn("score", lit((n_verified + 1) / (n_labelled + 2)))
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        scored = model.transform(authors).withColumn(
            "score", vector_to_array(col("probability"))[1]
        )
    return scored.select("author_id", "is_verified", "score")
