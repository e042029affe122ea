"""Hashtag recommendations for authors, based on co-occurrence."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    sqrt,
    try_divide,
)

from postwharf.functions.text import hashtags
from postwharf.operators.copies import replicate_rows
from postwharf.operators.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    anti_join,
)
from postwharf.operators.ordered import with_running_totals
from postwharf.operators.picking import top_per_key
from postwharf.operators.products import TILE_SETTINGS, sparse_product
from postwharf.session import overriding
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.scratch import ScratchSpace, materialize

__all__ = ["hashtag_suggestions"]

# Shuffle files can be cleaned up because they are never read again once a step's output is written.
_SETTINGS = {
    **TILE_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Per-vote and minimum cost of propagating votes through an author, measured in materialized hashtag pairs.
_PAIRS_PER_VOTE = 4
_MIN_PAIRS = 1_000_000


def hashtag_suggestions(
    spark: SparkSession,
    data_dir: str,
    until: datetime = datetime(2024, 1, 4, tzinfo=UTC),
    k: int = 5,
) -> DataFrame:
    """Recommend to each author the unused hashtags that co-occur most with their own among other authors.

    All authors and hashtags in posts before ``until`` are included, so niche authors get niche suggestions. Authors
    with too few co-occurring hashtags fall back to the most popular hashtags overall. Every pair of an author's
    hashtags contributes and the ranking is exact: a candidate's votes are summed in full unless an upper bound rules
    it out of the author's top ``k``.
    """
    records = STAGED_POSTS.read(spark, data_dir).filter(
        isnotnull("author_id") & (col("created_at") < lit(until))
    )
    rank_order = [desc(F.round("score", 9)), "hashtag"]
    with overriding(spark, _SETTINGS), ScratchSpace(spark) as scratch:
        author_tags = scratch.keep(
            records.select(
                "author_id", explode(hashtags("text")).alias("hashtag")
            ).distinct()
        )
        authors = scratch.keep(
            author_tags.groupBy("author_id").agg(count("*").alias("used"))
        )
        votes, cooccurrence = _compute_votes_and_cooccurrence(
            author_tags, authors, k, scratch
        )
        vote_totals = sparse_product(
            votes, cooccurrence, without=author_tags, top=k, keep=scratch.keep
        )
        top_voted = top_per_key(
            vote_totals.toDF("author_id", "hashtag", "score"),
            ["author_id"],
            rank_order,
            k,
            "place",
        )
        top_voted = scratch.keep(top_voted.drop("place"))

        covered_authors = (
            top_voted.groupBy("author_id").count().filter(col("count") >= k)
        )
        fallbacks = _get_popular_hashtags(
            author_tags, authors.join(covered_authors, "author_id", "left_anti"), k
        )
        candidates = top_voted.unionByName(
            _exclude_used_hashtags(fallbacks, author_tags)
        )
        scores = candidates.groupBy("author_id", "hashtag").agg(
            F.max("score").alias("score")
        )
        suggestions = top_per_key(
            scores, ["author_id"], rank_order, k, "suggestion_rank"
        )
        return materialize(
            suggestions.select("author_id", "suggestion_rank", "hashtag")
        )


def _compute_votes_and_cooccurrence(
    author_tags: DataFrame, authors: DataFrame, k: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the author-hashtag vote matrix and the normalized hashtag co-occurrence matrix.

    Hashtag pairs are not materialized for wide authors (those with very many hashtags). Their share of the votes goes
    to a proxy key, ``@author``, which co-occurs with that author's hashtags. Scores are the same up to rounding.
    """
    weighted = scratch.keep(_with_vote_weights(author_tags, authors))
    # A single-author hashtag could only vote for hashtags that its author already uses. As candidates, such
    # hashtags from the same author always tie, so they are ranked by name.
    shared = weighted.filter(col("users") > 1)
    exclusive = top_per_key(
        weighted.filter(col("users") == 1), ["author_id"], ["hashtag"], k, "place"
    ).drop("place")
    votes = shared.select("author_id", "hashtag", lit(1.0).alias("vote"))
    candidates = shared.unionByName(exclusive).select(
        "author_id", "hashtag", lit(1.0).alias("use")
    )
    vote_weights = shared.filter(col("used") > 1).select("hashtag", "author_id", "part")

    is_wide = count("*") * count("*") > greatest(
        _PAIRS_PER_VOTE * F.sum("users"), lit(_MIN_PAIRS)
    )
    wide_authors = scratch.keep(
        shared.groupBy("author_id")
        .agg(is_wide.alias("is_wide"))
        .filter("is_wide")
        .drop("is_wide")
    )
    cooccurrence = sparse_product(
        anti_join(vote_weights, broadcast_if_small(wide_authors), ["author_id"]),
        candidates,
    )
    cooccurrence = scratch.keep(
        cooccurrence.filter(col("row") != col("column")).withColumn(
            "value", F.round("value", 9)
        )
    )
    if wide_authors.isEmpty():
        return votes, cooccurrence

    def to_proxy_rows(df: DataFrame) -> DataFrame:
        return semi_join(df, wide_authors, ["author_id"]).withColumn(
            "author_id", concat(lit("@"), "author_id")
        )

    proxy_votes = scratch.keep(sparse_product(votes, to_proxy_rows(vote_weights)))
    return votes.union(proxy_votes), cooccurrence.union(
        scratch.keep(to_proxy_rows(candidates))
    )


def _with_vote_weights(author_tags: DataFrame, authors: DataFrame) -> DataFrame:
    """Add the hashtag's author count (``users``) and the vote weight for each co-occurring hashtag (``part``)."""
    # Down-weight authors with many hashtags, as they are a weak signal for any given pair.
    author_weight = 1 / sqrt("used")
    with_counts = lookup_join(author_tags, authors, ["author_id"])
    total = F.sum(author_weight * (col("used") - 1)).alias("total")
    totals = with_counts.groupBy("hashtag").agg(count("*").alias("users"), total)
    vote_weight = try_divide(author_weight, "total").alias("part")
    return lookup_join(with_counts, totals, ["hashtag"]).select(
        "author_id", "hashtag", "used", "users", vote_weight
    )


def _get_popular_hashtags(
    author_tags: DataFrame, authors: DataFrame, k: int
) -> DataFrame:
    """Return enough of the most popular hashtags per author to include ``k`` unused ones, with negative scores."""
    popularity = author_tags.groupBy("hashtag").agg(
        count("*").alias("authors"), lit(1).alias("places")
    )
    ranked = with_running_totals(
        popularity, [], [desc("authors"), "hashtag"], ["places"]
    )
    candidates = lookup_join(
        replicate_rows(authors, col("used") + k, "running_places"),
        ranked,
        ["running_places"],
        "inner",
    )
    return candidates.select(
        "author_id", "hashtag", (-col("running_places")).alias("score")
    )


def _exclude_used_hashtags(candidates: DataFrame, author_tags: DataFrame) -> DataFrame:
    return candidates.join(author_tags, ["author_id", "hashtag"], "left_anti")
