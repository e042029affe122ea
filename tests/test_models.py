"""Test the models against held-out data and simple baselines, and on inputs with no usable training data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, islice, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, explode, lit

from postwharf.functions.clock import hour_start
from postwharf.functions.text import hashtags
from postwharf.jobs import discover_jobs
from postwharf.models.authors import author_segments, verified_author_model
from postwharf.models.engagement import engagement_model
from postwharf.models.forecast import country_volume_forecast
from postwharf.models.suggestions import hashtag_suggestions
from postwharf.models.themes import (
    _build_cooccurrence_graph,
    hashtag_communities,
    post_topics,
)
from postwharf.operators.vocabulary import Vocabulary
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.scratch import ScratchSpace
from tests.compare import collect_sorted_rows
from tests.made_up import COUNTRIES, at, make_df, record, write_data_folder

FORECAST_ROWS = 24 * len(set(COUNTRIES))

# Expected row counts per model: (empty input, a single post with only IDs and timestamps).
ROW_COUNTS_WITHOUT_TRAINING_DATA = {
    "author_segments": (0, 1),
    "country_volume_forecast": (FORECAST_ROWS, FORECAST_ROWS),
    "engagement_model": (0, 1),
    "hashtag_communities": (0, 0),
    "hashtag_suggestions": (0, 0),
    "post_topics": (0, 1),
    "verified_author_model": (0, 1),
}


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


def columns(df, *column_names):
    return [column.to_numpy() for column in df.select(*column_names).toArrow().columns]


def test_engagement_model_beats_constant_baseline(spark, sample):
    actual, predicted = columns(engagement_model(spark, sample), "actual", "predicted")
    assert predicted.min() >= 0
    assert np.sqrt(np.mean((predicted - actual) ** 2)) <= 0.8 * actual.std()


def test_held_out_engagement_counts_do_not_leak_into_predictions(spark, tmp_path):
    posts = [
        record(
            str(n // 2),
            at(1 + n // 2 % 5),
            "x" * n,
            like_count=n,
            author_followers_count=n * n if n % 7 else None,
        )
        for n in range(100)
    ]
    perturbed = [
        (
            {**post, "like_count": -post["like_count"]}
            if post["created_at"] >= at(4)
            else post
        )
        for post in posts
    ]
    first, second = (
        dict(
            collect_sorted_rows(
                engagement_model(
                    spark, write_data_folder(tmp_path / name, staged_posts=rows)
                ).drop("actual")
            )
        )
        for name, rows in (("first", posts), ("second", perturbed))
    )
    assert len(first) == 20
    assert first == pytest.approx(second)


def test_verified_authors_score_above_unverified_authors(spark, sample):
    verified, score = columns(
        verified_author_model(spark, sample).dropna(subset="is_verified"),
        "is_verified",
        "score",
    )
    assert 0 <= score.min() and score.max() <= 1
    assert np.mean(np.sign(score[verified][:, None] - score[~verified]) + 1) / 2 >= 0.75


def test_verified_label_does_not_leak_into_own_score(spark, tmp_path):
    other_posts = [
        record(
            str(n), at(1), author_id=str(n), verified=n > 9, author_followers_count=n
        )
        for n in range(20)
    ]
    scores = []
    for label in (True, False):
        folder = write_data_folder(
            tmp_path / str(label),
            staged_posts=[*other_posts, record("x", at(1), verified=label)],
        )
        scores.append(
            verified_author_model(spark, folder).filter("author_id = 'a'").first().score
        )
    assert scores[0] == pytest.approx(scores[1])


def test_author_segments_are_compact_and_non_empty(spark, sample):
    authors_df = author_segments(spark, sample)
    *features, segment = columns(
        authors_df, "num_tweets", "followers", "following", "top_likes", "segment"
    )
    points = np.log1p(np.column_stack(features))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) == set(range(6))
    distances = np.column_stack(
        [
            ((points - points[segment == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(6)
        ]
    )
    assert np.mean(distances.argmin(axis=1) == segment) >= 0.95
    assert distances[np.arange(len(segment)), segment].sum() <= 0.55 * (points**2).sum()


def test_forecast_beats_country_mean_baseline(spark, sample):
    history_df = STAGED_POSTS.read(spark, sample).filter(col("created_at") < lit(at(5)))
    mentions_by_country = (
        Vocabulary.of_countries(spark, sample)
        .phrase_matches(history_df)
        .groupBy("country")
    )
    means_df = mentions_by_country.agg(
        (count_distinct("tweet_id", hour_start("created_at")) / 216).alias("mean")
    )
    comparison_df = country_volume_forecast(spark, sample).join(means_df, "country")
    actual, forecast, mean = columns(comparison_df, "actual", "forecast", "mean")
    assert np.abs(forecast - actual).sum() < 0.9 * np.abs(mean - actual).sum()


def test_forecast_ignores_outliers_and_target_day(spark, tmp_path):
    daily_posts = [
        record(f"{day}-{n}", at(day, 9), "Peru") for day in (2, 3, 4) for n in range(2)
    ]
    spike_posts = [
        record(f"spike{day}-{n}", at(day, 20), "Peru")
        for day in (3, 5)
        for n in range(50)
    ]
    forecast_df = country_volume_forecast(
        spark,
        write_data_folder(tmp_path, staged_posts=daily_posts * 2 + spike_posts),
        history_days=3,
    )
    assert collect_sorted_rows(forecast_df.filter("actual + forecast > 0")) == [
        ("peru", at(5, 9), 0, 2.0),
        ("peru", at(5, 20), 50, 0.0),
    ]


def hashtags_by_author(spark, folder):
    """Return each author's hashtags, split into training (before the cutoff) and test (on or after it) sets."""
    train_tags = defaultdict(set)
    test_tags = defaultdict(set)
    posts_df = STAGED_POSTS.read(spark, folder).dropna(
        subset=["author_id", "created_at"]
    )
    for author, created_at, tag in collect_sorted_rows(
        posts_df.select("author_id", "created_at", explode(hashtags("text")))
    ):
        (train_tags if created_at < at(4) else test_tags)[author].add(tag)
    return train_tags, test_tags


def get_validated_suggestions(spark, folder, train_tags):
    known_tags = set().union(*train_tags.values())
    suggestions = defaultdict(list)
    for author, rank, tag in collect_sorted_rows(hashtag_suggestions(spark, folder)):
        suggestions[author].append(tag)
        assert (
            rank == len(suggestions[author])
            and author in train_tags
            and tag in known_tags
            and tag not in train_tags[author]
        )
    assert all(
        len(set(suggestions[author])) == min(5, len(known_tags) - len(used))
        for author, used in train_tags.items()
    )
    return suggestions


def test_suggestions_beat_popularity_baseline(spark, sample):
    train_tags, test_tags = hashtags_by_author(spark, sample)
    ranked_tags = [
        tag
        for tag, _ in Counter(
            tag for used in train_tags.values() for tag in used
        ).most_common()
    ]
    baseline = {
        author: list(islice((tag for tag in ranked_tags if tag not in used), 5))
        for author, used in train_tags.items()
    }

    def count_hits(suggestions):
        return sum(
            len(test_tags[author] & set(tags)) for author, tags in suggestions.items()
        )

    assert count_hits(
        get_validated_suggestions(spark, sample, train_tags)
    ) > 2 * count_hits(baseline)


def test_returns_fewer_suggestions_only_when_candidates_are_exhausted(spark, tmp_path):
    texts = {
        "all": "#a #b #c #d #e #f #g",
        "most": "#a #b #c #d #e",
        "one": "#a",
        "apart": "#z",
        "none": None,
    }
    posts = [
        record(author, at(1), text, author_id=author) for author, text in texts.items()
    ]
    folder = write_data_folder(
        tmp_path, staged_posts=[*posts, record("later", at(5), "#future")]
    )
    assert get_validated_suggestions(
        spark, folder, hashtags_by_author(spark, folder)[0]
    )["all"] == ["z"]


def test_suggestions_rank_related_niche_hashtags_above_popular_hashtags(
    spark, tmp_path
):
    popular_texts = [
        " ".join(f"#big{(author + offset) % 60}" for offset in range(20))
        for author in range(100)
    ]
    texts = [
        *popular_texts,
        "#moss #fern",
        "#moss #fern",
        "#moss #fern #lichen",
        "#moss",
    ]
    posts = [
        record(str(i), at(1), text, author_id=str(i)) for i, text in enumerate(texts)
    ]
    folder = write_data_folder(tmp_path, staged_posts=posts)
    assert get_validated_suggestions(
        spark, folder, hashtags_by_author(spark, folder)[0]
    )["103"][:2] == ["fern", "lichen"]


def get_suggestions_for_texts(spark, folder, texts):
    """Return suggestions for one synthetic author per text, using the text's index as the author ID."""
    posts = [
        record(str(i), at(1), text, author_id=str(i)) for i, text in enumerate(texts)
    ]
    folder = write_data_folder(folder, staged_posts=posts)
    return get_validated_suggestions(
        spark, folder, hashtags_by_author(spark, folder)[0]
    )


def test_suggests_minor_niche_hashtags_when_author_uses_all_main_hashtags(
    spark, tmp_path
):
    main_tags, minor_tags = [f"#main{n}" for n in range(11)], [
        f"minor{n}" for n in range(5)
    ]
    niche_texts = [" ".join(pair) for pair in combinations(main_tags, 2)] * 2 + [
        f"#main0 #{tag}" for tag in minor_tags
    ]
    popular_texts = ["#big0 #big1 #big2 #big3 #big4"] * 30
    assert (
        get_suggestions_for_texts(
            spark, tmp_path, [" ".join(main_tags), *niche_texts, *popular_texts]
        )["0"]
        == minor_tags
    )


def test_suggestions_match_dense_cooccurrence_reference(spark, tmp_path):
    rng = random.Random(6)
    tags = [f"tag{n:02}" for n in range(60)]
    tags_by_author = [rng.sample(tags, rng.randint(2, 40)) for _ in range(40)]
    interactions = np.array(
        [[tag in used for tag in tags] for used in tags_by_author], dtype=float
    )
    weights = interactions.T @ (
        interactions / np.sqrt(interactions.sum(axis=1, keepdims=True))
    )
    np.fill_diagonal(weights, 0)
    scores = np.where(
        interactions, -1, interactions @ (weights / weights.sum(axis=1, keepdims=True))
    )
    expected = {
        str(author): [tags[i] for i in np.argsort(-row)[:5]]
        for author, row in enumerate(scores)
    }
    assert (
        get_suggestions_for_texts(
            spark,
            tmp_path,
            [" ".join(f"#{tag}" for tag in used) for used in tags_by_author],
        )
        == expected
    )


def test_author_with_many_hashtags_is_fully_counted_without_materializing_pairs(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(7)
    tags = [f"tag{n:04}" for n in range(1400)]
    tags_by_author = [
        tags[:1300],
        tags[:3] + tags[1300:],
        *([tag] for tag in tags[1190:1210]),
    ]
    tags_by_author += [
        tags[start : start + 4] + rng.sample(tags[:40], rng.randint(1, 6))
        for start in range(40, 1200, 4)
    ]
    interactions = np.array(
        [np.isin(tags, used) for used in tags_by_author], dtype=float
    )
    weights = interactions.T @ (
        interactions / np.sqrt(interactions.sum(axis=1, keepdims=True))
    )
    np.fill_diagonal(weights, 0)
    scores = np.where(
        interactions, -1, interactions @ (weights / weights.sum(axis=1, keepdims=True))
    )
    top_indices = np.argsort(-scores.round(9), kind="stable")[:, :5]

    row_counts, original_keep = [], ScratchSpace.keep

    def spy_keep(scratch, df):
        materialized_df = original_keep(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    actual = get_suggestions_for_texts(
        spark,
        tmp_path,
        [" ".join(f"#{tag}" for tag in used) for used in tags_by_author],
    )
    assert actual == {
        str(author): [tags[i] for i in row] for author, row in enumerate(top_indices)
    }
    assert sum(row_counts) < 20 * interactions.sum()


@pytest.fixture(scope="module")
def three_subjects(tmp_path_factory):
    """Write synthetic posts on three subjects, each with its own hour, words and hashtags."""
    rng = random.Random(5)

    def make_text(subject, num_tags):
        return "the egypt " + " ".join(
            f"#{subject}{rng.randrange(10)}" for _ in range(num_tags)
        )

    posts = [
        record(f"{subject}{n}", at(1, hour), make_text(subject, num_tags))
        for hour, subject in enumerate(("ball", "food", "rain"))
        for n, num_tags in enumerate([4] * 150 + [60])
    ]
    edge_cases = [
        record("mixed", at(1), "#ball1 #food1"),
        record("lone", at(1, 3), "#lone"),
        record("blank", at(1, 3), None),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("subjects"), staged_posts=posts + edge_cases
    )


def test_hashtag_communities_recover_synthetic_subjects(spark, three_subjects):
    actual = collect_sorted_rows(hashtag_communities(spark, three_subjects))
    assert all(theme[:4] == tag[:4] for tag, _, theme, _ in actual)
    assert sorted({theme: size for _, _, theme, size in actual}.values()) == [
        1,
        10,
        10,
        10,
    ]


def test_topics_separate_synthetic_subjects(spark, three_subjects):
    actual = collect_sorted_rows(post_topics(spark, three_subjects, topics=6))
    assert sum(row[3] for row in actual) == 456
    assert [row for row in actual if row[1] is None] == [(at(1, 3), None, None, 1, 0.5)]
    for hour, subject in enumerate(("ball", "food", "rain")):
        matching_rows = [
            row
            for row in actual
            if row[0] == at(1, hour) and row[2].startswith(subject)
        ]
        assert sum(row[4] for row in matching_rows) > 0.95


def test_detects_topic_of_words_outside_top_20000(spark, tmp_path):
    common_text = " ".join(f"common{n}" for n in range(21_000))
    rare_text = " ".join(f"rare{n}" for n in range(10))
    texts = [(0, common_text)] * 6 + [(1, rare_text)] * 5
    posts = [record(str(i), at(1, hour), text) for i, (hour, text) in enumerate(texts)]
    *common_rows, rare_row = collect_sorted_rows(
        post_topics(spark, write_data_folder(tmp_path, staged_posts=posts), topics=4)
    )
    assert rare_row[2:] == (rare_text, 5, 1.0) and rare_row[1] not in {
        row[1] for row in common_rows
    }


@pytest.mark.parametrize("size", [8, 9, 500])
def test_cooccurrence_weights_use_same_formula_for_any_hashtag_count(spark, size):
    tags = [f"tag{n}" for n in range(size)]
    edges = collect_sorted_rows(
        _build_cooccurrence_graph(
            make_df(spark, [("1", tags)], "tweet_id string, tags array<string>")
        )
    )
    assert edges == sorted(
        (source, target, 1 / (size - 1)) for source, target in permutations(tags, 2)
    )


def test_cooccurrence_weights_are_summed_across_posts(spark):
    posts = [
        ("1", list("abcde")),
        ("2", list("ab")),
        ("3", ["a"]),
        ("4", []),
        ("5", None),
    ]
    edges = collect_sorted_rows(
        _build_cooccurrence_graph(
            make_df(spark, posts, "tweet_id string, tags array<string>")
        )
    )
    assert edges == [
        (*pair, 1.25 if set(pair) == set("ab") else 0.25)
        for pair in permutations("abcde", 2)
    ]


@pytest.mark.parametrize("name", ROW_COUNTS_WITHOUT_TRAINING_DATA)
def test_row_counts_without_training_data(spark, tmp_path, empty_folder, name):
    minimal_post = {
        "tweet_id": "1",
        "author_id": "a",
        "created_at": at(5),
        "landed_at": at(5),
    }
    folders = (empty_folder, write_data_folder(tmp_path, staged_posts=[minimal_post]))
    assert (
        tuple(
            len(collect_sorted_rows(discover_jobs()[name](spark, folder)))
            for folder in folders
        )
        == ROW_COUNTS_WITHOUT_TRAINING_DATA[name]
    )


@pytest.mark.parametrize("name", ROW_COUNTS_WITHOUT_TRAINING_DATA)
def test_edge_case_rows_produce_finite_estimates(spark, odd_folder, name):
    result_table = discover_jobs()[name](spark, odd_folder).toArrow()
    assert result_table.num_rows > 0
    assert all(
        np.isfinite(column.to_numpy()).all()
        for column in result_table.columns
        if column.type == "double"
    )
