"""Tests for the shingle similarity join, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from postwharf.llm import jaccard, shingles
from postwharf.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_pairs
from postwharf.llm.queries import shingle_duplicates
from postwharf.sources.scratch import ScratchSpace
from tests.compare import assert_matches_reference_query, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    tokenize_words,
    write_table,
)
from tests.made_up import make_df


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_groups_match_brute_force_reference(spark, tmp_path):
    rng = random.Random(1)
    shared_passage = generate_text(rng, 70)
    base_text = generate_text(rng, 100)
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(40)),
        *(f"{shared_passage} {generate_text(rng, size)}" for size in range(8, 60, 2)),
        *(numbered_words("chain", start, start + 44) for start in range(0, 100, 5)),
        *(numbered_words("just", 0, stop) for stop in (79, 104)),
        *(numbered_words("nearly", 0, stop) for stop in (78, 104)),
        *("a b c", "A  b\nC", "a b", "a b c d", "x " * 5, "x " * 50, "x " * 4),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    data_dir = write_table(
        tmp_path, "documents", list(enumerate(texts, start=-9)), DOCUMENT_SCHEMA
    )
    assert_matches_reference_query(
        shingle_duplicates(spark, data_dir), "shingle_duplicates", data_dir
    )


def test_finds_links_between_non_centre_nodes_across_chunks_and_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "_SHARD_SIZE", 400)
    monkeypatch.setattr(jaccard, "_TILE_SIZE", 16)
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(4, 9)))
        for _ in range(300)
    ]
    word_sets = [set(tokenize_words(text)) for text in texts]
    component_ids = list(range(len(texts)))
    links = [
        (i, j)
        for i, a in enumerate(word_sets)
        for j, b in enumerate(word_sets)
        if 100 * len(a & b) >= 55 * len(a | b)
    ]
    while updates := [(i, j) for i, j in links if component_ids[j] < component_ids[i]]:
        for i, j in updates:
            component_ids[i] = min(component_ids[i], component_ids[j])
    groups_df = jaccard_groups(
        make_documents_df(spark, texts).repartition(4), width=1, percent=55, fragments=3
    )
    assert 20 < len(set(component_ids)) < 280
    assert collect_sorted_rows(groups_df.select("doc_id", "component_id")) == list(
        enumerate(component_ids)
    )


def test_returns_all_links_between_distinct_sets_with_overlap(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.sample("abcdefghijkl", rng.randint(3, 9))) for _ in range(100)
    ] * 2
    word_sets = [set(tokenize_words(text)) for text in texts]
    distinct_sets = [
        (doc_id, words)
        for doc_id, words in enumerate(word_sets)
        if word_sets.index(words) == doc_id
    ]
    all_pairs = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(distinct_sets, 2)
    ]
    links_df, members_df = jaccard_pairs(
        with_conflicting_columns(make_documents_df(spark, [*texts, None])), width=1
    )
    assert (
        collect_sorted_rows(links_df)
        == [pair for pair in all_pairs if pair[3] >= 0.75]
        != []
    )
    link_counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) for b in word_sets) - 1 for a in word_sets
    ]
    expected = [
        (doc_id, len(words), word_sets.index(words), link_counts[doc_id])
        for doc_id, words in enumerate(word_sets)
    ]
    assert collect_sorted_rows(members_df) == [*expected, (200, 0, 200, 0)]


def test_link_count_is_per_document_not_per_group(spark, tmp_path):
    texts = [
        *(numbered_words("chain", start, start + 44) for start in (0, 0, 5, 10)),
        "apart",
        None,
        None,
    ]
    result_df = shingle_duplicates(
        spark,
        write_table(tmp_path, "documents", list(enumerate(texts)), DOCUMENT_SCHEMA),
    )
    assert collect_sorted_rows(result_df.select("doc_id", "n_links")) == list(
        enumerate([2, 2, 3, 1, 0, 0, 0])
    )


def test_links_are_counted_once_across_tiles_and_steps(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_SIZE", 8)
    starts = random.Random(5).choices(range(0, 4000, 50), k=90)
    texts = [numbered_words("w", start, start + 1400) for start in starts]
    groups_df = jaccard_groups(
        make_documents_df(spark, texts), width=1, count_links=True
    )
    link_counts = [
        sum(abs(start - other) <= 200 for other in starts) - 1 for start in starts
    ]
    assert collect_sorted_rows(groups_df.select("doc_id", "n_links")) == list(
        enumerate(link_counts)
    )


def test_hot_key_pairs_are_complete_and_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_SIZE", 20)
    columns = (
        "id AS node",
        "greatest(id, 99) AS group",
        "10 AS size",
        "10 AS rest",
        "array(7) AS keys",
    )
    with ScratchSpace(spark) as scratch:
        pairs_df = jaccard._generate_cross_group_pairs(
            spark.range(300).selectExpr(*columns), 75, scratch
        )
        pair_rows = collect_sorted_rows(
            pairs_df.withColumn("task", spark_partition_id())
        )
    expected_pairs = {
        (first, second) for first, second in combinations(range(300), 2) if second > 99
    }
    assert {
        (min(node, other), max(node, other)) for node, other, _ in pair_rows
    } == expected_pairs
    assert max(Counter(task for *_, task in pair_rows).values()) < len(pair_rows) / 3


def test_near_duplicates_and_shared_passage_generate_few_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_links = jaccard._links

    def links_spy(candidates_df, *args):
        candidate_counts.append(
            candidates_df.filter("node != other").distinct().count()
        )
        return original_links(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    shared_passage = generate_text(rng, 60)
    near_duplicates = [
        base_text,
        *(replace_random_words(rng, base_text, 2) for _ in range(999)),
    ]
    overlapping_texts = [
        f"{shared_passage} {generate_text(rng, 15)}" for _ in range(1000)
    ]
    groups_df = jaccard_groups(
        make_documents_df(spark, near_duplicates + overlapping_texts)
    )
    assert collect_sorted_rows(groups_df.groupBy("n_members").count()) == [
        (1, 1000),
        (1000, 1000),
    ]
    assert sum(candidate_counts) < 10 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = numbered_words("w", 0, 60_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, [*rows, (8, None), (9, None)], "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [
        (None, "no id"),
        (3, f"{long_text} more"),
        (7, "same id"),
        (7, "twice"),
        (8, None),
        (9, None),
    ]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    versions = [(None, None), ("north", "web"), ("north", None), ("south", "books")]
    rows = [
        (doc_id, f"text {doc_id}", *version)
        for doc_id in range(4)
        for version in (versions * 2)[doc_id:][:4]
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, rows, DOCUMENT_SCHEMA))
    assert collect_sorted_rows(deduplicated_df.groupBy("lang", "source").count()) == [
        ("south", "books", 4)
    ]


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.sample_data
def test_matches_reference_query_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_reference_query(
        shingle_duplicates(spark, data_dir), "shingle_duplicates", data_dir
    )
