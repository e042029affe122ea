"""Tests for the helpers shared by the corpus operators."""

from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest

from postwharf.llm.arrays import factorize, stable_argsort
from postwharf.llm.components import (
    local_connected_components,
    blockwise_connected_components,
)
from postwharf.llm.expressions import prefix_scan
from postwharf.llm.frames import MAX_SAMPLE_GROUPS, sample_per_group
from postwharf.llm.parcels import PartitionMessages, scatter
from postwharf.llm.words import hash_words
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenize_words
from tests.made_up import make_df

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_stable_argsort_and_factorize_are_exact_for_uint64(numbers):
    values = np.array(numbers, np.uint64)
    uniques, codes = factorize(values)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()
    assert (uniques.tolist(), uniques[codes].tolist()) == (
        sorted(set(numbers)),
        numbers,
    )


@no_deadline
@given(st.lists(st.text("aAbé \n\x00", max_size=40)))
def test_word_hashes_are_consistent_and_collision_free(texts):
    texts = texts + EDGE_CASE_TEXTS[1:]
    hashes, word_counts = hash_words(pa.array(texts))
    words = [word for text in texts for word in tokenize_words(text)]
    assert word_counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_partition_messages_are_ordered_by_sender():
    hashes = np.array([2**64 - 1, 0, 7], np.uint64)
    from_sender_9 = scatter(
        9, np.array([3, 3, 4]), counts=np.array([2**40, 0, 5]), hashes=hashes
    )
    from_sender_2 = scatter(2, np.array([3]), counts=np.array([300]), hashes=hashes[2:])
    messages = PartitionMessages(
        pa.concat_tables([pa.table(from_sender_9).slice(0, 1), pa.table(from_sender_2)])
    )
    assert (messages.place, messages.senders.tolist()) == (3, [2, 9, 9])
    assert (messages["counts"].tolist(), messages["hashes"].tolist()) == (
        [300, 2**40, 0],
        [7, 2**64 - 1, 0],
    )


def test_connected_components_merge_across_edge_blocks(spark):
    chain = np.random.default_rng(1).permutation(40)
    assert local_connected_components(42, chain[:-1], chain[1:]).tolist() == [
        0
    ] * 40 + [40, 41]
    edges_df = make_df(
        spark,
        [*zip(chain.tolist(), chain[1:].tolist()), (51, 50)],
        "source long, target long",
    )
    assert collect_sorted_rows(
        blockwise_connected_components(edges_df, block_size=15)
    ) == [(node, 0) for node in range(1, 40)] + [(51, 50)]


def test_prefix_scan_computes_cumulative_sum_and_max(spark):
    arrays = [
        [i * 7 % 11 for i in range(size)] for size in (0, 1, 2, 3, 4, 9, 10, 1000)
    ]
    df = make_df(spark, [(values,) for values in arrays], "numbers array<int>")
    result_df = df.select(
        prefix_scan(col("numbers"), add), prefix_scan(col("numbers"), greatest)
    )
    assert collect_sorted_rows(result_df) == [
        (list(accumulate(values)), list(accumulate(values, max))) for values in arrays
    ]


def test_samples_are_bounded_and_independent_of_partitioning_and_duplicates(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 3, 'rare', 'common') AS kind", "least(id, 1000) AS value"
    )
    sample = collect_sorted_rows(sample_per_group(df, col("kind"), 50))
    assert [kind for kind, _ in sample] == ["common"] * 50 + ["rare"] * 3
    assert (
        collect_sorted_rows(
            sample_per_group(df.distinct().repartition(3), col("kind"), 50)
        )
        == sample
    )
    with pytest.raises(ValueError, match=str(MAX_SAMPLE_GROUPS)):
        sample_per_group(df, col("value"), 1)
