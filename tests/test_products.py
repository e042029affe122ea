"""Test sparse matrix multiplication against dense NumPy results."""

import numpy as np
import pytest

from postwharf.operators import products
from tests.compare import collect_sorted_rows
from tests.made_up import make_df


def entries(spark, matrix):
    nonzero_entries = [
        (int(row), int(column), float(matrix[row, column]))
        for row, column in np.argwhere(matrix)
    ]
    return make_df(spark, nonzero_entries, "row long, column long, value double")


@pytest.fixture(scope="module")
def matrices():
    """Return two matrices with varying row density and small integers that often tie, plus an exclusion mask."""
    rng = np.random.default_rng(1)
    left = rng.integers(1, 3, (120, 30)) * (
        rng.random((120, 30)) < rng.random((120, 1)) ** 3
    )
    right = (
        60
        // rng.integers(1, 60, (30, 80))
        * (rng.random((30, 80)) < rng.random((30, 1)))
    )
    return left, right, rng.random((120, 80)) < 0.2


def product(spark, matrices, **options):
    left_df, right_df, excluded_df = (entries(spark, matrix) for matrix in matrices)
    return collect_sorted_rows(
        products.sparse_product(left_df, right_df, excluded_df.drop("value"), **options)
    )


def test_sparse_product_matches_dense_product(spark, matrices):
    left, right, exclusion_mask = matrices
    assert product(spark, matrices) == collect_sorted_rows(
        entries(spark, left @ right * ~exclusion_mask)
    )


@pytest.mark.parametrize("head_size", [3, 10, 256])
def test_top_k_pruning_keeps_exact_top_entries_and_ties(
    spark, matrices, monkeypatch, head_size
):
    monkeypatch.setattr(products, "_HEAD_SIZE", head_size)
    left, right, exclusion_mask = matrices
    dense = left @ right * ~exclusion_mask
    dense_top_k = dense * (dense >= np.sort(dense)[:, [-2]])
    actual = product(spark, matrices, top=2)
    assert len(actual) == len(set(actual))
    assert (
        set(collect_sorted_rows(entries(spark, dense_top_k)))
        <= set(actual)
        < set(collect_sorted_rows(entries(spark, dense)))
    )
