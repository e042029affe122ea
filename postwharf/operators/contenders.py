"""Per-row top-k pruning of a sparse matrix product within a single task, using lower and upper bounds on cells."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRODUCTS_PER_BATCH = 100_000

# Values within this tolerance may be ties that differ only by floating-point summation order.
_TOLERANCE = 1e-9


def select_top_k_candidate_terms(
    lists: pa.Table, excluded: pa.Table, k: int, schema: pa.Schema
) -> pa.Table:
    """Return the terms (row, column, via, first) of the cells that could be in their row's top ``k``.

    For each join key ``via``, ``lists`` holds the ``rows`` of the left matrix, the largest ``columns`` of the right
    matrix (the head), and ``tail_bound``, an upper bound on the remaining columns (the tail). A cell's lower bound
    comes from the heads; its upper bound adds the tail bounds of the heads that do not contain it.

    Each candidate yields one term with a null via for its lower bound, plus one term per tail that still needs a
    lookup. A row whose top ``k`` could include a column outside all heads yields a single term with a null column.
    """
    if not lists.num_rows:
        return schema.empty_table()
    via, row, left, row_keys = _flatten_entries(lists["rows"])
    head, column, right, column_keys = _flatten_entries(lists["columns"])
    num_cols = len(column_keys)
    head_cells = np.sort(head * num_cols + column)
    head_offsets = np.searchsorted(head, np.arange(lists.num_rows + 1))
    excluded_offsets = pc.multiply(
        pc.index_in(excluded["row"], row_keys).cast("int64"), num_cols
    )
    excluded_cells = np.sort(
        pc.add(excluded_offsets, pc.index_in(excluded["column"], column_keys))
        .drop_null()
        .to_numpy()
    )

    row_order = np.argsort(row, kind="stable")
    via = via[row_order]
    row = row[row_order]
    left = left[row_order]
    row_offsets = np.searchsorted(row, np.arange(len(row_keys) + 1))
    max_gain = left * lists["tail_bound"].to_numpy()[via]
    max_row_gain = np.bincount(row, max_gain)

    def build_terms(
        rows: np.ndarray,
        columns: np.ndarray | None,
        vias: np.ndarray | None,
        values: np.ndarray,
    ) -> pa.Table:
        encoded = (row_keys, rows), (column_keys, columns), (lists["via"], vias)
        keys = [
            pa.nulls(len(rows), names.type) if indices is None else names.take(indices)
            for names, indices in encoded
        ]
        return pa.table([*keys, values], schema=schema)

    results = []
    batch_ids = (
        np.cumsum(np.bincount(row, np.diff(head_offsets)[via])) // _PRODUCTS_PER_BATCH
    )
    for entries in np.split(
        np.arange(len(row)), np.flatnonzero(np.diff(batch_ids[row])) + 1
    ):
        entry, head_entry = _expand_groups(head_offsets, via[entries])
        entry = entries[entry]
        cells, cell = np.unique(
            row[entry] * num_cols + column[head_entry], return_inverse=True
        )
        lower_bound = np.where(
            _isin_sorted(cells, excluded_cells),
            -np.inf,
            np.bincount(cell, left[entry] * right[head_entry]),
        )
        rows, columns = np.divmod(cells, num_cols)
        threshold = (
            _kth_largest_per_group(lower_bound, rows - rows[0], k) * (1 - _TOLERANCE)
            - _TOLERANCE
        )
        can_prune = (max_row_gain[rows] < threshold) | (max_row_gain[rows] == 0)
        unpruned_rows = np.unique(rows[~can_prune])
        is_candidate = can_prune & (
            lower_bound + max_row_gain[rows] - np.bincount(cell, max_gain[entry])
            >= threshold
        )
        rows, columns, lower_bound = (
            rows[is_candidate],
            columns[is_candidate],
            lower_bound[is_candidate],
        )

        cell, entry = _expand_groups(row_offsets, rows)
        needs_lookup = (max_gain[entry] > 0) & ~_isin_sorted(
            via[entry] * num_cols + columns[cell], head_cells
        )
        cell = cell[needs_lookup]
        entry = entry[needs_lookup]
        results += [
            build_terms(rows, columns, None, lower_bound),
            build_terms(rows[cell], columns[cell], via[entry], left[entry]),
        ]
        results.append(
            build_terms(unpruned_rows, None, None, max_row_gain[unpruned_rows])
        )
    return pa.concat_tables(results).combine_chunks()


def _flatten_entries(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Flatten lists of (key, value) into parent list indices, dictionary-encoded keys, values and the dictionary."""
    combined = lists.combine_chunks()
    keys, values = combined.flatten().flatten()
    keys = keys.dictionary_encode()
    parent_ids, key_ids = (
        arr.to_numpy().astype(np.int64)
        for arr in (combined.value_parent_indices(), keys.indices)
    )
    return parent_ids, key_ids, values.to_numpy(), keys.dictionary


def _expand_groups(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``groups`` into members, returning each member's index into ``groups`` and into the flat array."""
    sizes = offsets[groups + 1] - offsets[groups]
    parent_ids = np.repeat(np.arange(len(groups)), sizes)
    return (
        parent_ids,
        np.arange(len(parent_ids))
        + (offsets[groups + 1] - np.cumsum(sizes))[parent_ids],
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )


def _kth_largest_per_group(
    values: np.ndarray, group_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return, for each value, the ``k``-th largest value in its group, clipped to a minimum of 0.

    ``group_ids`` must be sorted and consecutive, starting at 0.
    """
    offsets = np.searchsorted(group_ids, np.arange(group_ids[-1] + 1))
    kth_largest = np.zeros(len(offsets))
    num_seen = np.zeros(len(offsets), np.int64)
    for _ in range(k):
        group_max = np.maximum.reduceat(values, offsets)
        kth_largest = np.where(num_seen < k, group_max, kth_largest)
        is_max = values == group_max[group_ids]
        num_seen += np.add.reduceat(is_max, offsets)
        values = np.where(is_max, -np.inf, values)
    return np.maximum(kth_largest, 0)[group_ids]
