"""Count item pairs for one cell of the pair matrix in a single task; `cooccurrence` splits the work into cells."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Row items are processed in batches of about this many pairs to bound task memory.
BATCH_PAIRS = 1 << 20


def frequent_pairs_in_cell(tiles: pa.Table, min_baskets: int) -> pa.Table:
    """Return pairs with support of at least `min_baskets`. Each tile adds its `weight` to `rows` x `columns`.

    Uses prefix filtering: for each row item, the widest tiles are deferred while their combined weight stays below
    `min_baskets`. They cannot make a pair frequent on their own, so they are only probed for candidates generated
    by other tiles. This avoids quadratic cost for a few very large baskets.
    """
    weights = tiles["weight"].to_numpy()
    row_items, row, row_tile = _index_list_entries(tiles["rows"])
    column_items, column, column_tile = _index_list_entries(tiles["columns"])
    widths = np.bincount(column_tile)
    offsets = np.cumsum(widths) - widths
    # Already sorted, because the items within each tile are sorted.
    tile_item_keys = column_tile * len(column_items) + column

    order = np.lexsort((-widths[row_tile], row))
    row, row_tile = row[order], row_tile[order]
    is_below_threshold = weights[row_tile] < min_baskets
    cumulative_weight = _cumsum_by_row(row, weights[row_tile] * is_below_threshold)
    is_deferred = is_below_threshold & (cumulative_weight < min_baskets)
    deferred_tiles = np.full(
        (cumulative_weight[is_deferred].max(initial=0), len(row_items)), -1
    )
    deferred_tiles[cumulative_weight[is_deferred] - 1, row[is_deferred]] = row_tile[
        is_deferred
    ]
    row = row[~is_deferred]
    row_tile = row_tile[~is_deferred]

    results = [np.empty((3, 0), np.int64)]
    for batch in _batches(row, widths[row_tile]):
        tile = row_tile[batch]
        width = widths[row_tile[batch]]
        candidate_columns = column[
            np.arange(width.sum())
            + np.repeat(offsets[tile] - np.cumsum(width) + width, width)
        ]
        pairs, pair_index = np.unique(
            np.repeat(row[batch], width) * len(column_items) + candidate_columns,
            return_inverse=True,
        )
        support = np.bincount(pair_index, np.repeat(weights[tile], width)).astype(
            np.int64
        )
        pair_row, pair_column = np.divmod(pairs, len(column_items))
        for deferred_tile in deferred_tiles[:, pair_row]:
            support += weights[deferred_tile] * _isin_sorted(
                tile_item_keys, deferred_tile * len(column_items) + pair_column
            )
        is_frequent = support >= min_baskets
        results.append(
            np.stack(
                [
                    row_items[pair_row[is_frequent]],
                    column_items[pair_column[is_frequent]],
                    support[is_frequent],
                ]
            )
        )

    results = np.hstack(results)
    if tiles["row_group"][0] == tiles["column_group"][0]:
        # Diagonal cells contain self-pairs and both orderings of each pair, so keep only the upper triangle.
        results = results[:, results[0] < results[1]]
    return pa.table(
        {
            "a": results[:2].min(axis=0),
            "b": results[:2].max(axis=0),
            "together": results[2],
        }
    )


def _index_list_entries(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct items, plus the item index and parent list index of each flattened entry."""
    items, index = np.unique(pc.list_flatten(lists).to_numpy(), return_inverse=True)
    return (
        items,
        index,
        np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()),
    )


def _cumsum_by_row(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return cumulative sums of `values` grouped by `row`, which must be sorted."""
    sums = np.cumsum(values)
    return sums - (sums - values)[np.searchsorted(row, row)]


def _batches(row: np.ndarray, pair_counts: np.ndarray) -> list[slice]:
    """Return slices of about `BATCH_PAIRS` pairs without splitting a row's entries. `row` must be sorted."""
    batch_ids = (np.cumsum(pair_counts) - pair_counts)[
        np.searchsorted(row, row)
    ] // BATCH_PAIRS
    starts = np.unique(batch_ids, return_index=True)[1]
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(row)])]


def _isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )
