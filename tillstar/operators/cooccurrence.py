"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Large baskets are never exploded into one row per pair. Items are hashed into groups, and the co-occurrence
matrix is partitioned into one cell per pair of groups. A cell receives only each basket's items from those
two groups, which is enough to count its pairs locally in arrays and return only the frequent ones.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.operators import pair_cells
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.runtime.scratch import materialize
from tillstar.runtime.session import cores

# Baskets up to this size have fewer than eight pairs per item, few enough to count with a self-join.
SMALL_BASKET_THRESHOLD = 16
# The number of groups is chosen so that each cell receives at most roughly this many items.
MAX_ITEMS_PER_CELL = 2_000_000

# Serialize the counting code with the task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pair_cells)


def frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    size_threshold: int = SMALL_BASKET_THRESHOLD,
) -> DataFrame:
    """Return item pairs `a` < `b` that co-occur in at least `min_baskets` baskets, with the count in `together`.

    `basket_items` must have distinct rows and no nulls. `item` is a `bigint`; the other columns form the basket key.
    """
    basket = [name for name in basket_items.columns if name != "item"]
    sizes = basket_items.groupBy(*basket).agg(*named_columns(size="count(*)"))
    large_baskets = materialize(
        sizes.where(f"size > {size_threshold}"), "large-baskets"
    )
    large_item_count, large_pair_count = large_baskets.selectExpr(
        "sum(size)", "sum(double(size) * size / 2)"
    ).first()
    if large_item_count is None:
        return _count_small_basket_pairs(basket_items, basket).where(
            f"together >= {min_baskets}"
        )

    with_size = join_lookups(
        basket_items, Lookup(large_baskets, basket), spread_by="item"
    )
    large_basket_items = with_size.where("size IS NOT NULL")
    counted = _flag_incomplete_pairs(
        _count_small_basket_pairs(with_size.where("size IS NULL"), basket),
        large_basket_items,
        basket,
    )
    counted = materialize(
        counted.where(f"is_open OR together >= {min_baskets}"), "pair-counts"
    )
    incomplete_pairs = counted.where("is_open")
    groups = _choose_group_count(
        cores(basket_items.sparkSession),
        incomplete_pairs.count(),
        large_item_count,
        large_pair_count,
    )
    tiles = _build_basket_tiles(large_basket_items, basket, groups).unionByName(
        _pair_tiles(incomplete_pairs, groups)
    )
    # Set the partition count explicitly, because AQE would coalesce partitions by size rather than by compute cost.
    cells = tiles.repartition(groups * (groups + 1) // 2, "row_group", "column_group")
    cell_pairs = cells.groupBy("row_group", "column_group").applyInArrow(
        lambda cell: pair_cells.frequent_pairs_in_cell(cell, min_baskets),
        "a bigint, b bigint, together bigint",
    )
    return cell_pairs.union(counted.where("NOT is_open").drop("is_open"))


def _flag_incomplete_pairs(
    counted: DataFrame, large_basket_items: DataFrame, basket: list[str]
) -> DataFrame:
    """Add an `is_open` flag. When false, no large basket can contain both items, so the pair's count is final."""
    basket_bit = f"shiftleft(1L, hash({', '.join(basket)}) & 63)"
    bitmasks = materialize(
        large_basket_items.groupBy("item").agg(
            *named_columns(baskets=f"bit_or({basket_bit})")
        ),
        "large-items",
    )
    lookups = [
        Lookup(bitmasks.toDF(side, f"baskets_of_{side}"), [side]) for side in ("a", "b")
    ]
    incomplete_expr = "coalesce(baskets_of_a & baskets_of_b, 0) <> 0 AS is_open"
    return join_lookups(counted, *lookups, spread_by="a, b").selectExpr(
        "a", "b", "together", incomplete_expr
    )


def _count_small_basket_pairs(basket_items: DataFrame, basket: list[str]) -> DataFrame:
    """Count pairs with a self-join, assuming all baskets are small. Both sides of the join reuse one shuffle."""
    a, b = (basket_items.selectExpr(*basket, f"item AS {side}") for side in "ab")
    return (
        a.hint("merge")
        .join(b, basket)
        .where("a < b")
        .groupBy("a", "b")
        .agg(*named_columns(together="count(*)"))
    )


def _choose_group_count(
    core_count: int,
    incomplete_pair_count: int,
    large_item_count: int,
    large_pair_count: float,
) -> int:
    """Choose enough groups to give every core a few cells and keep each cell within `MAX_ITEMS_PER_CELL`.

    With g groups, a cell receives 2 / g of the items in large baskets. It also covers 2 / g^2 of the pairs
    and receives at most two items per pair.
    """
    large_basket_groups = min(
        2 * large_item_count / MAX_ITEMS_PER_CELL,
        math.sqrt(4 * large_pair_count / MAX_ITEMS_PER_CELL),
    )
    return math.ceil(
        max(
            math.sqrt(4 * core_count),
            math.sqrt(4 * incomplete_pair_count / MAX_ITEMS_PER_CELL),
            large_basket_groups,
        )
    )


def _item_group_expr(item: str, groups: int) -> str:
    return f"int(pmod(xxhash64({item}), {groups}))"


def _build_basket_tiles(
    basket_items: DataFrame, basket: list[str], groups: int
) -> DataFrame:
    """Build a tile of `rows` and `columns` for each cell where a basket has pairs. `weight` counts identical tiles."""
    item_groups = basket_items.groupBy(
        *basket, *named_columns(item_group=_item_group_expr("item", groups))
    )
    item_groups = materialize(
        item_groups.agg(*named_columns(items="sort_array(collect_list(item))")),
        "basket-parts",
    )
    return (
        item_groups.groupBy(*basket)
        .agg(*named_columns(used="sort_array(collect_list(item_group))"))
        .selectExpr("*", "posexplode(used) AS (position, row_group)")
        .selectExpr(
            *basket,
            "row_group",
            "explode(slice(used, position + 1, size(used))) AS column_group",
        )
        .join(item_groups.toDF(*basket, "row_group", "rows"), [*basket, "row_group"])
        .join(
            item_groups.toDF(*basket, "column_group", "columns"),
            [*basket, "column_group"],
        )
        .groupBy("row_group", "column_group", "rows", "columns")
        .agg(*named_columns(weight="count(*)"))
    )


def _pair_tiles(counted: DataFrame, groups: int) -> DataFrame:
    """Convert precomputed pair counts to weighted 1x1 tiles."""
    return counted.select(
        "*",
        *named_columns(
            of_a=_item_group_expr("a", groups), of_b=_item_group_expr("b", groups)
        ),
    ).selectExpr(
        "least(of_a, of_b) AS row_group",
        "greatest(of_a, of_b) AS column_group",
        "array(IF(of_a <= of_b, a, b)) AS rows",
        "array(IF(of_a <= of_b, b, a)) AS columns",
        "together AS weight",
    )
