import itertools
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support.compare import assert_new_unique_ids, assert_same_rows, collect_rows
from tests.support.made_up import create_df
from tests.support.session import get_physical_plan
from tillstar.operators import cooccurrence, lookup, pair_cells, spreading
from tillstar.operators.components import group_linked_nodes
from tillstar.operators.cooccurrence import frequent_pairs
from tillstar.operators.dedup import first_per_key, last_per_key
from tillstar.operators.ids import assign_missing_ids, highest, get_max_ids
from tillstar.operators.lookup import Lookup, join_lookups, narrow_to
from tillstar.operators.ordered import (
    with_range_partition_id,
    with_running_totals,
    with_lag,
)
from tillstar.runtime import storage
from tillstar.runtime.concurrency import run_concurrently
from tillstar.runtime.scratch import create_scratch_folder, scratch_scope
from tillstar.runtime.session import settings


def largest_share(df, by=None) -> float:
    counts = [
        row["count"] for row in df.groupBy(by or spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_dedup_does_not_mix_values_from_different_rows(spark):
    rows = [
        {"key": "k", "at": 1, "a": None, "b": "first"},
        {"key": "k", "at": 2, "a": "last", "b": None},
    ]
    df = create_df(
        spark, {"a": "string", "key": "string", "at": "int", "b": "string"}, rows
    )
    assert collect_rows(first_per_key(df, ["key"], "at")) == rows[:1]
    assert collect_rows(last_per_key(df, ["key"], "at")) == rows[1:]


def test_dedup_avoids_sort_for_fixed_width_columns(spark):
    df = spark.range(4).selectExpr(
        "'k' AS key", "id AS at", "nullif(id, 0) AS a", "nullif(id, 3) AS b"
    )
    assert first_per_key(df, ["key"], "at").collect() == [("k", 0, None, 0)]
    assert last_per_key(df, ["key"], "at").collect() == [("k", 3, 3, None)]
    assert "Sort" not in get_physical_plan(last_per_key(df, ["key"], "at"))


@pytest.mark.parametrize(
    ("rows", "files", "coarse"),
    [(10_000, 1, True), (100, 1, False), (10_000, 5, False)],
)
def test_repartitions_only_large_tables_with_few_files(
    spark, tmp_path, monkeypatch, rows, files, coarse
):
    monkeypatch.setattr(spreading, "cores", lambda _: 8)
    path = str(tmp_path / "a table")
    spark.range(0, rows, 1, files).write.parquet(path)
    df = spreading.repartition_if_needed(spark.read.parquet(path), "id")
    assert ("hashpartitioning" in get_physical_plan(df)) == coarse
    assert df.count() == rows


def test_scratch_scope_deletes_only_its_own_folders(spark):
    before = create_scratch_folder(spark, "before")
    with scratch_scope(spark):
        (within,) = run_concurrently(
            spark, {"thread": lambda: create_scratch_folder(spark, "within")}
        ).values()
        assert storage.exists(spark, within)
    after = create_scratch_folder(spark, "after")
    assert [storage.exists(spark, folder) for folder in (before, within, after)] == [
        True,
        False,
        True,
    ]


def test_max_id_is_never_negative(spark):
    tables = {
        "a": spark.range(5).toDF("a"),
        "b": spark.range(-9, -2).toDF("b"),
        "c": spark.range(0).toDF("c"),
    }
    assert get_max_ids(tables) == {"a": 4, "b": 0, "c": 0}


def test_generated_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(20_000).selectExpr(
        "id AS key", "IF(id < 100, id, NULL) AS member_id"
    )
    rows_with_ids = collect_rows(
        assign_missing_ids(
            keys_df, "member_id", ["key"], above=highest(keys_df, "member_id")
        )
    )
    assert_new_unique_ids(rows_with_ids, "member_id")
    assert all(
        row["member_id"] == row["key"] for row in rows_with_ids if row["key"] < 100
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            assign_missing_ids(keys_df.repartition(5), "member_id", ["key"], above=99),
            rows_with_ids,
        )


@pytest.mark.parametrize(
    "hot_key", ["7", "NULL", "-1"], ids=["known", "null", "unknown"]
)
def test_lookup_join_avoids_skew_on_hot_key(spark, as_on_a_cluster, hot_key):
    df = spark.range(30_000).selectExpr(
        "id", f"IF(id < 15000, {hot_key}, id - 15000) AS key"
    )
    lookup_df = spark.range(10_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookups(df, Lookup(lookup_df, ["key"]), spread_by="id")

    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert largest_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_share(joined_df) < 0.25


def test_small_lookup_join_avoids_shuffle(spark):
    lookup_df = spark.range(100).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookups(
        spark.range(10**9).selectExpr("id", "id AS key"),
        Lookup(lookup_df, ["key"]),
        spread_by="id",
    )
    assert "hashpartitioning" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("wanted_rows", [5, lookup.MAX_BROADCAST_KEYS + 1, None])
def test_key_prefilter_handles_any_row_count_hint(spark, wanted_rows):
    filtered_df = narrow_to(spark.range(1000), spark.range(5, 10), ["id"], wanted_rows)
    assert sorted(row.id for row in filtered_df.collect()) == [5, 6, 7, 8, 9]


def test_key_prefilter_above_broadcast_limit_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 1000)
    filtered_df = narrow_to(
        spark.range(100_000), spark.range(5000), ["id"], wanted_rows=5000
    )
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert matches == 5000 and false_positives < 0.02 * 95_000


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_lag_matches_window_function_for_any_partition_count(
    spark, as_on_a_cluster, slices
):
    df = spark.range(900).selectExpr(
        "id", "IF(id < 600, NULL, id % 40) AS team", "nullif(hash(id) % 3, 0) AS points"
    )
    expected_df = df.selectExpr(
        "*", "lag(points) OVER (PARTITION BY team ORDER BY id) AS previous"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": slices}):
        assert_same_rows(with_lag(df, ["team"], ["id"], "points"), expected_df)


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_match_window_function(spark, as_on_a_cluster, within):
    df = spark.range(5000).selectExpr(
        "id", "IF(id < 2500, NULL, id % 40) AS team", "hash(id) % 9 AS points"
    )
    window = f"OVER ({'PARTITION BY team' if within else ''} ORDER BY points DESC, id)"
    expected_df = df.selectExpr(
        "*", f"row_number() {window} AS place", f"sum(points) {window} AS so_far"
    )
    totals_df = with_running_totals(
        df, [desc("points"), "id"], {"place": "1", "so_far": "points"}, within
    )
    assert_same_rows(totals_df, expected_df)


def test_range_partitioning_splits_hot_key(spark, as_on_a_cluster):
    df = spark.range(20_000).selectExpr("id", "IF(id < 10000, 0, id) AS key")
    assert largest_share(with_range_partition_id(df, ["key", "id"]), by="slice") < 0.25


@pytest.mark.parametrize("remainder_edges", [0, 50, 100_000])
def test_connected_components_handle_long_chains_and_hubs(
    spark, as_on_a_cluster, remainder_edges
):
    chain = random.Random(3).sample(range(600), 600)
    edges = [
        (node, f"chain {index + step}")
        for index, node in enumerate(chain)
        for step in (0, 1)
    ]
    edges += [(node, "hub") for node in range(1000, 1500)] * 2
    edges += [
        (2000, "pair"),
        (2001, "pair"),
        (3000, None),
        (3001, None),
        (3002, "alone"),
        (None, "pair"),
    ]
    edges_df = create_df(
        spark,
        {"node": "bigint", "link": "string"},
        [{"node": node, "link": link} for node, link in edges],
    )

    components = defaultdict(list)
    for node, label in (
        group_linked_nodes(edges_df, remainder_edges).select("node", "label").collect()
    ):
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(600)),
        list(range(1000, 1500)),
        [2000, 2001],
    ]
    assert all(label in nodes for label, nodes in components.items())


@pytest.mark.parametrize(
    ("min_baskets", "small_basket"), [(3, 1000), (3, 4), (2, 10), (1, 4), (5, 1)]
)
def test_frequent_pairs_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, min_baskets, small_basket
):
    monkeypatch.setattr(pair_cells, "BATCH_PAIRS", 50)
    rng = random.Random(5)
    baskets = [
        rng.sample(range(60), size)
        for size in [60, 40, 40, 25, 12, 12, 5] + [1, 2, 3, 4] * 40
    ]
    counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    rows = [
        {"basket": basket_id, "item": item}
        for basket_id, items in enumerate(baskets)
        for item in items
    ]

    pairs_df = frequent_pairs(
        create_df(spark, {"basket": "int", "item": "bigint"}, rows),
        min_baskets,
        small_basket,
    )
    assert_same_rows(
        pairs_df,
        [
            {"a": a, "b": b, "together": n}
            for (a, b), n in counts.items()
            if n >= min_baskets
        ],
    )


def test_identical_baskets_below_min_support_are_probed_not_expanded(monkeypatch):
    batches_spy = Mock(wraps=pair_cells._batches)
    monkeypatch.setattr(pair_cells, "_batches", batches_spy)
    items = [list(range(100)), [3, 7]]
    tiles = pa.table(
        {
            "row_group": [0, 0],
            "column_group": [0, 0],
            "rows": items,
            "columns": items,
            "weight": [2, 1],
        }
    )
    assert pair_cells.frequent_pairs_in_cell(tiles, min_baskets=3).to_pylist() == [
        {"a": 3, "b": 7, "together": 3}
    ]
    _, pairs_per_entry = batches_spy.call_args.args
    assert pairs_per_entry.sum() == 4


def test_pairs_absent_from_large_baskets_skip_python_udf(spark, monkeypatch):
    pair_tiles_spy = Mock(wraps=cooccurrence._pair_tiles)
    monkeypatch.setattr(cooccurrence, "_pair_tiles", pair_tiles_spy)
    small_baskets_df = spark.range(2000).selectExpr(
        "id div 2 AS basket", "id % 1000 AS item"
    )
    pairs_df = frequent_pairs(
        small_baskets_df.union(spark.range(17).selectExpr("-1L", "id")), min_baskets=2
    )
    assert_same_rows(
        pairs_df,
        [{"a": a, "b": a + 1, "together": 2 + (a < 16)} for a in range(0, 1000, 2)],
    )
    assert pair_tiles_spy.call_args.args[0].count() == 8


def test_large_baskets_are_not_expanded_into_pairs(spark):
    """Expanding the two large baskets into item pairs would produce 40 billion rows."""
    large_baskets_df = spark.range(200_000).selectExpr(
        "explode(array(-1L, -2L)) AS basket", "id AS item"
    )
    small_baskets_df = spark.range(4).selectExpr("id div 2 AS basket", "id AS item")
    pairs_df = frequent_pairs(large_baskets_df.union(small_baskets_df), min_baskets=3)
    assert_same_rows(
        pairs_df, [{"a": 0, "b": 1, "together": 3}, {"a": 2, "b": 3, "together": 3}]
    )
