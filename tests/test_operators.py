"""Test that operators match their naive equivalents and distribute hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cachetally.operators.components import connected_components
from cachetally.operators.joins import (
    find_hot_keys,
    null_safe_join,
    look_up,
    with_group_aggregates,
)
from cachetally.operators.running import with_running_aggregates
from cachetally.operators.slices import (
    repartition_into_slices,
    slice_large_groups,
    assign_sequence_numbers,
)
from tests.building import frame
from tests.comparing import assert_same_rows

_ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third share a hot key, a third have a null key, half share a time."""
    return spark.range(0, _ROW_COUNT, 1, 5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('key', id % 500) END AS key",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 11 > 0 THEN hash(id) % 1000 END AS time",
        "xxhash64(id) AS id",
        "IF(id % 7 = 0, NULL, hash(id, 1) % 100) AS value",
    )


@pytest.mark.parametrize(
    "groups", [[], ["key"], ["id"]], ids=["whole", "skewed", "tiny"]
)
@pytest.mark.parametrize("exclusive", [False, True])
def test_running_aggregates_match_window_functions(skewed, groups, exclusive):
    agg_funcs = {"total": F.sum, "least": F.min, "greatest": F.max}
    aggregates = {
        name: (agg_func, F.col("value")) for name, agg_func in agg_funcs.items()
    }
    window = Window.partitionBy(*groups).orderBy("time", "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    assert_same_rows(
        with_running_aggregates(
            skewed, aggregates, groups=groups, order=["time", "id"], exclusive=exclusive
        ),
        skewed.select(
            "*", *[agg_func("value").over(window) for agg_func in agg_funcs.values()]
        ),
    )


def test_only_large_groups_are_sliced_and_slice_size_is_bounded(skewed):
    sliced_df, _ = slice_large_groups(skewed, ["key"], ["time", "id"])
    slice_sizes = sliced_df.groupBy("key", "slice").count().collect()
    assert {key for key, slice_id, _ in slice_sizes if slice_id is not None} == {
        "hot",
        None,
    }
    assert max(size for _, _, size in slice_sizes) < _ROW_COUNT / 10


@pytest.mark.parametrize("kept", ["true", "id > 0 AND value > 0", "false"])
def test_sequence_numbers_are_ordered_and_contiguous(skewed, kept):
    start = 2**40
    sliced_df = repartition_into_slices(skewed, ["id"])
    numbered_df, count = assign_sequence_numbers(
        sliced_df.filter(kept), "number", ["id"], start
    )
    ids = sorted(row.id for row in skewed.filter(kept).collect())
    assert count == len(ids)
    assert_same_rows(numbered_df.select("number", "id"), enumerate(ids, start))


def test_slicing_produces_balanced_partitions(skewed):
    partition_sizes = (
        repartition_into_slices(skewed, ["id"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_sizes) == 8
    assert max(size for _, size in partition_sizes) < _ROW_COUNT / 4


def test_hot_key_salt_count_is_based_on_row_count(skewed):
    assert_same_rows(find_hot_keys(skewed, ["key"]), [("hot", 11), (None, 11)])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_lookup_matches_null_safe_join(skewed, max_broadcast_bytes):
    lookup_df = (
        skewed.groupBy("key")
        .agg(F.min("id").alias("found"))
        .filter("NOT key <=> 'key1'")
    )
    assert_same_rows(
        look_up(
            skewed,
            lookup_df,
            ["key"],
            spread_by="id",
            max_broadcast_bytes=max_broadcast_bytes,
        ),
        null_safe_join(skewed, lookup_df, ["key"]),
    )


def test_group_aggregates_match_window_functions(skewed):
    aggregates = {"total": (F.sum, F.col("value"))}
    assert_same_rows(
        with_group_aggregates(skewed, aggregates, groups=["key"], spread_by=["id"]),
        skewed.select("*", F.sum("value").over(Window.partitionBy("key"))),
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = Random(3).sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    assert_same_rows(
        connected_components(frame(spark, edges + edges, "a int, b int")),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


def test_connected_components_converges_on_long_chain(spark):
    chain_df = spark.range(50_000).selectExpr("id", "id + 1 AS next")
    assert_same_rows(
        connected_components(chain_df).groupBy("component").count(), [(0, 50_000)]
    )


def test_running_sum_with_max_slice_count(spark, monkeypatch):
    monkeypatch.setattr("cachetally.operators.slices._MAX_ROWS_PER_SLICE", 16)
    df = spark.range(2**20).selectExpr("id * 48271 % 1048576 AS id")
    running_count_df = with_running_aggregates(
        df, {"n": (F.sum, F.lit(1))}, order=["id"]
    )
    assert running_count_df.filter("n = id + 1").count() == 2**20
