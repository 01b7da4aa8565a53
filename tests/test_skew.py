import random
import re
import statistics

import pytest
from pyspark.sql.functions import col, count_if, desc, spark_partition_id

from brandtally.operators.skew import (
    HotKeys,
    exact_median,
    join_lookup,
    add_global_row_number,
    transform_by_key,
    task_rows,
    top_n_rows,
)
from brandtally.runtime import local_table
from tests.support import assert_rows_equal, get_physical_plan, rows, session_settings


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "b", "c", "", None]
    return [(rng.choice(keys), rng.choice([None, *range(9)]), n) for n in range(3_001)]


@pytest.fixture
def skewed(spark, records):
    return local_table(spark, records, "key string, value int, id int").repartition(5)


@pytest.fixture
def lookup(spark, busy_keys_are_hot):
    return local_table(
        spark, [("hot", 1), ("", 2), ("unused", 3)], "key string, found int"
    )


def test_small_lookup_is_broadcast(skewed, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(skewed, lookup, ["key"], ["id"])
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, skewed, lookup, how):
    joined = join_lookup(skewed, lookup, ["key"], ["id"], how)
    plan = get_physical_plan(joined)
    assert re.search(r"SortMergeJoin \[key#\d+, _salt#", plan)
    # Only the hot key list is broadcast, and its size is bounded.
    assert plan.count("BroadcastExchange") == plan.count("LocalTableScan [_hash")
    assert rows(joined) == rows(skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    no_broadcast, skewed, lookup
):
    joined = join_lookup(skewed, lookup, ["key"], ["id"])
    per_partition = joined.groupBy(spark_partition_id()).agg(
        count_if(col("key") == "hot")
    )
    counts = [count for _, count in per_partition.collect()]
    assert max(counts) < sum(counts) / 3


@pytest.fixture
def small_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}
    ):
        yield


def test_key_that_fits_in_one_partition_is_not_hot(spark):
    assert task_rows(spark) == 64 * 2**20 // 256
    assert not HotKeys.of(spark.range(90_000).selectExpr("0 AS key"), ["key"]).sizes


@pytest.mark.usefixtures("small_partitions")
def test_sampling_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, NULL, id % 1000) AS key")
    assert list(HotKeys.of(df, ["key"]).sizes.values()) == [
        pytest.approx(30_000, rel=0.2)
    ]


@pytest.mark.usefixtures("small_partitions")
def test_transform_by_key_shuffles_regular_keys_once_and_splits_hot_keys(
    no_broadcast, spark
):
    def count_by_hour(input_df):
        return input_df.distinct().groupBy("key", "hour").count()

    df = spark.range(90_000).selectExpr(
        "id", "id % 3 * id % 1000 AS key", "id DIV 90 AS hour"
    )
    assert (
        get_physical_plan(
            transform_by_key(df.filter("key != 0"), ["key"], count_by_hour)
        ).count("Exchange")
        == 1
    )
    result = transform_by_key(df, ["key"], count_by_hour)
    assert rows(result) == rows(count_by_hour(df))
    hot_key_partitions = (
        result.select("key", spark_partition_id()).filter("key = 0").distinct()
    )
    assert hot_key_partitions.count() == 8


@pytest.mark.parametrize("limit", [1, 4, 1_200])
def test_top_n_rows_per_group(no_broadcast, skewed, records, limit):
    expected = []
    for key in {key for key, *_ in records}:
        ordered = sorted((r for r in records if r[0] == key), key=lambda r: -r[2])
        expected += [
            (*record, rank) for rank, record in enumerate(ordered[:limit], start=1)
        ]
    assert_rows_equal(
        top_n_rows(skewed, [desc("id")], limit, per=["key"]).collect(), expected
    )


def test_small_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_rows(skewed, [desc("id")], 1_000, per=["key"]))
    assert "1000, Partial" in plan.partition("Exchange hashpartitioning(key")[2]


def test_rows_are_numbered_across_partitions(no_broadcast, skewed, records):
    numbered = add_global_row_number(skewed, [desc("id")])
    assert numbered.rdd.getNumPartitions() > 1
    assert_rows_equal(
        numbered.collect(), [(*record, len(records) - record[2]) for record in records]
    )


def test_global_row_number_handles_empty_input(skewed):
    assert add_global_row_number(skewed.filter("id < 0"), ["id"]).count() == 0


def test_exact_median(no_broadcast, spark, records):
    records = [*records, ("pair", 1, 1), ("pair", 2, 2), ("single", 7, 1)]
    expected = []
    for key in {key for key, *_ in records}:
        values = [value for k, value, _ in records if k == key and value is not None]
        expected.append((key, len(values), float(statistics.median(values))))
    df = local_table(spark, records, "key string, value int, id int")
    assert_rows_equal(exact_median(df, ["key"], "value", "id").collect(), expected)
