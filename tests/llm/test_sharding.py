"""Tests that shards are balanced in size and stratified by source."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import struct

from brandtally.llm.frames import uniform
from brandtally.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extras_intact,
    table,
    with_unhashable_columns,
)
from tests.support import get_physical_plan, rows

SOURCES = (
    ["hot"] * 1_700
    + ["b"] * 900
    + [None] * 333
    + ["rare"] * 16
    + list(map(str, range(100)))
)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, enumerate(SOURCES), "doc_id long, source string")


@pytest.fixture(scope="module")
def in_order(docs):
    return sorted(
        assign_shards(docs, 16).collect(), key=lambda row: (row.shard, row.slot)
    )


def test_order_matches_global_sort_by_fractional_rank(docs, in_order):
    draws_df = docs.select(
        uniform("doc_id"), uniform(struct("source")), "source", "doc_id"
    )
    source_counts = Counter(SOURCES)
    ranks = Counter()
    fractional_ranks = {}
    for _, phase, source, doc_id in sorted(draws_df.collect()):
        fractional_ranks[doc_id] = (ranks[source] + phase) / source_counts[source]
        ranks[source] += 1
    assert [row.doc_id for row in in_order] == sorted(
        fractional_ranks, key=fractional_ranks.get
    )


def test_shards_are_balanced_contiguous_and_stratified(in_order):
    for shard in range(16):
        shard_rows = [row for row in in_order if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(len(shard_rows) - len(SOURCES) / 16) < 1
        source_counts = Counter(row.source for row in shard_rows)
        for source, total in Counter(SOURCES).items():
            assert abs(source_counts[source] - total / 16) <= 2 + total / 500


def test_order_depends_on_seed_but_not_partitioning(docs, in_order, no_broadcast):
    sharded_df = assign_shards(docs.repartition(5), 16)
    assert sorted(sharded_df.collect()) == sorted(in_order)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
    assert sorted(assign_shards(docs, 16, seed=1).collect()) != sorted(in_order)


def test_repartitions_before_exploding_source_ranks(docs):
    upstream_plan = get_physical_plan(assign_shards(docs, 16)).partition(
        "Generate explode(sequence"
    )[2]
    exchange = next(line for line in upstream_plan.splitlines() if "Exchange" in line)
    assert "draw_range" in exchange and "REPARTITION_BY_NUM" in exchange


def test_edge_case_rows_get_unique_positions(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 16)
    positions = rows(sharded_df, "shard", "slot")
    assert len(set(positions)) == len(EDGE_CASE_ROWS) and all(
        0 <= s < 16 and n == 0 for s, n in positions
    )
    assert_extras_intact(sharded_df, replaced=["shard", "slot"])
    assert assign_shards(no_docs, 16).collect() == []


def test_null_id_rows_with_unhashable_columns_are_shuffled_by_seed(spark):
    records = [(None, "web", n) for n in range(60)]
    null_id_df = with_unhashable_columns(
        table(spark, records, "doc_id long, source string, n int")
    )
    seed0_rows, seed1_rows = (
        rows(assign_shards(null_id_df, 4, seed), "shard", "slot", "n")
        for seed in (0, 1)
    )
    assert {row[:2] for row in seed0_rows} == {
        (shard, n) for shard in range(4) for n in range(15)
    }
    assert (
        sorted(n for *_, n in seed0_rows) == list(range(60))
        and seed0_rows != seed1_rows
    )


def test_written_shards_preserve_slot_order(docs, in_order, tmp_path, no_broadcast):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        n for path in files for n in pq.ParquetFile(path).read()["doc_id"].to_pylist()
    ]
    assert len(files) > 2 and written_ids == [row.doc_id for row in in_order]
