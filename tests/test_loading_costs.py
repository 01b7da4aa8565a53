"""Check that loads use small partitions and codegen, and avoid redundant per-row work."""

from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from brandtally.dates import DateRange
from brandtally.runtime import default_settings
from brandtally.sources.pages import get_load_pages
from brandtally.storage.fact_table import Slice
from brandtally.storage.warehouse import Warehouse
from brandtally.streaming.restatements import RestatementStream
from tests.support import TODAY, TableBuilder, march, get_physical_plan, rows

PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def writes(monkeypatch):
    """Record the path, physical plan and session config of each write, in order."""
    recorded_writes = []

    def spy_on(write):
        def wrapper(writer, path, **options):
            recorded_writes.append(
                (path, get_physical_plan(writer._df), writer._spark.conf.getAll)
            )
            write(writer, path, **options)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return recorded_writes


def test_pages_are_repartitioned_before_deduplication(make):
    deduplicated_df = get_load_pages(
        make.loads({}), make.pages({"payload": "{}"}, {"payload": "{}"})
    )
    assert (
        "Aggregate"
        not in get_physical_plan(deduplicated_df).partition(
            "Exchange hashpartitioning"
        )[2]
    )
    assert rows(deduplicated_df, "payload") == [("{}",)]


def test_streaming_load_applies_partition_size_and_codegen_limits(
    spark, tmp_path, writes
):
    make = TableBuilder(spark.newSession())
    warehouse = Warehouse(make.spark, str(tmp_path))
    pages_df = make.pages(
        {"payload": '{"rows": [{"keys": ["2025-03-01"], "clicks": 3}]}'}
    )
    RestatementStream(warehouse, lambda: pages_df).apply(make.loads({}), 0)

    (parse_conf,) = (conf for path, _, conf in writes if "/load-" in path)
    (write_conf,) = (conf for path, _, conf in writes if "/facts/version=" in path)
    assert parse_conf.get(PARTITION_SIZE) == write_conf.get(PARTITION_SIZE) == "16m"
    assert write_conf.get(METHOD_LIMIT) == "8000"
    assert not {PARTITION_SIZE, METHOD_LIMIT} & make.spark.conf.getAll.keys()
    assert rows(warehouse.facts.read(), "clicks") == [(3,)]


def test_default_settings_persist_until_last_overlapping_job_exits(spark):
    session = spark.newSession()
    defaults = {PARTITION_SIZE: "16m", METHOD_LIMIT: "8000"}
    session.conf.set(METHOD_LIMIT, "9000")
    with ExitStack() as short_job:
        short_job.enter_context(default_settings(session, defaults))
        with default_settings(session, defaults):
            short_job.close()
            assert [session.conf.get(key, None) for key in defaults] == ["16m", "9000"]
    assert [session.conf.get(key, None) for key in defaults] == [None, "9000"]


def test_restatement_avoids_per_row_name_regex_and_preserves_extras(
    warehouse, make, writes
):
    extras = [{"page": "/", "note": "x"}, {"page": None}, {}, None]
    records = [
        {"clicks": i, "extras": row_extras} for i, row_extras in enumerate(2 * extras)
    ]
    warehouse.facts.load(make.facts(*records[:4], date=march(1)))
    today_slice = Slice("ga4", "core", DateRange(TODAY, TODAY))
    warehouse.facts.replace([today_slice], make.facts(*records[4:]))

    _, restatement_plan = (
        plan for path, plan, _ in writes if "/facts/version=" in path
    )
    assert "RLIKE" not in restatement_plan
    assert rows(warehouse.facts.read(), "clicks", "extras") == list(
        enumerate(2 * extras)
    )


def test_coverage_summary_builds_partition_names_after_aggregation(
    warehouse, make, writes
):
    warehouse.facts.load(make.facts({"date": march(1)}, {"date": march(3)}))
    (coverage_plan,) = (plan for path, plan, _ in writes if "/_coverage/" in path)
    pre_aggregation_plan = coverage_plan.partition("Aggregate")[2]
    assert (
        "FileScan" in pre_aggregation_plan and "concat_ws" not in pre_aggregation_plan
    )
    assert rows(warehouse.facts.coverage(), "row_count", "day_bits") == [(2, 0b101)]
