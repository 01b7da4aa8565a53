"""Test how many times a job scans its largest table, across all Spark jobs it triggers."""

import pytest
from pyspark.sql.functions import col

from brandtally.dates import resolve_range
from brandtally.operators import funnels
from brandtally.operators.sessions import USER_KEY, sessions
from brandtally.operators.skew import HotKeys
from brandtally.plans.adhoc import web_report
from brandtally.queries import quality, reports, web
from brandtally.sources.pages import complete_loads, get_load_pages
from brandtally.sources.tables import Tables
from tests.support import TODAY, get_physical_plan


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (quality.account_health, "daily_facts", 1),
        (quality.account_history_gaps, "daily_facts", 1),
        (reports.organic_page_report, "daily_facts", 1),
        (web.funnel, "web_events", 2),
        (web.run_saved_funnels, "web_events", 2),
        (web.adhoc_web_report, "web_events", 2),
    ],
)
def test_table_scan_count(spark, tables, monkeypatch, job, table, scans):
    original_getitem = Tables.__getitem__
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_with_counter(self, name):
        df = original_getitem(self, name)
        return df.mapInArrow(count_rows, df.schema) if name == table else df

    row_count = tables[table].count()
    monkeypatch.setattr(Tables, "__getitem__", read_with_counter)
    job(spark, tables.folder).collect()
    assert rows_read.value == scans * row_count


def test_precomputed_hot_keys_are_reused_across_jobs(tables, monkeypatch):
    events = tables["web_events"]
    options = {"hot_users": HotKeys.of(events, USER_KEY)}
    monkeypatch.delattr(HotKeys, "of")
    sessions(events, **options)
    funnels.run_saved_funnels(tables["saved_funnels"], events, **options)
    web_report(events, ["page"], ["sessions"], resolve_range(TODAY, "ytd"), **options)


def test_pages_are_deduplicated_without_sorting_payloads(tables):
    loads = complete_loads(tables["report_loads"]).filter(col("source") == "ga4")
    assert "Sort" not in get_physical_plan(
        get_load_pages(loads, tables["report_pages"])
    )
