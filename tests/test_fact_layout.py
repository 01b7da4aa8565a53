"""Test that the fact table's coverage summary and extras columns affect scans but not results."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from brandtally.catalog import BUILT_IN, Catalog
from brandtally.dates import DateRange, resolve_range
from brandtally.operators import coverage, health
from brandtally.plans.metric_query import query_metrics
from brandtally.queries.agency import CATALOG
from brandtally.storage.fact_table import FactTable, Slice
from brandtally.storage.published import publish
from brandtally.storage.summaries import Summaries
from tests.support import (
    TODAY,
    assert_rows_equal,
    march,
    get_physical_plan,
    rows,
    session_settings,
)

THIS_YEAR = resolve_range(TODAY, "ytd")


@pytest.fixture(scope="module")
def restated(spark, tables, make, tmp_path_factory):
    """Return a fact table after load, clear, replace and add operations."""
    facts = FactTable(spark, str(tmp_path_factory.mktemp("facts")), CATALOG)
    facts.load(tables["daily_facts"])
    facts.clear(Slice("gsc", "core", DateRange(date(2024, 12, 20), date(2025, 2, 3))))
    facts.clear(Slice("ga4", "pages", THIS_YEAR))
    facts.replace(
        [Slice("ga4", "core", DateRange(march(20), TODAY))], make.facts({}, {})
    )
    facts.add(
        make.facts({"date": date(2024, 1, 31)}, {"source": "Odd name", "report": "?"})
    )
    return facts


def test_summary_tracks_days_and_row_counts_per_account(restated):
    expected = {}
    for row in restated.read().collect():
        key = (
            row.source,
            row.report,
            row.account_id,
            row.account_name,
            row.date.replace(day=1),
        )
        expected.setdefault(key, []).append(row.date)
    assert_rows_equal(
        restated.coverage().collect(),
        [
            (
                *key,
                len(days),
                min(days),
                max(days),
                sum(1 << day.day - 1 for day in set(days)),
            )
            for key, days in expected.items()
        ],
    )
    assert rows(restated.coverage(["Odd name"]), "report", "row_count") == [("?", 1)]
    assert restated.coverage(["ga4"], ["pages"]).count() == 0
    assert restated.coverage(["ga4"], ["pages"], release=2).count() > 0


def test_status_views_read_only_summary_and_match_full_scan(restated, tables):
    health_args = tables["sync_runs"], tables["account_settings"], TODAY, CATALOG
    accounts = tables["account_settings"].select("source", "account_id")
    summary = restated.coverage()
    assert all("/_coverage/" in file for file in summary.inputFiles())
    for view in (
        coverage.account_spans,
        coverage.history_gaps,
        coverage.missing_history,
        health.report_catalog,
        lambda facts: coverage.date_gaps(
            facts, DateRange(date(2025, 1, 15), march(25))
        ),
        lambda facts: coverage.add_completeness(
            accounts, facts, "core", DateRange(march(2), TODAY)
        ),
        lambda facts: coverage.backfill_ranges(facts, 30, march(1)),
        lambda facts: health.source_status(facts, *health_args),
        lambda facts: health.account_health(facts, *health_args),
    ):
        expected = view(restated.read()).collect()
        assert expected
        assert_rows_equal(view(summary).collect(), expected)


def test_summary_is_rebuilt_on_demand_after_failed_write(warehouse, make, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch:
        patch.setattr(Summaries, "_write", raise_disk_full)
        assert warehouse.facts.load(make.facts({"date": march(3)})) == 1
    assert rows(warehouse.facts.coverage(), "day_bits") == [(0b100,)]


def test_extras_filter_is_pushed_down_and_map_column_is_pruned(spark, restated, tables):
    def run_query(facts):
        options = {
            "report": "events",
            "filters": {"event": "form_submit"},
            "compare": "prev_month",
        }
        return query_metrics(
            facts, ["events", "users"], today=TODAY, brand="e", **options
        )

    optimized = run_query(restated)
    baseline = run_query(restated.read())
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        scan = re.search(
            "FileScan .*extra_events.*", get_physical_plan(optimized.rows)
        )[0]
    assert re.search(r"PushedFilters: .*EqualTo\(extra_event,form_submit\)", scan)
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == [
        "date",
        "account_name",
        "users",
        "extra_events",
        "extra_event",
    ]
    assert (
        []
        != rows(optimized.rows)
        == rows(baseline.rows)
        == rows(run_query(tables.facts).rows)
    )
    assert rows(optimized.accounts) == rows(baseline.accounts)
    assert all("/_coverage/" in file for file in optimized.accounts.inputFiles())


@pytest.mark.parametrize("first_catalog", [Catalog(), BUILT_IN, CATALOG])
def test_extras_are_preserved_across_catalog_changes(
    spark, make, tmp_path, first_catalog
):
    extras = [
        {"page": "/", "sends": "3", "note": "x"},
        {"page": None, "PAGE": ""},
        {},
        None,
    ]
    facts = make.facts(
        *({"extras": value, "clicks": n} for n, value in enumerate(extras))
    )
    FactTable(spark, str(tmp_path), first_catalog).load(facts)
    same_month = Slice("ga4", "core", DateRange(march(1), march(2)))
    FactTable(spark, str(tmp_path), Catalog()).clear(same_month)

    table = FactTable(spark, str(tmp_path), CATALOG)
    assert rows(table.read(), "clicks", "extras") == list(enumerate(extras))
    assert rows(table.scan().filter("extras.sends = '3'"), "clicks", "extras.page") == [
        (0, "/")
    ]


def test_reads_legacy_table_without_extras_columns_or_summaries(spark, make, tmp_path):
    legacy_facts = make.facts({"extras": {"page": "/"}}).withColumn(
        "month", lit(march(1))
    )
    publish(legacy_facts, str(tmp_path), ["source", "report", "month"])
    table = FactTable(spark, str(tmp_path))
    assert rows(table.scan(), "extras.page") == [("/",)]
    assert rows(table.coverage(), "latest_date") == [(TODAY,)]


def test_numeric_extras_are_grouped_as_strings_and_summed_as_numbers(make):
    literals = ["1.25e1", "12.5", "12.50", "1e-05"]
    records = [
        {"extras": f'{{"position":{number},"pageviews":{number}}}'}
        for number in literals
    ]
    facts = make.table("daily_facts", records, date=TODAY, source="gsc", report="pages")
    result = query_metrics(
        facts, ["position", "pageviews"], today=TODAY, report="pages"
    )
    assert rows(result.rows) == [(number, float(number)) for number in literals]


@pytest.mark.parametrize(
    ("first", "last"), [(0, 89), (30, 31), (31, 58), (40, 40), (-9, 200)]
)
def test_completeness_uses_bitmaps_and_lists_missing_dates_only_if_selected(
    make, first, last
):
    def date_at(offset):
        return THIS_YEAR.start + timedelta(offset)

    stored = {offset for offset in range(90) if offset % 7}
    facts = make.facts(*({"date": date_at(offset)} for offset in stored))
    dates = DateRange(date_at(first), date_at(last))
    result = coverage.add_completeness(make.settings({}), facts, "core", dates)
    missing = [
        date_at(offset) for offset in range(first, last + 1) if offset not in stored
    ]
    assert rows(result, "days_with_data", "missing_dates") == [
        (dates.days - len(missing), missing)
    ]
    assert "collect_list" not in get_physical_plan(result.select("account_complete"))
