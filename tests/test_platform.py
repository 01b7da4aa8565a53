"""Test that live reports fetch only the data a query needs and match records from landed pages."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id, to_date

from brandtally.dates import DateRange
from brandtally.facts import FACT_COLUMNS
from brandtally.operators.validation import accepted
from brandtally.plans.metric_query import query_metrics
from brandtally.sources.feeds import get_latest_load_ids
from brandtally.sources.layouts import LAYOUTS
from brandtally.sources.pages import validate_pages
from brandtally.sources.paging import fetched_pages, landed_pages, read_extracts
from brandtally.sources.platform import Platform
from tests.platforms import FakeSearchPlatform
from tests.support import TODAY, assert_rows_equal, march, rows

MARCH = DateRange(march(1), TODAY)
REQUEST_COLUMNS = ("account_id", "date_from", "date_to", "page_no")


@pytest.fixture
def search(make, tmp_path):
    sites = ({"account_id": name, "brand_terms": ["ACME"]} for name in "abc")
    settings = make.settings(
        *sites, {"source": "ga4", "account_id": "web"}, source="gsc"
    )
    fetch = FakeSearchPlatform(tmp_path, down=(("pages", "b", march(15)),))
    return Platform(
        LAYOUTS["gsc"], fetch, settings, chunk_days=10, page_size=15, pause=0
    )


def test_read_is_partitioned_by_account_and_chunk_and_matches_unchunked_extract(
    search, make
):
    records = search.records("queries", MARCH)
    actual = records.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in actual}) == 9
    assert search.fetch.calls(*REQUEST_COLUMNS) == [
        (name, day, day + 9, page)
        for name in "abc"
        for day in (1, 11, 21)
        for page in (0, 1)
    ]

    load = make.loads({"report": "queries", "date_from": march(1), "page_size": 15})
    extracts = read_extracts(load, search.settings, fetched_pages(search.fetch))
    expected = extracts.records(search.layout).withColumn("date", to_date("date"))
    assert_rows_equal(
        [row[:-1] for row in actual], expected.select(records.columns).collect()
    )
    assert len(actual) == 180 and actual[0].position == "0.250"


def test_account_and_date_filters_are_pushed_down(search):
    cases = {
        "account_id = 'b' AND date >= '2025-03-28'": (6, [("b", 28, 30, 0)]),
        "account_id IN ('a', 'x') AND date > '2025-03-08' AND date < '2025-03-13' AND clicks > 9": (
            6,
            [("a", 9, 12, 0)],
        ),
        "account_id != 'a' AND date IN (DATE '2025-03-02', DATE '2025-03-29')": (
            8,
            [(name, day, day, 0) for name in "bc" for day in (2, 29)],
        ),
        "date > '2025-03-30'": (0, []),
    }
    records = search.records("queries", MARCH)
    for condition, expected in cases.items():
        assert (
            len(records.filter(condition).collect()),
            search.fetch.calls(*REQUEST_COLUMNS),
        ) == expected
    assert records.count() == 180
    assert records.filter("account_id = 'a' OR date = '2025-03-01'").count() == 64


def test_metric_query_fetches_only_required_dates_account_and_fields(search):
    facts = search.facts("queries", MARCH, metrics=["clicks"])
    options = {
        "report": "queries",
        "date_from": march(29),
        "filters": {"account_id": "c"},
    }
    result = query_metrics(facts, ["branded", "clicks"], today=TODAY, **options)
    assert rows(result.rows) == [("false", 59), ("true", 59)]
    assert search.fetch.calls(*REQUEST_COLUMNS, "fields") == [
        ("c", 29, 30, 0, ["date", "query", "clicks"])
    ]
    with pytest.raises(ValueError, match="unknown metrics"):
        search.facts("queries", MARCH, metrics=["sessions"])


def test_separate_reads_of_same_report_have_independent_filters(search):
    first, last = (
        search.records("core", MARCH).filter(col("date") == day)
        for day in (march(1), TODAY)
    )
    assert rows(first.union(last).groupBy("clicks").count()) == [("1", 6), ("30", 6)]


def test_self_union_with_different_filters_raises_instead_of_dropping_rows(search):
    records = search.records("core", MARCH)
    first, last = (records.filter(col("date") == day) for day in (march(1), TODAY))
    with pytest.raises(PySparkException, match="used twice in one query"):
        first.union(last).count()


def test_failed_request_fails_only_dependent_queries(search):
    facts = replace(search, attempts=2).facts("pages", MARCH)
    assert facts.filter("date > '2025-03-15'").count() == 90
    search.fetch.calls()
    with pytest.raises(PySparkException, match="page 0 of b from 2025-03-15.*no reply"):
        facts.filter("date = '2025-03-15' AND account_id = 'b'").collect()
    assert search.fetch.calls(*REQUEST_COLUMNS) == [("b", 15, 15, 0)] * 2


@pytest.mark.parametrize("source", LAYOUTS)
def test_live_facts_match_landed_pages_for_every_layout(tables, source):
    window = DateRange.trailing(TODAY, 30)
    layout = LAYOUTS[source]
    load_ids = get_latest_load_ids(tables["report_loads"], source, ["core"], window)
    load = tables["report_loads"].filter(col("load_id") == load_ids["core"])
    supplier = landed_pages(tables["report_pages"])
    extracts = read_extracts(
        load, tables["account_settings"], supplier, {source: layout}
    )
    finished = extracts.progress.filter("finished").collect()
    is_finished = col("account_id").isin([extract.account_id for extract in finished])
    settings = tables["account_settings"].filter(is_finished)
    pages = extracts.pages.filter(is_finished)
    payloads = {
        (page.account_id, page.page_no): page.payload for page in pages.collect()
    }

    def replay(extract, page_no):
        payload = payloads[extract["account_id"], page_no]
        page = json.loads(payload)
        return payload, len(page if isinstance(page, list) else page.get("rows", ()))

    platform = Platform(layout, replay, settings, window.days, load.first().page_size)
    expected = (
        accepted(validate_pages(pages, layout, settings))
        .select(*FACT_COLUMNS)
        .collect()
    )
    assert expected
    assert_rows_equal(platform.facts("core", window).collect(), expected)
