import pytest

from brandtally.dates import DateRange
from brandtally.operators import client_reports, search_reports
from brandtally.plans import adhoc
from tests.support import TODAY, march, get_physical_plan, rows

MARCH = DateRange(march(1), TODAY)


@pytest.fixture
def impressions(make):
    return make.impressions(
        *2 * [{"query": "ACME lamp", "page": "/b", "clicked": True, "position": 1.0}],
        {"query": "lamp", "page": "/b", "clicked": True, "position": 4.0},
        {"query": "lamp", "page": "/a", "clicked": True},
        {"clicked": True},
        {"account_id": "b", "query": "acme"},
    )


@pytest.fixture
def settings(make):
    return make.settings({"source": "gsc", "label": "Acme", "brand_terms": ["acme"]})


def test_anonymised_queries_count_as_non_branded(impressions, settings):
    facts = search_reports.search_reports(impressions, settings)
    assert rows(
        facts.filter("account_name = 'Acme'").groupBy("report").sum("clicks")
    ) == [
        ("core", 5),
        ("countries", 5),
        ("devices", 5),
        ("pages", 5),
        ("queries", 4),
    ]
    assert rows(client_reports.branded_split(facts, MARCH)) == [
        ("a", march(1), 5, 2, 3, 0.4),
        ("b", march(1), 0, 0, 0, None),
    ]


def test_retagging_uses_current_brand_terms(make, impressions, settings):
    facts = search_reports.search_reports(impressions, settings)
    new_settings = make.settings(
        {"source": "gsc", "account_id": "b", "brand_terms": ["ACME"]}
    )
    retagged = search_reports.retag_branded(facts, new_settings)
    assert rows(retagged, "extras.query", "extras.branded", "extras.position") == [
        ("ACME lamp", None, "1.0"),
        ("acme", "true", None),
        ("lamp", None, "4.0"),
    ]
    for input_df, expected_count in ((facts, 1), (retagged, 0)):
        changes = search_reports.branded_tag_changes(input_df, new_settings)
        assert rows(changes, "changed_rows") == 3 * [(expected_count,)]


def test_query_page_map_breaks_ties_by_page_ascending(impressions):
    assert rows(search_reports.query_page_map(impressions))[1] == (
        ("a", "lamp", 2, 2, 2, "/a", 1, 0.5, None)
    )


def test_adhoc_report_flags_truncation_and_filters_by_brand(impressions, settings):
    report = adhoc.search_report(impressions, ["query"], MARCH, limit=2)
    assert rows(report, "account_id", "row_no", "query", "truncated") == [
        ("a", 1, "ACME lamp", True),
        ("a", 2, "lamp", True),
        ("b", 1, "acme", False),
    ]
    totals = adhoc.search_report(
        impressions, [], MARCH, brand="ACME", settings=settings
    )
    assert rows(totals) == [("a", 1, 5, 5, 1.0, 2.0, False)]
    with pytest.raises(ValueError, match="search_appearance"):
        adhoc.search_report(impressions, ["position"], MARCH)


def test_positions_are_impression_weighted_and_compared_only_with_previous_week(make):
    records = [
        (3, "2", 30),
        (4, "10", 10),
        (5, "n/a", 99),
        (6, "50", 0),
        (10, "3", 1),
        (24, "9", 1),
    ]
    facts = make.facts(
        *(
            {
                "date": march(day),
                "impressions": count,
                "extras": {"page": "/", "position": position},
            }
            for day, position, count in records
        ),
        source="gsc",
        report="pages",
    )
    trend = client_reports.search_position_trend(facts)
    assert rows(trend, "week", "position", "position_prev") == [
        (march(3), 4.0, None),
        (march(10), 3.0, 4.0),
        (march(24), 9.0, None),
    ]


def test_single_expand_builds_all_reports_without_merging_null_dimensions(make):
    impressions_df = make.impressions({}, {"page": "/", "query": "q"})
    facts = search_reports.search_reports(impressions_df, make.settings())
    assert get_physical_plan(facts).count(
        "Expand"
    ) == 1 and "Generate" not in get_physical_plan(facts)
    assert rows(
        facts, "report", "coalesce(extras.page, extras.query)", "impressions"
    ) == [
        ("core", None, 2),
        ("countries", None, 2),
        ("devices", None, 2),
        ("pages", "/", 1),
        ("pages", None, 1),
        ("queries", "q", 1),
    ]
