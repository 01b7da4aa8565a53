from datetime import date

import pytest

from brandtally.choices import NoMatchError
from brandtally.facts import parse_extras
from brandtally.plans.metric_query import query_metrics
from tests.support import TODAY, march, get_physical_plan, rows, session_settings


def ask(facts, *fields, **options):
    return query_metrics(facts, fields, today=TODAY, **options)


@pytest.fixture(scope="module")
def facts(make):
    search_account = {"source": "gsc", "account_id": "site"}
    birch_account = {"account_id": "b", "account_name": "Birch"}
    return make.facts(
        {"clicks": 12, "impressions": 300, "campaign": "x"},
        birch_account | {"clicks": 7, "impressions": 100, "report": None},
        {"date": march(29), "account_id": "b", "account_name": "Old Birch"},
        search_account | {"clicks": 100},
        search_account
        | {
            "report": "queries",
            "clicks": 60,
            "extras": {"branded": "true", "ctr": "9"},
        },
        search_account
        | {"report": "queries", "clicks": 30, "extras": {"position": "12.0"}},
        search_account
        | {"report": "queries", "clicks": 5, "account_name": "Acme, but not in core"},
    )


def test_metrics_are_not_summed_across_reports(facts):
    assert rows(ask(facts, "source", "clicks").rows) == [("ga4", 19), ("gsc", 100)]
    assert rows(ask(facts, "clicks", report="queries").rows) == [(95,)]


def test_global_aggregate_of_empty_input_returns_one_null_row(facts):
    assert rows(ask(facts, "clicks", "ctr", date_preset="last_month").rows) == [
        (None, None)
    ]
    assert rows(ask(facts, "source", "clicks", date_preset="last_month").rows) == []
    assert rows(ask(facts, "clicks", date_preset="last_month").numbered()) == [
        (None, 1)
    ]


def test_dimension_only_query_does_not_deduplicate(facts):
    assert rows(ask(facts, "source", sources="ga4").rows) == 3 * [("ga4",)]


def test_rate_is_ratio_of_sums_and_omits_component_columns(facts):
    result_df = ask(facts, "ctr", sources=["ga4"]).rows
    assert (result_df.columns, rows(result_df)) == (["ctr"], [(0.0475,)])


def test_columns_follow_requested_order(facts):
    result = ask(facts, "clicks", "source", "ctr", "clicks")
    assert result.rows.columns == ["clicks", "source", "ctr"]


def test_non_additive_field_is_grouped_as_string(facts):
    result = ask(facts, "position", "clicks", report="queries")
    assert rows(result.rows) == [("12.0", 30), (None, 65)]


def test_extras_metrics_ignore_non_numeric_values(make):
    views = ("100", "50.5", "n/a", "NaN", "", None)
    videos_df = make.facts(*({"extras": {"views": text}} for text in views))
    assert rows(ask(videos_df, "views").rows) == [(150.5,)]


@pytest.mark.parametrize(
    ("report", "filters", "clicks"),
    [
        ("core", {"campaign": "x", "account_id": "a"}, 12),
        ("core", {"campaign": "X"}, None),
        ("core", {"date": "2025-03-30", "source": "ga4"}, 19),
        ("core", {"account_id": 5}, None),
        ("queries", {"branded": True}, 60),
        ("queries", {"branded": False}, None),
    ],
)
def test_filters_use_exact_matching(facts, report, filters, clicks):
    assert rows(ask(facts, "clicks", report=report, filters=filters).rows) == [
        (clicks,)
    ]


def test_brand_filter_matches_and_groups_by_core_report_account_names(facts):
    assert rows(ask(facts, "clicks", brand="BIRCH").rows) == [
        (7, "Birch"),
        (None, "Old Birch"),
    ]
    assert rows(ask(facts, "clicks", brand="acm", report="queries").rows) == [
        (90, "Acme")
    ]


@pytest.mark.parametrize(
    ("fields", "options", "message"),
    [
        ([], {}, "at least one field"),
        (["sesions"], {}, "unknown fields.*sessions"),
        (["channel"], {}, "unknown fields"),
        (["engagement_rate"], {}, "unknown fields"),
        (
            ["clicks"],
            {"report": "channels", "sources": "gsc"},
            "unknown report.*queries",
        ),
        (["clicks"], {"sources": "radio"}, "unknown source"),
        (["clicks"], {"filters": {"clicks": 1}}, "cannot filter"),
        (["clicks"], {"compare": "prev_decade"}, "prev_period"),
        (
            ["clicks"],
            {"brand": "%"},
            "known brands are .'Acme', 'Birch', 'Old Birch'.$",
        ),
    ],
)
def test_invalid_query_error_lists_valid_choices(facts, fields, options, message):
    with pytest.raises(ValueError, match=message):
        ask(facts, *fields, **options)


def test_unknown_brand_error_exposes_all_known_brands(make):
    names = [f"Brand {number:03d}" for number in range(200)]
    with pytest.raises(
        NoMatchError, match="the 200 known brands.*190 more"
    ) as exc_info:
        ask(
            make.facts(*({"account_name": name} for name in 2 * names)),
            "clicks",
            brand="x",
        )
    assert [name for (name,) in exc_info.value.choices.collect()] == names


def test_stored_position_is_grouped_by_original_string(make):
    positions = ["12.50", "12.5", "12.0", "12", '"12.5"']
    records = ({"extras": f'{{"position": {text}}}'} for text in positions)
    stored_df = make.table("daily_facts", records, date=TODAY, source="gsc", clicks=1)
    actual = rows(ask(parse_extras(stored_df), "position", "clicks").rows)
    assert actual == [("12", 1), ("12.0", 1), ("12.5", 2), ("12.50", 1)]


def test_comparison_matches_null_keys_and_keeps_unmatched_groups(make):
    facts_df = make.facts(
        {"date": march(23), "clicks": 20},
        {"date": march(16), "clicks": 60},
        {"clicks": 80},
        {"campaign": "", "clicks": 1},
        {"campaign": "ended", "date": march(22), "clicks": 2},
        {"campaign": "long ago", "date": march(15), "clicks": 3},
    )
    result = ask(
        facts_df,
        "date",
        "campaign",
        "clicks",
        date_preset="last_7d",
        compare="prev_week",
    )
    assert str(result.previous_dates) == "2025-03-16 to 2025-03-23"
    assert rows(result.rows) == [
        ("", 1, None, None),
        ("ended", None, 2, None),
        (None, 100, 80, 25.0),
    ]


def test_rate_change_is_computed_from_rounded_rates(make):
    facts_df = make.facts(
        {"clicks": 26}, {"clicks": 14, "date": march(29)}, impressions=100_000
    )
    result = ask(facts_df, "ctr", date_from=TODAY, compare="prev_day")
    assert rows(result.rows) == [(0.0003, 0.0001, 200.0)]


def test_default_sort_order_is_core_dimensions_first_and_nulls_last(make):
    cases = [
        ("Z", "b"),
        ("Z", None),
        ("a", "a"),
        ("\uffff", "a"),
        ("🚀", "a"),
        (None, "a"),
    ]
    facts_df = make.facts(
        *(
            {"campaign": name, "extras": {"channel": channel}}
            for name, channel in cases[::-1]
        ),
        report="channels",
    )
    result = ask(facts_df, "channel", "campaign", report="channels")
    assert [(row.campaign, row.channel) for row in result.ordered().collect()] == cases
    numbered_rows = rows(result.numbered(), "row_no", "campaign", "channel")
    assert numbered_rows == [
        (row_no, *case) for row_no, case in enumerate(cases, start=1)
    ]


def test_completeness_is_tracked_by_account_id_across_renames(facts):
    result = ask(facts, "account_name", "clicks", date_from=march(29), sources="ga4")
    assert rows(result.with_completeness()) == [
        ("Acme", 12, False),
        ("Birch", 7, True),
        ("Old Birch", None, True),
    ]
    assert rows(result.incomplete_accounts, "account_id", "missing_dates") == [
        ("a", [march(29)])
    ]
    assert "1 account(s)" in result.warning() and "1 of 2 days" in result.warning()


def test_completeness_is_scoped_to_brand_and_report_sources(facts):
    assert ask(facts, "clicks", date_from=march(29), brand="birch").warning() is None
    search_result = ask(facts, "clicks", date_from=TODAY, report="queries")
    assert rows(search_result.with_completeness()) == [(95, True)]
    assert rows(ask(facts, "clicks", sources="youtube").verdict) == [(0, True, None)]


def test_comparison_uses_one_pruned_scan_and_one_shuffle(spark, tables):
    result = ask(tables.facts, "campaign", "clicks", sources="gsc", compare="prev_year")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(result.rows)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    pushed_filters = plan.partition("PushedFilters")[2]
    for predicate in (
        "EqualTo(source,gsc)",
        "EqualTo(report,core)",
        f"date,{date(2024, 2, 28)}",
    ):
        assert predicate in pushed_filters
    assert "extras" not in plan and "sessions" not in plan
