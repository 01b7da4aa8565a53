from datetime import date

import pytest

from brandtally.dates import DateRange
from brandtally.operators import client_reports
from brandtally.operators.metrics import top_values, year_over_year
from tests.support import TODAY, march, rows

MARCH = DateRange(march(1), TODAY)


def test_campaign_uses_latest_non_null_name(make):
    facts = make.facts(
        {"date": march(1), "campaign": "zebra", "spend": 6.0, "conversion_value": 12.0},
        {"date": march(2), "campaign": "Bee", "spend": 2.0, "conversions": 0.0},
        {"date": march(2), "campaign": "ant"},
        {"date": march(3)},
        source="google_ads",
    )
    performance = client_reports.campaign_performance(facts)
    columns = ("campaign", "latest_date", "cost_per_conversion", "return_on_spend")
    assert rows(performance, *columns) == [("ant", march(3), None, 1.5)]


def test_device_mix_ignores_case_and_distinguishes_null_from_empty(make):
    sessions = {"MOBILE": 1, "mobile": 2, "": 1, None: None}
    facts = make.facts(
        *(
            {"extras": {"device": name}, "sessions": count}
            for name, count in sessions.items()
        ),
        {"account_id": "idle"},
        report="audience",
    )
    assert rows(
        client_reports.device_mix(facts, MARCH), "account_id", "device", "share"
    ) == [
        ("a", "", 0.25),
        ("a", "mobile", 0.75),
        ("a", None, 0.0),
        ("idle", None, None),
    ]


def test_unknown_visitor_types_are_counted_separately(make):
    visits = [(24, "new"), (24, "returning"), (30, "Returning"), (30, None)]
    facts = make.facts(
        *(
            {"date": march(day), "extras": {"visitor_type": kind}}
            for day, kind in visits
        ),
        report="visitors",
        sessions=5,
    )
    assert rows(client_reports.new_vs_returning(facts)) == [
        ("a", march(24), 5, 5, 10, 0.25, 2)
    ]


def test_brand_report_groups_accounts_by_label_and_requires_core_rows(make):
    organic = {
        "report": "channels",
        "extras": {"channel": "Organic Search"},
        "sessions": 4,
    }
    facts = make.facts(
        {"sessions": 10},
        organic,
        organic | {"account_id": "only a breakdown"},
        {"source": "meta_ads", "clicks": 3, "spend": 1.5, "conversions": 9.0},
        {"source": "gsc", "clicks": 7},
    )
    settings = make.settings(
        {"label": "CAFÉ"},
        {"source": "meta_ads", "label": "Café"},
        {"source": "gsc", "label": ""},
        {"account_id": "only a breakdown", "label": "Other"},
    )
    assert rows(client_reports.brand_monthly_report(facts, settings, MARCH)) == [
        ("café", march(1), 10, None, 4, None, None, 3, 1.5)
    ]


def test_rankings_break_ties_by_name_and_sort_nulls_last(make):
    views = {"/b": "5", "/a": "5", "/c": "n/a", "(other)": "99", None: "99"}
    facts = make.facts(
        *({"extras": {"page": page, "pageviews": n}} for page, n in views.items())
    )
    top_pages = top_values(facts, "page", ["pageviews"], limit=5, ignore=["(other)"])
    assert rows(top_pages, "rank_no", "page") == [(1, "/a"), (2, "/b"), (3, "/c")]


def test_year_over_year_compares_same_days_of_each_month(make):
    days = [TODAY, date(2024, 3, 30), date(2024, 3, 31), date(2024, 2, 29)]
    facts = make.facts(*({"date": day} for day in days), clicks=1)
    result = year_over_year(facts, [], ["clicks"], DateRange(date(2025, 1, 1), TODAY))
    assert rows(result) == [(2, None, 1, None), (3, 1, 1, 0.0)]
    with pytest.raises(ValueError, match="one calendar year"):
        year_over_year(facts, [], ["clicks"], DateRange(date(2024, 1, 1), TODAY))


def test_paid_traffic_counts_sessions_once_and_joins_on_exact_campaign_name(make):
    ads = [
        ("google_ads", "Sale"),
        ("meta_ads", "Sale"),
        ("meta_ads", "sale "),
        ("meta_ads", None),
    ]
    facts = make.facts(
        *({"source": source, "campaign": name, "spend": 5.0} for source, name in ads),
        {"source": "google_ads", "campaign": "", "spend": 0.0},
        *(
            {"campaign": n, "sessions": 4, "conversion_value": 30.0}
            for n in ("Sale", "", None)
        ),
        {"campaign": "web only", "sessions": 1},
        {"campaign": "Sale", "sessions": 99, "report": "channels"},
        {"campaign": "Sale", "sessions": 99, "account_id": "no label"},
    )
    labels = {"ga4": "ÄCME", "google_ads": "Äcme", "meta_ads": "äcme"}
    tracked = ({"source": source, "label": label} for source, label in labels.items())
    result = client_reports.paid_traffic(
        facts, make.settings(*tracked, {"account_id": "no label"})
    )
    assert rows(
        result, "campaign", "spend", "sessions", "cost_per_session", "return_on_spend"
    ) == [
        ("", 0, None, None, None),
        ("Sale", 10, 4, 2.5, 3),
        ("sale ", 5, None, None, None),
        (None, 5, None, None, None),
    ]
