from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import explode, expr, lit, map_keys, sequence

from brandtally.dates import DateRange
from brandtally.operators import web_reports
from brandtally.operators.reconcile import validate_history
from brandtally.operators.sessions import (
    WebRules,
    build_partial_sessions,
    sessions,
    user_events,
)
from brandtally.plans import adhoc
from tests.brute_force import CONVERSIONS, random_events, sessionize
from tests.support import after, assert_rows_equal, march, rows

ALL_YEAR = DateRange(date(2025, 1, 1), date(2025, 12, 31))


def is_engaged(session):
    names = [event["event"] for event in session]
    seconds = sum(event["engagement_seconds"] or 0 for event in session)
    return (
        seconds >= 10
        or names.count("page_view") >= 2
        or any(n in CONVERSIONS for n in names)
    )


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.usefixtures("with_and_without_hot_keys")
def test_sessions_match_brute_force_reference(make, seed):
    events = random_events(seed)
    expected = [
        (
            *user,
            n,
            s[0]["ts"],
            s[-1]["ts"],
            s[0]["page"],
            s[0]["channel"],
            len(s),
            is_engaged(s),
        )
        for user, user_sessions in sessionize(events).items()
        for n, s in enumerate(user_sessions, start=1)
    ]
    columns = ("account_id", "user_id", "session_no", "started_at", "ended_at")
    sessions_df = sessions(make.events(*events))
    assert_rows_equal(
        rows(sessions_df, *columns, "landing_page", "channel", "events", "engaged"),
        expected,
    )


def test_sessions_use_custom_rules(make):
    events = make.events(
        {"ts": after(hours=11)}, {"ts": after(hours=13), "event": "signup"}
    )
    rules = WebRules(gap_seconds=2 * 3600, conversion_events=("signup",))
    assert rows(sessions(events, rules), "events", "conversions") == [(2, 1)]


def test_engagement_does_not_depend_on_floating_point_error(make):
    events = make.events(*100 * [{"engagement_seconds": 0.1}], event="scroll")
    assert rows(sessions(events), "engaged") == [(True,)]


def test_crawler_events_are_preaggregated_by_time_bucket_before_sorting(spark, make):
    crawler_df = make.events({}).withColumn(
        "event_id", explode(sequence(lit(0), lit(86_399)))
    )
    crawler_df = crawler_df.withColumn(
        "ts", expr("ts + make_dt_interval(0, 0, 0, event_id - 1)")
    )
    assert build_partial_sessions(user_events(crawler_df)).count() == 48
    assert rows(sessions(crawler_df), "events") == [(86_400,)]


def test_session_report_totals_reconcile_with_core(make):
    facts = web_reports.session_reports(
        sessions(make.events(*random_events(3)))
    ).cache()
    report_totals = facts.groupBy("account_id", "date", "report").sum("sessions")
    reports_per_total = report_totals.groupBy(
        "account_id", "date", "sum(sessions)"
    ).count()
    assert rows(reports_per_total.select("count").distinct()) == [(6,)]
    assert validate_history(facts, tolerance=0).passed
    keys = (
        facts.filter("report = 'channels'")
        .select(explode(map_keys("extras")))
        .distinct()
    )
    assert rows(keys) == [("channel",), ("engaged_sessions",), ("pageviews",)]
    facts.unpersist()


@pytest.mark.usefixtures("with_and_without_hot_keys")
def test_event_catalog_counts_each_event_once_per_param_key(make):
    duplicate_params = [("k", "1"), ("k", "2"), ("k", None), (None, "3")]
    events = make.events(
        *2 * [{"event_id": 1, "ts": after(), "params": duplicate_params}],
        {"params": [(None, "x")], "user_id": None},
        {"params": []},
        {"params": None},
    )
    catalog = web_reports.event_catalog(events)
    assert rows(catalog, "param", "events", "users", "distinct_values") == [
        ("k", 1, 1, 2),
        (None, 3, 1, 0),
    ]


@pytest.mark.usefixtures("with_and_without_hot_keys")
def test_adhoc_report_counts_sessions_started_before_date_range(make):
    events = random_events(4)
    dates = DateRange(march(11), march(20))
    sessions_by_page = defaultdict(set)
    for user, user_sessions in sessionize(events).items():
        for session_index, session in enumerate(user_sessions):
            for event in session:
                if dates.start <= event["ts"].date() <= dates.end:
                    sessions_by_page[user[0], event["page"]].add(
                        (user, session_index, is_engaged(session))
                    )
    expected = [
        (
            *key,
            len({s[0] for s in v}),
            len(v),
            sum(s[2] for s in v),
            sum(s[1] == 0 for s in v),
        )
        for key, v in sessions_by_page.items()
    ]
    metrics = ["users", "sessions", "engaged_sessions", "new_users"]
    report = adhoc.web_report(make.events(*events), ["page"], metrics, dates)
    assert_rows_equal(rows(report, "account_id", "page", *metrics), expected)


def test_adhoc_report_supports_event_params_limit_and_brand_filter(make):
    items = ["lamp", "lamp", "desk", None]
    item_events = ({"params": [("item.name", item)]} for item in items)
    events = make.events(*item_events, {"account_id": "b"})
    report_args = (events, ["param:item.name"], ["events"], ALL_YEAR)
    assert rows(adhoc.web_report(*report_args, limit=2)) == [
        ("a", 1, "lamp", 2, True),
        ("a", 2, "desk", 1, True),
        ("b", 1, None, 1, False),
    ]
    settings = make.settings({"account_id": "b", "label": "Birch"})
    brand_report = adhoc.web_report(*report_args, brand="birch", settings=settings)
    assert rows(brand_report, "account_id") == [("b",)]


@pytest.mark.parametrize(
    ("dimensions", "metrics"), [(["colour"], ["events"]), ([], ["joy"]), ([], [])]
)
def test_adhoc_report_rejects_invalid_fields(make, dimensions, metrics):
    with pytest.raises(ValueError, match="choose"):
        adhoc.web_report(make.events(), dimensions, metrics, ALL_YEAR)
