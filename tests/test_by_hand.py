"""Test reports on small inputs against manually calculated results."""

from datetime import date, datetime

from pyspark.sql.functions import to_json

from brandtally.dates import DateRange
from brandtally.operators.client_reports import organic_pages
from brandtally.queries import metrics, quality, web
from tests.support import TODAY, after, march, rows


def write_input_table(tmp_path, name, df):
    if "extras" in df.columns:
        df = df.withColumn("extras", to_json("extras"))
    df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_event_reports_deduplicate_events_and_include_anonymous_events(
    spark, make, tmp_path
):
    page_view = {"event_id": 1, "page": "/", "engagement_seconds": 2.5, "ts": after()}
    events = make.events(
        page_view,
        page_view,
        {"page": "/", "user_id": None, "engagement_seconds": 4.0},
        {"page": "/", "event": "purchase"},
        {"page": None, "event": "purchase", "user_id": "v"},
        {"page": "/", "user_id": None, "ts": datetime(2025, 3, 29, 23, 59, 59)},
    )
    result = web.build_event_reports(
        spark, write_input_table(tmp_path, "web_events", events)
    )
    metric_columns = "events", "users", "pageviews", "engagement_seconds", "conversions"
    assert rows(result, "report", "day(date)", "dim1", *metric_columns) == [
        ("events", 29, "page_view", 1, 0, None, None, 0),
        ("events", 30, "page_view", 2, 1, None, None, 0),
        ("events", 30, "purchase", 2, 2, None, None, 2),
        ("pages", 29, "/", 1, 0, 1, 0, None),
        ("pages", 30, "/", 3, 1, 2, 6.5, None),
        ("pages", 30, None, 1, 1, 0, 0, None),
    ]


def test_cohort_week_ends_on_sunday(spark, make, tmp_path):
    sunday = datetime(2025, 3, 9, 23, 59, 59)
    monday = datetime(2025, 3, 10)
    visits = {
        "early": [datetime(2025, 3, 3), sunday, datetime(2025, 3, 24)],
        "late": [sunday, monday, monday],
        "next": [monday],
        None: [datetime(2025, 2, 1), monday],
    }
    events = [
        {"user_id": user, "ts": ts} for user, times in visits.items() for ts in times
    ]
    events.append({"account_id": "b", "user_id": "early", "ts": monday})
    input_dir = write_input_table(tmp_path, "web_events", make.events(*events))
    assert rows(web.user_cohort_retention(spark, input_dir)) == [
        ("a", march(3), 0, 2, 2, 1.0),
        ("a", march(3), 1, 2, 1, 0.5),
        ("a", march(3), 3, 2, 1, 0.5),
        ("a", march(10), 0, 1, 1, 1.0),
        ("b", march(10), 0, 1, 1, 1.0),
    ]


def test_reliability_counts_crashed_run_as_failed_in_its_start_month(
    spark, make, tmp_path
):
    runs = make.runs(
        {"started_at": datetime(2025, 2, 28, 23, 59), "status": "running"},
        {"finished_at": after(seconds=30), "rows_written": 10},
        {
            "started_at": after(hours=1),
            "finished_at": after(minutes=61.5),
            "rows_written": 5,
        },
        {"status": "error", "finished_at": after(seconds=999), "rows_written": 700},
        {"started_at": after(minutes=45), "status": "running"},
        {"source": "gsc", "status": "running"},
    )
    assert rows(
        quality.load_reliability(spark, write_input_table(tmp_path, "sync_runs", runs))
    ) == [
        ("ga4", date(2025, 2, 1), 1, 0, 1, 1, 0, None),
        ("ga4", march(1), 4, 2, 1, 0, 15, 60.0),
        ("gsc", march(1), 1, 0, 0, 0, 0, None),
    ]


def test_overlapping_days_count_in_both_comparison_periods(spark, make, tmp_path):
    days = [
        TODAY,
        march(29),
        march(23),
        date(2025, 2, 28),
        date(2025, 2, 22),
        date(2025, 2, 1),
        date(2025, 1, 30),
        date(2025, 1, 29),
        date(2024, 3, 30),
        date(2024, 3, 31),
    ]
    facts = make.facts(
        *({"date": day, "sessions": 2**i} for i, day in enumerate(days)),
        {"report": "channels", "sessions": 10_000},
    )
    result = metrics.compare_modes(
        spark, write_input_table(tmp_path, "daily_facts", facts)
    )
    assert rows(result, "mode", "sessions", "sessions_prev", "sessions_change_pct") == [
        ("prev_day", 7, 2 + 4 + 8, -50.0),
        ("prev_month", 7, 8 + 16 + 32, -87.5),
        ("prev_period", 7, 8 + 16 + 32 + 64, -94.2),
        ("prev_week", 7, 4 + 8 + 16, -75.0),
        ("prev_year", 7, 256, -97.3),
    ]


def test_blended_metric_is_null_when_no_source_reports_it_that_day(
    spark, make, tmp_path
):
    facts = make.facts(
        {"sessions": 10, "conversions": 1.0},
        {"sessions": 5, "report": None, "account_id": "b"},
        {"sessions": 99, "report": "channels"},
        {
            "source": "meta_ads",
            "impressions": 100,
            "clicks": 4,
            "spend": 2.5,
            "conversions": 0.5,
        },
        {"source": "gsc", "impressions": 50, "clicks": 3},
        {
            "source": "youtube",
            "date": march(29),
            "extras": {"views": "7", "watch_minutes": "n/a"},
        },
    )
    assert rows(
        metrics.blend_sources(spark, write_input_table(tmp_path, "daily_facts", facts))
    ) == [
        (march(29), 1, None, None, None, None, None, 7, None),
        (TODAY, 3, 150, 7, 2.5, 15, 1.5, None, None),
    ]


def test_joins_search_results_to_organic_visits_on_brand_and_path(make):
    def search_row(page, **overrides):
        return {
            "source": "gsc",
            "report": "pages",
            "extras": {"page": page},
            "clicks": 1,
        } | overrides

    def visit_row(page, channel="Organic Search"):
        extras = {"landing_page": page, "channel": channel}
        return {
            "report": "landing_pages",
            "extras": extras,
            "sessions": 8,
            "conversions": 1.0,
        }

    facts = make.facts(
        *map(
            search_row,
            [
                "https://a.example/x?y=/z",
                "http://b.example/x#top",
                "https://a.example?/x",
            ],
        ),
        *map(search_row, ["", None, "(other)"]),
        search_row("/x", account_id="unlabelled"),
        search_row("/x", date=march(1)),
        *map(visit_row, ["/x?from=mail", "/x", "/X", "?q"]),
        visit_row("/x", channel="Email"),
    )
    labels = {"label": "CAFÉ"}, {"source": "gsc", "label": "Café"}
    settings = make.settings(
        *labels, {"source": "gsc", "account_id": "unlabelled", "label": ""}
    )
    assert rows(organic_pages(facts, settings, DateRange(march(2), TODAY))) == [
        ("café", "/", None, 1, 8, 1.0, 0.125),
        ("café", "/X", None, None, 8, 1.0, 0.125),
        ("café", "/x", None, 2, 16, 2.0, 0.125),
    ]
