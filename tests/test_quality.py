import random
from datetime import date, timedelta

import pytest

from brandtally.dates import DateRange
from brandtally.operators import coverage, health, reconcile, runs
from brandtally.queries import quality
from tests.support import NOON, TODAY, after, march, rows

MARCH = DateRange(march(1), TODAY)


def test_only_overcounts_above_tolerance_are_flagged(make):
    totals = {
        "over": (100, 138),
        "under": (100, 60),
        "edge": (300, 303),
        "zero": (0, 5),
    }
    facts = make.facts(
        *(
            {"account_id": name, "report": report, "sessions": sessions}
            for name, pair in totals.items()
            for report, sessions in zip(("core", "channels"), pair, strict=True)
        ),
        {"account_id": "no core", "report": "channels", "sessions": 5},
        {"account_id": "under", "report": "pages", "sessions": 999},
    )
    assert rows(
        reconcile.reconcile(facts, MARCH), "account_id", "coverage", "over_count"
    ) == [
        ("edge", 1.01, False),
        ("no core", None, False),
        ("over", 1.38, True),
        ("under", 0.6, False),
        ("zero", None, False),
    ]
    result = reconcile.validate_history(facts)
    assert not result.passed
    assert rows(result.findings) == [
        ("ga4", "over", "channels", "sessions", "Acme", 100, 138, 38.0)
    ]
    assert reconcile.validate_history(facts, tolerance=0.38).passed
    assert reconcile.validate_history(facts, source="gsc").passed
    assert reconcile.validate_history(make.facts()).passed


def test_renamed_account_is_reconciled_once_under_latest_name(make):
    facts = make.facts(
        {"date": march(1), "account_name": "Zed", "sessions": 50},
        {"account_name": "Acme", "sessions": 50},
        {"report": "audience", "account_name": "Zed", "sessions": 100},
        {"report": "visitors", "account_name": "Zed", "sessions": 200},
    )
    findings = reconcile.validate_history(facts).findings
    assert rows(findings, "report", "account_name") == [("visitors", "Acme")]


def test_consecutive_overcount_days_are_merged_into_periods(make):
    breakdown = {1: 20, 2: 20, 3: 10, 4: 20, 6: 20}
    facts = make.facts(
        *({"date": march(day), "sessions": 10} for day in breakdown),
        *(
            {"date": march(d), "report": "channels", "sessions": n}
            for d, n in breakdown.items()
        ),
    )
    periods = reconcile.overcount_periods(facts)
    assert rows(periods, "day(date_from)", "days", "report_total") == [
        (1, 2, 40),
        (4, 1, 20),
        (6, 1, 20),
    ]


def test_duplicate_check_treats_missing_key_as_null_not_empty_string(make):
    extras = [{}, {"page": None, "pageviews": "3"}, {"page": ""}]
    facts = make.facts(*({"extras": fields} for fields in extras), report="pages")
    assert rows(
        reconcile.find_duplicate_grains(facts), "repeated_grains", "surplus_rows"
    ) == [(1, 1)]


def test_history_gaps_use_date_range_per_account_name_and_coverage_across_names(make):
    names = {1: "Acme", 2: "Renamed", 10: "Acme", 20: "Later"}
    facts = make.facts(
        *({"date": march(day), "account_name": name} for day, name in names.items())
    )
    first_five = ",".join(str(march(day)) for day in range(3, 8))
    assert rows(
        coverage.history_gaps(facts), "account_name", "missing_days", "first_missing"
    ) == [("Acme", 7, first_five)]


def test_account_level_gaps_are_masked_at_source_level(make):
    dates = {"a": TODAY, "b": march(29), "old": march(1)}
    facts = make.facts(
        *({"account_id": name, "date": day} for name, day in dates.items())
    )
    gaps = coverage.date_gaps(facts, DateRange(march(29), TODAY))
    assert rows(gaps, "account_id", "missing_dates") == [
        ("a", "2025-03-29"),
        ("b", "2025-03-30"),
        ("old", "2025-03-29,2025-03-30"),
        (None, ""),
    ]


def test_long_gaps_are_split_into_backfill_chunks(make):
    facts = make.facts(*({"date": march(day)} for day in (1, 2, 14, 16)))
    chunks = coverage.backfill_ranges(facts, chunk_days=10, window_start=march(13))
    assert rows(chunks, "chunk_no", "day(date_from)", "days", "in_sync_window") == [
        (1, 3, 10, False),
        (2, 13, 1, True),
        (3, 15, 1, True),
    ]


def test_close_crashed_runs_matches_brute_force(make):
    rng = random.Random(3)
    log = [
        {
            "id": run_id,
            "source": rng.choice(["ga4", "gsc"]),
            "status": rng.choice(["running", "success"]),
            "started_at": after(
                days=rng.choice([0, 3]), minutes=rng.randrange(680, 760, 5)
            ),
        }
        for run_id in range(80)
    ]

    def get_restart_time(run):
        deadline = run["started_at"] + timedelta(minutes=15)
        starts = [
            other["started_at"] for other in log if other["source"] == run["source"]
        ]
        return min(
            (s for s in starts if s > deadline and run["status"] == "running"),
            default=None,
        )

    closed_df = runs.close_crashed_runs(make.runs(*log))
    actual = {run.id: run for run in closed_df.collect()}
    assert {n: run.finished_at for n, run in actual.items()} == {
        r["id"]: get_restart_time(r) for r in log
    }
    assert all(
        r.crashed == (r.status == "error") == bool(r.error_message)
        for r in actual.values()
    )
    rerun_df = runs.close_crashed_runs(closed_df)
    assert rows(rerun_df.drop("crashed")) == rows(closed_df.drop("crashed"))


def test_only_successful_runs_mark_days_as_synced(make):
    attempts = [
        (1, 4, "error"),
        (3, 12, "success"),
        (5, 6, "success"),
        (13, 14, "success"),
    ]
    attempts += [(15, 25, "running"), (20, 28, "success")]
    log = make.runs(
        *(
            {"date_from": march(a), "date_to": march(b), "status": status}
            for a, b, status in attempts
        ),
        {"source": "gsc", "status": "error"},
    )
    assert rows(runs.unsynced_ranges(log, TODAY), "source", "date_from", "days") == [
        ("ga4", march(1), 2),
        ("ga4", march(15), 5),
        ("ga4", march(29), 2),
        ("gsc", TODAY, 1),
    ]


@pytest.mark.parametrize(("minutes", "in_progress"), [(14.9, True), (15, False)])
def test_in_progress_status_expires_at_fifteen_minutes(make, minutes, in_progress):
    log = make.runs({}, {"status": "running"}, {"source": "gsc"})
    status = runs.sync_status(log, after(minutes=minutes))
    assert rows(status, "id", "in_progress", "any_in_progress") == [
        (2, in_progress, in_progress),
        (3, False, in_progress),
    ]


def test_dashboard_includes_sources_without_data(make):
    inputs = (
        make.facts({}),
        make.runs({"source": "gsc"}),
        make.settings({"source": "gsc"}),
        TODAY,
    )
    status = health.source_status(*inputs).filter("source IN ('ga4', 'gsc')")
    assert rows(status, "source", "status", "row_count", "freshness") == [
        ("ga4", "inactive", 1, None),
        ("gsc", "active", 0, "no_data"),
    ]
    assert rows(
        health.account_health(*inputs), "source", "owner", "last_started_at"
    ) == [
        ("ga4", "default", None),
        ("gsc", None, NOON),
    ]


def test_catalog_lists_every_report_with_load_statistics(spark, tables, make):
    catalog = {
        row[:2]: row for row in quality.report_catalog(spark, tables.folder).collect()
    }
    assert len(catalog) == 18 and all(row.description for row in catalog.values())
    assert sum(row.row_count for row in catalog.values()) == tables.facts.count()
    assert catalog["gsc", "queries"].dimensions == "date,query,branded"
    assert catalog["gsc", "queries"].metrics == "clicks,impressions,ctr,position"
    assert catalog["ga4", "core"].first_date == date(2024, 1, 1)
    never_loaded = health.report_catalog(make.facts(), ["youtube"])
    assert rows(never_loaded, "dimensions", "row_count", "first_date") == [
        ("date", 0, None)
    ]


def test_report_fields_include_native_names_and_roles(spark):
    assert ("spend", "metrics.cost_micros", "metric", "column") in rows(
        health.report_fields(spark, "google_ads")
    )
    assert ("ctr", "ctr", "non_additive", "extras") in rows(
        health.report_fields(spark, "gsc")
    )
    with pytest.raises(ValueError, match="landing_pages"):
        health.report_fields(spark, "ga4", "queries")
