"""Test that stored and raw events give the same results, with no reshuffle for non-hot keys."""

import pyarrow.parquet as pq
import pytest

from brandtally.dates import DateRange
from brandtally.operators import skew
from brandtally.operators.sessions import USER_KEY, sessions
from brandtally.operators.web_reports import event_catalog, event_reports, web_reports
from brandtally.plans.adhoc import web_report
from brandtally.storage.event_store import EventStore
from tests.brute_force import random_events
from tests.support import after, assert_rows_equal, get_physical_plan, rows

ALL_DATES = DateRange(after(days=-400).date(), after(days=400).date())


def exchanges(df):
    return [line for line in get_physical_plan(df).splitlines() if "Exchange" in line]


def by_page(events):
    return web_report(events, ["page"], ["sessions", "users", "events"], ALL_DATES)


@pytest.fixture(scope="module")
def events():
    return random_events(4, count=900, users=15)


def test_sessions_avoid_shuffle_and_reports_shuffle_only_aggregates(
    spark, make, events, tmp_path
):
    store = EventStore(spark, str(tmp_path / "an owner's events"), buckets=5)
    assert not store.exists and store.read().count() == 0
    store.append(make.events(*events))
    stored = EventStore(spark, str(tmp_path / "an owner's events")).read()

    assert exchanges(sessions(stored)) == []
    for report in (by_page(stored), event_reports(stored)):
        assert not any("user_id" in line for line in exchanges(report))
    assert_rows_equal(
        sessions(stored).collect(), sessions(make.events(*events)).collect()
    )

    files = list(tmp_path.rglob("*.parquet"))
    assert len(files) == 5
    for table in map(pq.read_table, files):
        sort_keys = [(name, "ascending") for name in (*USER_KEY, "ts", "event_id")]
        assert table == table.sort_by(sort_keys, null_placement="at_start")


def test_skew_handling_covers_hot_keys_within_and_across_appends(
    spark, make, events, tmp_path, monkeypatch
):
    bot_events = [{"event_id": -n, "ts": after(minutes=7 * n)} for n in range(1, 400)]
    bot_key = {name: next(e[name] for e in events if e["user_id"]) for name in USER_KEY}
    user_events = [{"event_id": -n, "user_id": "regular"} for n in range(400, 700)]
    batches = [
        make.events(*events[:500], *user_events[:150]),
        make.events(
            *events[450:],
            *user_events[150:],
            *(bot_key | event for event in bot_events),
        ),
    ]
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "task_rows", lambda _: 200)
    store = EventStore(spark, str(tmp_path))
    for batch in batches:
        store.append(batch)

    stored = store.read()
    raw = batches[0].union(batches[1])
    assert rows(
        stored.filter(skew.HOT_KEY_COLUMN).select("user_id").distinct()
    ) == sorted([(bot_key["user_id"],), ("regular",)])
    assert len(list(tmp_path.glob("hot/user=*"))) == 1
    assert exchanges(sessions(stored.filter(f"NOT {skew.HOT_KEY_COLUMN}"))) == []
    assert any("event_id" in line for line in exchanges(sessions(stored)))
    for job in (
        sessions,
        by_page,
        event_catalog,
        lambda df: web_reports(df).drop("extras"),
    ):
        assert_rows_equal(job(stored).collect(), job(raw).collect())
