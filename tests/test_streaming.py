"""Test that streaming jobs match batch results when restarted for each of several input files."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from brandtally.operators.sessions import sessions
from brandtally.queries.agency import PURCHASE_FUNNEL
from brandtally.sources.tables import Tables
from brandtally.storage.published import PublishedTable
from brandtally.streaming import funnel, state
from brandtally.streaming.connector_lines import ConnectorLineStream
from brandtally.streaming.funnel import FunnelStream
from brandtally.streaming.restatements import RestatementStream
from brandtally.streaming.sessions import SessionStream
from brandtally.streaming.totals import EventReportStream, SearchTotalsStream
from tests.brute_force import find_funnel_path, random_events, events_by_user
from tests.payloads import line, search_page
from tests.support import (
    TODAY,
    after,
    assert_rows_equal,
    march,
    get_physical_plan,
    rows,
)

PRODUCT = [("page_location", "/products/1")]


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends one file to a landing table and returns its stream."""
    landing = Tables(spark, str(tmp_path / "landing"))

    def append_batch(table, batch_df):
        batch_df.coalesce(1).write.mode("append").parquet(
            f"{landing.folder}/{table}.parquet"
        )
        return landing.stream(table, files_per_batch=1)

    return append_batch


@pytest.fixture
def feed_with_crashes(deliver, monkeypatch):
    """Provide a function that runs batches through a job with injected failures.

    For each batch after the first, `crashes` gives the number of writes after which the job
    fails and is restarted, or None for no failure.
    """

    def crash_after(job, stream, write_limit):
        original_publish = PublishedTable.replace_partitions
        completed_writes = []

        def publish_then_crash(*args, **kwargs):
            completed_writes.append(original_publish(*args, **kwargs))
            if len(completed_writes) == write_limit:
                raise OSError("power cut")
            return completed_writes[-1]

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(PublishedTable, "replace_partitions", publish_then_crash)
            job.catch_up(stream)

    def run_batches(new_job, table, batches, crashes):
        for batch, write_limit in zip(batches, [None, *crashes], strict=True):
            stream = deliver(table, batch)
            if write_limit:
                crash_after(new_job(), stream, write_limit)
            new_job().catch_up(stream)
        return new_job()

    return run_batches


@pytest.fixture(scope="module")
def events():
    return random_events(9, count=600, users=12)


@pytest.fixture
def feed_events(feed_with_crashes, make, events, monkeypatch):
    monkeypatch.setattr(state, "SEGMENTS_PER_FOLD", 3)
    batches = [events[0::3], events[1::3], events[2::3], events[:50]]
    batch_dfs = [make.events(*batch) for batch in batches]
    return lambda new_job: feed_with_crashes(
        new_job, "web_events", batch_dfs, crashes=[1, 2, None]
    )


def test_journal_compacts_only_new_segments_and_still_deduplicates(
    spark, make, path, monkeypatch
):
    monkeypatch.setattr(state, "SEGMENTS_PER_FOLD", 2)
    schema = "event_id bigint, ts timestamp_ntz"
    journal = state.EventJournal(spark, path, schema, key=col("event_id"))
    for batch_id in range(5):
        cumulative_df = make.events(*(batch_id + 1) * [{}]).select("event_id", "ts")
        assert rows(journal.admit(cumulative_df, batch_id), "event_id") == [
            (batch_id + 1,)
        ]
    prior_df = journal.before(4, march(24), state.BatchKeys(spark.range(9).toDF("key")))
    assert rows(prior_df, "event_id", "segment") == [
        (1, "1-2"),
        (2, "1-2"),
        (3, "1-4"),
        (4, "1-4"),
    ]
    assert "PushedFilters: [In(key" in get_physical_plan(prior_df)


@pytest.mark.parametrize(
    ("most", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_batch_keys_are_broadcast_only_within_limit(
    spark, no_broadcast, monkeypatch, most, join
):
    monkeypatch.setattr(state, "MOST_LISTED_KEYS", 1)
    monkeypatch.setattr(state, "MOST_BROADCAST_KEYS", most)
    keys = state.BatchKeys(spark.range(30).selectExpr("id % 3 AS key"))
    matched_df = keys.select(spark.range(9).toDF("key"))
    assert join in get_physical_plan(matched_df) and rows(matched_df) == [
        (0,),
        (1,),
        (2,),
    ]


def test_retracted_sessions_stay_deleted_after_compaction(
    spark, make, path, monkeypatch
):
    monkeypatch.setattr(state, "SEGMENTS_PER_FOLD", 2)
    job = SessionStream(spark, path)
    for batch_id in range(6):
        job.apply(
            make.events({"event_id": batch_id, "ts": after(minutes=batch_id % 3)}),
            batch_id,
        )
        assert rows(job.read(), "events") == [(batch_id + 1,)]


@pytest.mark.parametrize(
    ("new_job", "fewest", "most"),
    [
        (EventReportStream, 5, 15),
        (SessionStream, 5, 15),
        (lambda *args: FunnelStream(*args, PURCHASE_FUNNEL), 1, 1),
    ],
    ids=["events", "sessions", "funnel"],
)
def test_late_batch_writes_rows_only_for_affected_user(
    spark, make, tables, path, deliver, new_job, fewest, most
):
    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
        )

    job = new_job(spark, path)
    history = tables["web_events"]
    job.catch_up(deliver("web_events", history))
    initial_count = count_written_rows()
    cart_event = history.filter("user_id IS NOT NULL AND event = 'add_to_cart'").first()
    timestamps = [cart_event.ts, *(after(weeks=-weeks) for weeks in (4, 6, 8, 10))]
    late_events = (
        {"event_id": -n, "ts": ts} for n, ts in enumerate(timestamps, start=1)
    )
    user = {"account_id": cart_event.account_id, "user_id": cart_event.user_id}
    job.catch_up(
        deliver("web_events", make.events(*late_events, params=PRODUCT, **user))
    )
    assert (
        initial_count > 1_000 and fewest <= count_written_rows() - initial_count <= most
    )


def test_event_counts(spark, path, events, feed_events):
    job = feed_events(lambda: EventReportStream(spark, path))
    counts = Counter(
        (
            e["account_id"],
            e["ts"].date(),
            e["event"],
            (e["received_at"] - e["ts"]).days > 30,
        )
        for e in {event["event_id"]: event for event in events}.values()
    )
    expected = {
        (*k[:3], counts[(*k[:3], False)], counts[(*k[:3], True)]) for k in counts
    }
    assert_rows_equal(
        rows(job.read(), "account_id", "date", "event", "events", "too_late"), expected
    )


def test_sessions(spark, make, path, events, feed_events):
    job = feed_events(lambda: SessionStream(spark, path))
    assert_rows_equal(
        job.read().collect(),
        sessions(make.events(*events)).drop("session_no").collect(),
    )


def test_late_event_merges_sessions_across_weeks(spark, make, path, deliver):
    def process_batch(*timestamps):
        batch = make.events(
            *({"event_id": int(f"{ts:%d%H%M}"), "ts": ts} for ts in timestamps)
        )
        job.catch_up(deliver("web_events", batch))
        return rows(job.read(), "events")

    job = SessionStream(spark, path)
    sunday = datetime(2025, 3, 23, 23, 50)
    monday = datetime(2025, 3, 24, 0, 40)
    assert process_batch(datetime(2025, 1, 1), sunday, monday) == [(1,), (1,), (1,)]
    old_week_files = [
        file for file in job.read().inputFiles() if "part=2024-12-30" in file
    ]
    assert process_batch(datetime(2025, 3, 24, 0, 15)) == [(1,), (3,)]
    assert old_week_files and set(old_week_files) < set(job.read().inputFiles())


@pytest.mark.parametrize(("held", "hot"), [(200, False), (12, False), (12, True)])
def test_funnel_progress(
    spark, path, events, feed_events, monkeypatch, request, held, hot
):
    monkeypatch.setattr(funnel, "MOST_HELD_HITS", held)
    if hot:
        request.getfixturevalue("busy_keys_are_hot")
    job = feed_events(lambda: FunnelStream(spark, path, PURCHASE_FUNNEL))
    expected = [
        (*user, len(funnel_path), funnel_path[0]["ts"], funnel_path[-1]["ts"])
        for user, timeline in events_by_user(events).items()
        if (funnel_path := find_funnel_path(timeline, PURCHASE_FUNNEL))
    ]
    assert_rows_equal(job.read().collect(), expected)


def test_batch_with_many_users_skips_progress_table_scan(
    spark, make, path, deliver, monkeypatch
):
    def process_batch(event, first_id):
        records = ({"user_id": str(n), "event_id": first_id + n} for n in range(1_500))
        ts = after(microseconds=first_id)
        stream = deliver(
            "web_events", make.events(*records, event=event, ts=ts, params=PRODUCT)
        )
        query = job.start(stream, availableNow=True)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    def spy_read(table, *args):
        scanned_tables.add(Path(table.path).name)
        return original_read(table, *args)

    job = FunnelStream(spark, path, PURCHASE_FUNNEL)
    original_read = PublishedTable.read
    scanned_tables = set()
    process_batch("add_to_cart", 2_000)
    monkeypatch.setattr(PublishedTable, "read", spy_read)
    state_metrics = process_batch("page_view", 1)
    assert scanned_tables == {"journal"} and state_metrics["numRowsTotal"] == 1_500
    assert "rocksdbGetCount" in state_metrics["customMetrics"]
    assert (
        rows(job.read(), "steps_reached", "reached_at")
        == [(2, after(milliseconds=2))] * 1_500
    )


@pytest.mark.parametrize("held", [200, 1])
def test_late_funnel_entry_matches_previously_unmatched_events(
    spark, make, path, deliver, monkeypatch, held
):
    def process_batch(**day_offsets):
        batch = (
            {"event": name, "event_id": d, "ts": after(days=d)}
            for name, d in day_offsets.items()
        )
        job.catch_up(deliver("web_events", make.events(*batch, params=PRODUCT)))
        return rows(job.read(), "steps_reached", "entered_at")

    monkeypatch.setattr(funnel, "MOST_HELD_HITS", held)
    job = FunnelStream(spark, path, PURCHASE_FUNNEL)
    assert process_batch(add_to_cart=10, page_view=20, begin_checkout=30) == [
        (1, after(days=20))
    ]
    assert process_batch(page_view=0) == [(3, after())]
    assert process_batch(purchase=50) == [(4, after())]


def test_search_totals(spark, make, path, feed_with_crashes):
    settings = make.settings({"source": "gsc", "brand_terms": ["acme"]})
    click = {"query": "Acme", "clicked": True, "position": 1.0}
    batches = [
        make.impressions(click, {"date": march(1)}),
        make.impressions(
            click, {"clicked": True, "position": 7.0}, click | {"account_id": "b"}
        ),
    ]
    job = feed_with_crashes(
        lambda: SearchTotalsStream(spark, path, settings),
        "search_log",
        batches,
        crashes=[1],
    )
    assert rows(job.read()) == [
        ("a", march(1), 1, 0, None, 0, 0),
        ("a", TODAY, 3, 3, 3.0, 2, 1),
        ("b", TODAY, 1, 1, 1.0, 0, 1),
    ]


def test_stale_batch_id_after_checkpoint_loss_is_rejected(spark, make, path):
    job = SearchTotalsStream(spark, path, make.settings())
    batch = make.impressions({})
    for batch_id in (0, 1, 1):
        job.apply(batch, batch_id)
    with pytest.raises(RuntimeError, match="is at batch 1"):
        job.apply(batch, 0)
    assert rows(job.read(), "impressions") == [(2,)]


def test_running_job_processes_new_files(spark, make, path, deliver):
    job = SearchTotalsStream(spark, path, make.settings())
    query = job.start(deliver("search_log", make.impressions({})))
    try:
        query.processAllAvailable()
        deliver("search_log", make.impressions({}, {}))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read(), "impressions") == [(3,)]


def test_connector_lines_are_ingested_exactly_once(spark, make, path, deliver):
    # The second line is intentionally truncated JSON.
    lines = make.lines(line(clicks=2, sends=5), '{"date":', line(clicks=2, sends=5))
    for batch in (
        lines.filter("line_id < 3"),
        lines.filter("line_id = 3"),
        lines.limit(0),
    ):
        job = ConnectorLineStream(spark, path)
        job.catch_up(deliver("connector_rows", batch))
    assert rows(job.accepted(), "line_id", "clicks", "extras.sends") == [
        (1, 2, "5"),
        (3, 2, "5"),
    ]
    assert rows(job.quarantine(), "line_id", "raw") == [(2, '{"date":')]


def test_latest_load_per_day_is_kept_when_out_of_order(
    make, warehouse, feed_with_crashes
):
    existing_rows = ({"date": march(day), "clicks": 0} for day in (26, 27, 30))
    warehouse.facts.load(make.facts(*existing_rows, source="gsc"))
    older_payload = search_page(
        *((march(day), 2) for day in (27, 28, 29, 30)), ("never", 2)
    )
    pages = make.pages(
        {"load_id": 1, "payload": search_page((march(29), 1))},
        {"load_id": 2, "payload": older_payload},
        {"load_id": 3, "payload": search_page((march(28), 3))},
    )
    batches = [
        make.loads({"load_id": 1, "date_from": march(29), "loaded_at": after(hours=1)}),
        make.loads({"load_id": 2, "date_from": march(27)}),
        make.loads({"load_id": 3, "loaded_at": after(hours=2), "status": "failed"}),
    ]
    job = feed_with_crashes(
        lambda: RestatementStream(warehouse, lambda: pages),
        "report_loads",
        batches,
        [2, None],
    )
    clicks_by_day = rows(warehouse.facts.read(), "day(date)", "clicks")
    assert clicks_by_day == [(26, 0), (27, 2), (28, 2), (29, 1)]
    assert rows(job.winners(), "day(date)", "load_id") == [
        (27, 2),
        (28, 2),
        (29, 1),
        (30, 1),
    ]
    assert warehouse.quarantine.read().count() == 1
