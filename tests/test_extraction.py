"""Test syncs and gap backfills from a page supplier: failed calls are logged without data loss."""

from datetime import date

import pytest

from brandtally.plans.healing import heal_gaps
from brandtally.plans.sync import sync_source
from brandtally.sources.extraction import MISSING_PAGE
from brandtally.sources.feeds import ExtractFeed
from brandtally.sources.pages import UNREADABLE_PAGE
from brandtally.sources.paging import fetched_pages, landed_pages
from brandtally.storage.warehouse import Warehouse
from tests.payloads import search_page
from tests.platforms import FakeSearchPlatform
from tests.support import TODAY, after, march, rows

FULL = search_page((TODAY, 1), ("not a day", 2))
SHORT = search_page((TODAY, 3))
ERROR_REPLY = '{"error":{"code":429}}'
PAGES = {
    "whole": {0: FULL, 1: SHORT, 2: SHORT, -1: SHORT},
    "emptied": {0: "{}"},
    "hole": {0: FULL, 2: SHORT},
    "refused": {0: ERROR_REPLY},
    "silent": {},
}


def power_cut(*_, **__):
    raise KeyboardInterrupt


def test_rerun_after_interrupt_keeps_old_rows_only_for_failed_accounts(
    make, warehouse, monkeypatch
):
    existing = [{"account_id": name} for name in (*PAGES, "untracked")]
    existing.append({"account_id": "whole", "date": date(2025, 2, 27)})
    warehouse.facts.load(make.facts(*existing, source="gsc", clicks=99))
    pages = [
        {"account_id": name, "page_no": page_no, "payload": payload}
        for name, payloads in (PAGES | {"untracked": {0: SHORT}}).items()
        for page_no, payload in payloads.items()
    ]
    settings = make.settings(*({"account_id": name} for name in PAGES), source="gsc")
    loads = make.loads({"page_size": 2})
    feed = ExtractFeed(landed_pages(make.pages(*pages, *pages)), settings, loads)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse.runs, "finish", power_cut)
        sync_source(warehouse, feed, "gsc", TODAY)
    run = sync_source(Warehouse(make.spark, warehouse.path), feed, "gsc", TODAY).run

    assert rows(warehouse.facts.read(), "account_id", "clicks") == [
        *((name, 99) for name in ("hole", "refused", "silent")),
        *(("whole", clicks) for clicks in (1, 3, 99)),
    ]
    assert (run.status, run.reports, run.rows_written) == ("error", ("core",), 2)
    assert run.error_message.startswith(
        "3 call(s) for core failed, such as page 1 of hole"
    )
    assert rows(
        warehouse.extracts.failed_calls(run.id), "account_id", "page_no", "failure"
    ) == [
        ("hole", 1, MISSING_PAGE),
        ("refused", 0, UNREADABLE_PAGE),
        ("silent", 0, MISSING_PAGE),
    ]
    quarantined = rows(
        warehouse.quarantine.read().filter(f"delivery = 'run-{run.id}'"), "raw"
    )
    assert len(quarantined) == run.rows_rejected == 3 and (ERROR_REPLY,) in quarantined


@pytest.mark.parametrize(
    ("stop_at_failure", "restated"),
    [
        (False, ["core a", "core b", "pages a", "pages b", "queries a"]),
        (True, ["core a", "core b"]),
    ],
)
def test_live_sync_fetches_in_date_chunks(
    make, warehouse, tmp_path, stop_at_failure, restated
):
    reports = ["core", "queries", "pages"]
    existing = (
        {"report": report, "account_id": name} for report in reports for name in "ab"
    )
    warehouse.facts.load(make.facts(*existing, source="gsc"))
    platform = FakeSearchPlatform(tmp_path, down=(("queries", "b", march(26)),))
    settings = make.settings({}, {"account_id": "b"}, source="gsc")
    supplier = fetched_pages(platform, attempts=1)
    feed = ExtractFeed(
        supplier, settings, stop_at_failure=stop_at_failure, chunk_days=3
    )
    run = sync_source(warehouse, feed, "gsc", TODAY, window_days=4, reports=reports).run

    metrics = ["clicks", "impressions", "ctr", "position"]
    assert platform.calls("report", "account_id", "date_from", "date_to", "fields") == [
        (report, name, *days, ["date", *dimensions, *metrics])
        for report, dimensions in (
            ("core", []),
            ("pages", ["page"]),
            ("queries", ["query"]),
        )
        for name in "ab"
        for days in ((26, 28), (29, 30))
    ]
    row_counts = rows(warehouse.facts.read().groupBy("report", "account_id").count())
    assert row_counts == [
        (report, name, 10 if f"{report} {name}" in restated else 1)
        for report in sorted(reports)
        for name in "ab"
    ]
    assert (run.status, run.rows_written) == ("error", 10 * len(restated))
    failed_calls = warehouse.extracts.failed_calls()
    assert rows(failed_calls, "report", "account_id", "date_to") == [
        ("queries", "b", march(28))
    ]
    assert "TimeoutError: no reply" in warehouse.quarantine.read().first().raw


def seed_history(make, warehouse, **days):
    records = (
        {"account_id": name, "date": march(day)} for name in days for day in days[name]
    )
    warehouse.facts.load(make.facts(*records, source="gsc", clicks=0))


def test_backfills_only_gaps_from_latest_complete_load(make, warehouse):
    def recording_supplier(extracts):
        requested.append(rows(extracts, "load_id", "account_id"))
        return pages

    seed_history(make, warehouse, a=[1, 5], b=[1, 3], whole=[1, 2], untracked=[1, 3])
    payload = search_page(
        *((march(day), 1) for day in (1, 2, 2, 3, 4, 5, 6)), ("never", 1)
    )
    pages = make.pages(
        *(
            {"account_id": name, "payload": payload}
            for name in ("a", "b", "whole", "untracked")
        ),
        {"load_id": 2, "payload": search_page((march(2), 20))},
        {"load_id": 2, "account_id": "b", "payload": ERROR_REPLY},
    )
    newer_load = {"loaded_at": after(hours=1), "date_to": march(3)}
    ineligible_loads = (
        {"date_from": march(5)},
        {"status": "failed"},
        {"report": "pages"},
    )
    loads = make.loads({}, newer_load, *ineligible_loads)
    settings = make.settings(
        *({"account_id": n} for n in ("a", "b", "whole")), source="gsc"
    )

    requested = []
    result = heal_gaps(warehouse, recording_supplier, settings, loads)
    assert requested == [[(1, "a"), (1, "b"), (2, "a"), (2, "b")]]
    assert rows(result.by_account(["clicks"]).drop("source")) == [
        ("a", 3, 1, 2, 21),
        ("b", 1, 0, 2, 2),
        ("untracked", 1, 1, 0, None),
    ]
    assert rows(result.after, "account_id", "day(date)") == [("a", 3), ("untracked", 2)]
    (run,) = result.runs
    assert (run.date_from, run.date_to, run.status) == (march(2), march(4), "error")
    assert (run.rows_written, run.rows_rejected) == (4, 3)

    release = warehouse.facts.release
    (rerun,) = heal_gaps(warehouse, recording_supplier, settings, loads).runs
    assert (rerun.status, rerun.rows_written, warehouse.facts.release) == (
        "success",
        0,
        release,
    )
    assert warehouse.facts.read().filter("clicks = 0").count() == 8


def test_live_backfill_fetches_only_chunks_with_gaps(make, warehouse, tmp_path):
    seed_history(
        make, warehouse, a=[day for day in range(1, 31) if day not in (3, 4, 28)], b=[9]
    )
    platform = FakeSearchPlatform(tmp_path)
    settings = make.settings({}, {"account_id": "b"}, source="gsc")
    result = heal_gaps(warehouse, fetched_pages(platform), settings, chunk_days=5)
    assert platform.calls("account_id", "date_from", "date_to") == [
        ("a", 3, 7),
        ("a", 28, 28),
    ]
    assert rows(result.by_account(["clicks"])) == [("gsc", "a", 3, 0, 6, 70)]


def test_supplier_error_is_logged_and_leaves_facts_unchanged(make, warehouse):
    def failing_supplier(_):
        raise PermissionError("sign-in expired")

    seed_history(make, warehouse, a=[1, 3])
    result = heal_gaps(warehouse, failing_supplier, make.settings({"source": "gsc"}))
    assert rows(warehouse.runs.read(), "job", "error_message") == [
        ("healing", "PermissionError: sign-in expired")
    ]
    assert rows(result.by_account()) == [("gsc", "a", 1, 1, 0)]
