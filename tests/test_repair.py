import json
from collections import Counter
from datetime import date

import pytest

from brandtally.plans import repair
from brandtally.plans.repair import OVERFLOW_ROW, DUPLICATE_ROW, repair_facts
from brandtally.storage.published import PublishedTable
from tests.support import TODAY, rows

OVERFLOW = {"device": "(other)"}


def test_removed_rows_are_quarantined_unchanged(warehouse, make, tmp_path, monkeypatch):
    monkeypatch.setattr(repair, "COPIES_PER_TASK", 2)
    channel = {"report": "channels", "extras": '{"channel":"Email"}'}
    records = [
        *3 * [{}],
        *2 * [{"report": "core"}],
        *2 * [{"account_id": "b"}],
        *2 * [channel | {"extras": '{"channel":"(other)"}'}],
        channel,
        channel | {"extras": '{"channel": "Email"}'},
        {"source": "meta_ads", "campaign": "(other)"},
    ]
    defaults = {
        "date": TODAY,
        "source": "ga4",
        "account_id": "a",
        "sessions": 5,
        "extras": "{}",
    }
    original_df = make.table("daily_facts", records, **defaults)
    table = PublishedTable(make.spark, str(tmp_path / "facts"), original_df.schema)
    table.overwrite(original_df)

    result = repair_facts(table, warehouse.quarantine, "first")
    removed = warehouse.quarantine.read().collect()
    assert Counter(row.reject_reason for row in removed) == {
        OVERFLOW_ROW: 2,
        DUPLICATE_ROW: 5,
    }
    restored = [
        tuple((json.loads(row.raw) | {"date": TODAY}).values()) for row in removed
    ]
    assert Counter(restored + rows(table.read())) == Counter(rows(original_df))
    assert rows(result.check.findings, "report", "report_total") == [("channels", 10)]
    assert repair_facts(table, warehouse.quarantine, "second").removed.isEmpty()


def test_warehouse_repair_is_atomic(warehouse, make, monkeypatch):
    extras = [{"device": "tv", "country": "x"}, {"country": "x", "device": "tv"}]
    breakdown = (
        {"report": "audience", "extras": fields} for fields in [*extras, OVERFLOW]
    )
    warehouse.facts.load(
        make.facts({}, *breakdown, *2 * [{"source": "a b"}], sessions=5)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.quarantine, "keep", lambda *_: 1 / 0)
        repair_facts(warehouse.facts, warehouse.quarantine, "repair")
    assert warehouse.facts.read().count() == 6

    assert repair_facts(warehouse.facts, warehouse.quarantine, "repair").check.passed
    remaining = rows(warehouse.facts.read(), "source", "report")
    assert remaining == [("a b", "core"), ("ga4", "audience"), ("ga4", "core")]


def test_only_affected_month_partitions_are_rewritten(warehouse, make):
    clean, duplicate, overflow = ({"date": date(2025, month, 9)} for month in (1, 2, 3))
    facts = warehouse.facts
    records = (
        clean,
        clean | {"clicks": 1},
        duplicate,
        overflow | {"campaign": "(other)"},
    )
    facts.load(make.facts(*records))
    facts.add(make.facts(duplicate))

    result = repair_facts(facts, warehouse.quarantine, "first")
    removed = rows(result.removed, "month(date)", "reject_reason")
    assert removed == [(2, DUPLICATE_ROW), (3, OVERFLOW_ROW)]
    assert rows(facts.read(), "month(date)") == [(1,), (1,), (2,)]
    repaired_paths = facts.files.folders()
    (unchanged_path,) = set(repaired_paths) & set(facts.files.folders(release=1))
    assert unchanged_path.endswith("month=2025-01-01")

    assert repair_facts(facts, warehouse.quarantine, "second").removed.isEmpty()
    assert facts.files.folders() == repaired_paths


def test_hash_collision_does_not_remove_distinct_rows(warehouse, make):
    # Spark's hash skips nulls, so these rows collide even though different columns are set.
    warehouse.facts.load(make.facts({"clicks": 1}, {"sessions": 1}))
    assert repair_facts(
        warehouse.facts, warehouse.quarantine, "repair"
    ).removed.isEmpty()
    assert warehouse.facts.read().count() == 2
