"""Test that writes scoped to a few accounts or days do not rewrite other accounts' files."""

import re
from datetime import date

import pytest

from brandtally.dates import DateRange
from brandtally.operators.coverage import account_history
from brandtally.plans.healing import heal_gaps
from brandtally.storage.fact_table import Slice
from brandtally.storage.published import ConflictingWrite
from tests.payloads import search_page
from tests.support import TODAY, march, get_physical_plan, rows, session_settings

FEBRUARY = date(2025, 2, 10)


@pytest.fixture
def facts(warehouse, make):
    """Load one February day and two March days for account a, and one March day for account b."""
    initial_rows = {"date": FEBRUARY}, {"date": march(1)}, {}, {"account_id": "b"}
    warehouse.facts.load(make.facts(*initial_rows, clicks=1))
    return warehouse.facts


def rewritten_months(facts):
    """Return the months whose files from release 1 are not referenced by the latest release."""
    replaced_folders = set(facts.files.folders(release=1)) - set(facts.files.folders())
    return sorted(folder.rpartition("month=")[2] for folder in replaced_folders)


def test_appended_rows_are_read_with_their_month_and_compacted_on_restatement(
    facts, make
):
    facts.add(
        make.facts({"date": march(3), "extras": {"page": "/", "note": "x"}}, clicks=3)
    )
    facts.add(make.facts({"date": march(2)}, {"date": march(31)}, clicks=2))
    assert rewritten_months(facts) == [] and len(facts.files.partitions()) == 3

    early_march = DateRange(march(1), march(3))
    expected = [(1, 1, {}), (2, 2, {}), (3, 3, {"page": "/", "note": "x"})]
    assert (
        rows(facts.read(dates=early_march), "day(date)", "clicks", "extras") == expected
    )
    assert rows(
        facts.coverage().filter("account_id = 'a'"), "month(month)", "row_count"
    ) == [
        (2, 1),
        (3, 5),
    ]
    assert rows(account_history(facts.coverage())) == rows(
        account_history(facts.read())
    )

    facts.clear(Slice("ga4", "core", DateRange(march(2), march(2))))
    assert len(facts.files.partitions()) == 2
    assert (
        rows(facts.read(dates=early_march), "day(date)", "clicks", "extras")
        == expected[::2]
    )
    assert facts.read().count() == 6


def test_replace_accounts_rewrites_only_months_containing_those_accounts(facts, make):
    def replace_account(account_id, *days):
        new_facts = make.facts(
            *({"date": day} for day in days), account_id=account_id, clicks=2
        )
        accounts = make.settings({"account_id": account_id})
        facts.replace_accounts("ga4", accounts, DateRange(FEBRUARY, TODAY), new_facts)

    replace_account("new", FEBRUARY, march(4))
    replace_account("new", march(5))
    assert rewritten_months(facts) == []
    replace_account("b", FEBRUARY)
    assert rewritten_months(facts) == ["2025-03-01"]
    assert rows(facts.read(), "account_id", "date", "clicks") == [
        *(("a", day, 1) for day in (FEBRUARY, march(1), TODAY)),
        ("b", FEBRUARY, 2),
        ("new", march(5), 2),
    ]


def test_append_conflicts_if_month_changed_since_gap_detection(facts, make):
    missing_facts = make.facts({"date": march(2)})
    facts.replace([Slice("ga4", "core", DateRange(march(2), march(2)))], missing_facts)
    with pytest.raises(ConflictingWrite):
        facts.add(missing_facts, missing_in=1)
    assert facts.add(make.facts({"date": date(2025, 2, 11)}), missing_in=1) == 3
    assert facts.add(make.facts(), missing_in=1) == 3


def test_gap_backfill_does_not_duplicate_rows_from_concurrent_sync(warehouse, make):
    def fetch_with_concurrent_sync(_):
        synced_facts = make.facts({"date": march(2)}, source="gsc", clicks=5)
        warehouse.facts.replace(
            [Slice("gsc", "core", DateRange(march(2), march(2)))], synced_facts
        )
        return make.pages({"payload": search_page((march(2), 5))})

    warehouse.facts.load(
        make.facts({"date": march(1)}, {"date": march(3)}, source="gsc")
    )
    result = heal_gaps(
        warehouse,
        fetch_with_concurrent_sync,
        make.settings({"source": "gsc"}),
        make.loads({}),
    )
    (run,) = result.runs
    assert run.status == "error" and run.error_message.startswith("ConflictingWrite")
    assert rows(warehouse.facts.read(), "day(date)", "clicks") == [
        (1, None),
        (2, 5),
        (3, None),
    ]


def test_restatement_pushes_down_filter_excluding_replaced_dates(
    spark, facts, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        facts, "_publish", lambda retained_df, *_: written_dfs.append(retained_df)
    )
    facts.clear(Slice("ga4", "core", DateRange(march(2), TODAY)))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        pushed_filters = re.search(
            r"PushedFilters: \[(.*?)\]", get_physical_plan(*written_dfs)
        )[1]
    assert (
        "Or(LessThan(date,2025-03-02),GreaterThan(date,2025-03-30))" in pushed_filters
    )
