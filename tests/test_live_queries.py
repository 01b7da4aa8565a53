"""Tests for live platform queries through the Python API and the CLI."""

from dataclasses import replace

import pytest

from brandtally.choices import NoMatchError
from brandtally.cli import main
from brandtally.dates import DateRange
from brandtally.plans.metric_query import query_metrics
from brandtally.sources.layouts import LAYOUTS
from brandtally.sources.platform import Platform
from tests import platforms
from tests.payloads import search_page
from tests.support import TODAY, march, rows

REQUEST_COLUMNS = ("account_id", "date_from", "date_to")
LABELS = {"a": "Acme", "b": "Bolt", "c": None}


@pytest.fixture
def search(make, tmp_path):
    sites = (
        {"account_id": account_id, "label": label}
        for account_id, label in LABELS.items()
    )
    settings_df = make.settings(
        *sites, {"source": "ga4", "label": "Acme"}, source="gsc"
    )
    fetch = platforms.FakeSearchPlatform(tmp_path, down=(("pages", "b", TODAY),))
    return Platform(LAYOUTS["gsc"], fetch, settings_df, chunk_days=5, attempts=1)


def test_comparison_fetches_requested_brand_and_metrics_once_per_period(search):
    options = {"report": "queries", "date_from": march(29), "brand": "acme"}
    result = query_metrics(
        search, ["clicks", "ctr"], today=TODAY, compare="prev_week", **options
    )
    actual = rows(
        result.with_completeness(), "account_name", "clicks", "clicks_prev", "complete"
    )
    assert actual == [("Acme", 2 * (29 + 30), 2 * (22 + 23), True)]
    assert result.warning() is None
    fields = ["date", "query", "clicks", "impressions"]
    assert search.fetch.calls(*REQUEST_COLUMNS, "fields") == [
        ("a", 22, 23, fields),
        ("a", 29, 30, fields),
    ]


def test_account_filter_limits_requests_and_completeness_check(search):
    options = {"report": "pages", "date_from": TODAY, "filters": {"account_name": "c"}}
    result = query_metrics(search, ["position", "clicks"], today=TODAY, **options)
    assert rows(result.with_completeness()) == [("0.250", 60, True)]
    assert search.fetch.calls("account_id", "fields") == [
        ("c", ["date", "page", "clicks", "position"])
    ]


def test_overlapping_or_nearby_periods_return_each_requested_date_once(search):
    periods = [
        DateRange(march(start), march(end)) for start, end in ((1, 2), (2, 3), (5, 5))
    ]
    snapshot = search.snapshot("core", periods)
    assert rows(snapshot.checked.groupBy("date").count()) == [
        (march(n), 6) for n in (1, 2, 3, 5)
    ]
    assert search.fetch.calls(*REQUEST_COLUMNS) == [
        (account_id, 1, 5) for account_id in LABELS
    ]


def test_invalid_query_makes_no_api_calls(search):
    with pytest.raises(NoMatchError, match=r"\['Acme', 'Bolt', 'c'\]"):
        query_metrics(search, ["clicks"], today=TODAY, brand="nonesuch")
    with pytest.raises(ValueError, match="unknown report"):
        query_metrics(search, ["sessions"], today=TODAY, report="channels")
    assert search.fetch.calls() == []


def test_invalid_records_and_empty_accounts_are_reported(search, caplog):
    page = search_page((TODAY, 4), ("never", 1))

    def fetch(extract, _):
        return (page, 2) if extract["account_id"] == "a" else ("{}", 0)

    result = query_metrics(
        replace(search, fetch=fetch), ["clicks"], today=TODAY, date_from=TODAY
    )
    assert rows(result.rows) == [(4,)]
    assert "2 account(s) lack days" in result.warning()
    assert "gsc sent 1 bad records" in caplog.text


def test_cli_runs_backfill_heal_and_live_query_with_fetcher(
    search, make, warehouse, monkeypatch, capsys
):
    def run_cli(command, expected_exit_code):
        assert main([*common_args, *command.split()]) == expected_exit_code
        return "".join(capsys.readouterr())

    monkeypatch.setattr(platforms, "FETCHER", search.fetch, raising=False)
    common_args = [
        f"--tables={warehouse.path}",
        f"--warehouse={warehouse.path}",
        f"--today={TODAY}",
    ]
    query_command = "query account_name clicks --from 2025-03-28"
    warehouse.settings.load(search.settings)
    warehouse.facts.load(make.facts({"date": march(26)}, source="gsc"))
    assert "needs a --fetcher" in run_cli(f"{query_command} --live gsc", 2)

    common_args += ["--fetcher=tests.platforms:FETCHER", "--attempts=1"]
    assert "must be spare or stop" in run_cli("sync gsc --on-failure load", 2)
    assert "1 call(s) for pages failed" in run_cli("backfill gsc --from 2025-03-28", 1)
    assert run_cli(f"{query_command} --live gsc", 0) == run_cli(query_command, 0)

    search.fetch.calls()
    assert "no account has missing days" in run_cli("heal", 0)
    assert search.fetch.calls(*REQUEST_COLUMNS) == [("a", 27, 27)]
