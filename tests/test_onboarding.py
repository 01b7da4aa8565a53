import pytest

from brandtally.dates import DateRange
from brandtally.plans.loading import RunFailedError
from brandtally.plans.onboarding import add_accounts, load_new_accounts
from brandtally.plans.sync import sync_source
from brandtally.sources.feeds import PageFeed
from brandtally.storage.warehouse import Warehouse
from tests.payloads import search_page
from tests.support import NOON, TODAY, after, march, rows

LATE_MARCH = DateRange(march(20), TODAY)


@pytest.fixture
def request_accounts(warehouse, make):
    warehouse.settings.load(make.settings({"account_id": "old", "label": "Old"}))
    properties = [{"name": ""}, {"account_id": "idle"}, {"account_id": "old"}]
    available = make.table(
        "login string, source string, account_id string, name string",
        [*properties, {"source": "gsc", "name": "Site"}],
        login="team",
        source="ga4",
        account_id="a",
    )
    requests = [
        {"account_ids": ["a", "idle", "old"]},
        {"account_ids": ["a"], "source": "gsc"},
        {"account_ids": ["a", "unseen"]},
    ]
    defaults = {
        "request_id": int,
        "requested_at": NOON,
        "login": "team",
        "source": "ga4",
    }
    return lambda: add_accounts(
        warehouse, make.table("account_requests", requests, **defaults), available
    )


def test_next_sync_uses_new_account_label(warehouse, make, request_accounts):
    request_accounts()
    assert rows(warehouse.quarantine.read(), "origin") == [("request 3",)]
    reopened = Warehouse(warehouse.spark, warehouse.path)
    pages = make.pages({"payload": search_page((TODAY, 1))})
    sync_source(
        reopened,
        PageFeed(make.loads({}), pages, reopened.settings.read()),
        "gsc",
        TODAY,
    )
    assert rows(reopened.facts.read(), "account_name") == [("Site",)]


def test_backfill_overwrites_only_new_accounts_in_range_and_resumes_after_failure(
    warehouse, make, request_accounts
):
    retained = [
        {"account_id": "old"},
        {"date": march(19)},
        {"source": "meta_ads"},
        {"source": "a b"},
    ]
    replaced = [{"report": None}, {"report": "Odd one"}, {"account_id": "idle"}]
    warehouse.facts.load(make.facts(*retained, *replaced))
    events = make.events({}, {"account_id": "old"}, {"ts": after(days=-20)})

    def onboard(impressions):
        request_accounts()
        return load_new_accounts(warehouse, events, impressions, LATE_MARCH)

    with pytest.raises(RunFailedError):
        onboard(make.impressions({}).drop("clicked"))
    assert [run.source for run in onboard(make.impressions({"query": "q"}))] == ["gsc"]
    state = warehouse.facts.release, rows(warehouse.settings.read())
    assert onboard(make.impressions({})) == []
    assert (warehouse.facts.release, rows(warehouse.settings.read())) == state

    facts = warehouse.facts.read()
    assert rows(
        facts.groupBy("source", "account_id", "account_name", "date").count()
    ) == [
        ("a b", "a", "Acme", TODAY, 1),
        ("ga4", "a", "Acme", march(19), 1),
        ("ga4", "a", "GA4 a", TODAY, 8),
        ("ga4", "old", "Acme", TODAY, 1),
        ("gsc", "a", "Site", TODAY, 5),
        ("meta_ads", "a", "Acme", TODAY, 1),
    ]
    assert rows(facts.filter("report = 'visitors'"), "extras.visitor_type") == [
        ("returning",)
    ]
    assert rows(warehouse.runs.read(), "source", "status", "rows_written") == [
        ("ga4", "success", 8),
        ("gsc", "error", 0),
        ("gsc", "success", 5),
    ]
