import json

import pytest

from brandtally.dates import DateRange
from brandtally.operators import accounts
from brandtally.sources.directory import listed_accounts
from tests.support import TODAY, after, march, rows

ACCOUNT_LIST_SCHEMA = (
    "login string, source string, account_id string, name string, parent string"
)


def test_flattens_ga4_and_gsc_account_listings(make):
    # Synthetic listings; one payload is deliberately truncated.
    entries = [
        {"property": "properties/1", "displayName": "Shop"},
        {"property": "2"},
        {},
    ]
    summary = {"displayName": "Group", "propertySummaries": entries}
    ga4_json = json.dumps({"accountSummaries": [summary]})
    gsc_json = json.dumps(
        {"siteEntry": [{"siteUrl": "https://a.example/"}, {"permissionLevel": "x"}]}
    )
    listings = [
        {"payload": text}
        for text in (ga4_json, ga4_json, ga4_json[:-5], gsc_json, None)
    ]
    listings.append({"source": "gsc", "payload": gsc_json})
    pages = make.table(
        "directory_pages", listings, listing_id=int, login="me", source="ga4"
    )
    assert rows(listed_accounts(pages)) == [
        ("me", "ga4", "1", "Shop", "Group"),
        ("me", "ga4", "2", "", "Group"),
        ("me", "gsc", "https://a.example/", "https://a.example/", ""),
    ]


def test_duplicate_name_requires_same_login_parent_and_exact_name(make):
    entries = [{}, {}, {"name": "shop"}, {"parent": "Other"}, {"login": "you"}]
    defaults = {"login": "me", "source": "ga4", "name": "Shop", "parent": "Group"}
    listed = make.table(ACCOUNT_LIST_SCHEMA, entries, account_id=str, **defaults)
    events = make.events(
        {"account_id": "1"}, {"account_id": "2", "ts": after(hours=12)}
    )
    settings = make.settings({"account_id": "2"}, {"account_id": "3", "source": "gsc"})
    result = accounts.discover_accounts(
        listed, settings, events, DateRange(march(1), TODAY)
    )
    assert rows(
        result, "account_id", "duplicate_name", "configured", "active_recently"
    ) == [
        ("1", True, False, True),
        ("2", True, True, False),
        *((account_id, False, False, None) for account_id in "345"),
    ]


def test_requests_apply_in_order_and_atomically(make):
    visible = [
        ("default", "1"),
        ("default", "2"),
        ("team", "2"),
        ("team", "3"),
        ("team", "4"),
    ]
    listed = make.table(
        ACCOUNT_LIST_SCHEMA,
        [{"login": login, "account_id": n, "name": login} for login, n in visible],
        source="ga4",
    )
    requests = make.table(
        "account_requests",
        [
            {
                "login": "team",
                "account_ids": ["2", "3", "3"],
                "requested_at": after(hours=1),
            },
            {"login": "team", "account_ids": ["2", "1"]},
            {"login": "default", "account_ids": ["1", "2"]},
            {"login": "team", "account_ids": ["4", None]},
            {"login": "team", "account_ids": []},
        ],
        request_id=int,
        requested_at=after(),
        source="ga4",
    )
    settings = make.settings({"account_id": "1", "label": "Kept", "owner": "first"})
    decisions = accounts.evaluate_requests(requests, listed, settings)
    assert rows(decisions, "request_id", "account_id", "outcome") == [
        (1, "2", "skipped"),
        (1, "3", "added"),
        (2, "1", "rejected"),
        (2, "2", "rejected"),
        (3, "1", "skipped"),
        (3, "2", "added"),
        (4, "4", "rejected"),
        (4, None, "rejected"),
    ]
    merged = accounts.merge_accounts(settings, decisions)
    assert rows(merged, "account_id", "label", "owner") == [
        ("1", "Kept", "first"),
        ("2", "default", None),
        ("3", "team", "team"),
    ]
    assert (
        accounts.evaluate_requests(requests, listed, merged)
        .filter("outcome = 'added'")
        .isEmpty()
    )


@pytest.fixture
def tracked(make):
    labels = {
        "1": "Café Acme",
        "2": "Acme Two",
        "birch.example": None,
        "cedar.example": "",
    }
    return make.settings(
        *({"account_id": key, "label": label} for key, label in labels.items())
    )


def test_search_distinguishes_unique_ambiguous_and_missing_matches(tracked):
    result = accounts.search_accounts(
        tracked, ["CAFÉ", "acme", ".example", "cafe"], ["ga4"]
    )
    assert rows(result, "term", "account_id", "match_count", "resolved") == [
        (".example", "birch.example", 1, True),
        ("CAFÉ", "1", 1, True),
        ("acme", "1", 2, False),
        ("acme", "2", 2, False),
        ("cafe", None, 0, False),
    ]


def test_resolve_account_prefers_explicit_id_and_requires_unique_brand(tracked):
    assert accounts.resolve_account(tracked, "ga4", "9", brand="café") == "9"
    assert accounts.resolve_account(tracked, "ga4", brand="café") == "1"
    for brand, message in [("acme", "several"), ("oak", "none"), (None, "either")]:
        with pytest.raises(ValueError, match=message):
            accounts.resolve_account(tracked, "ga4", brand=brand)


def test_relabel_applies_current_account_names(make):
    sources = ["ga4", "google_ads", "gsc", "meta_ads", "other", "youtube"]
    facts = make.facts(*({"source": s, "account_id": n} for s in sources for n in "ab"))
    settings = make.settings(
        *({"source": source, "label": " New "} for source in sources)
    )
    renamed = accounts.relabel_accounts(facts, settings)
    assert renamed.columns == facts.columns
    names = [name for *_, name in rows(renamed, "account_id", "source", "account_name")]
    assert names[:6] == [*5 * [" New "], "YouTube a"]
    assert names[6:] == ["GA4 b", "Google Ads b", "b", "Meta b", "Acme", "YouTube b"]


def test_finds_mismatches_between_settings_and_data(make):
    mismatches = accounts.find_tracking_mismatches(
        make.settings({"account_id": "fine"}, {"account_id": "new"}),
        make.facts({"account_id": "fine"}, {"account_id": "old"}),
        make.events({"account_id": "fine"}, {"account_id": "new"}),
        make.impressions({"account_id": "fine"}),
    )
    assert rows(mismatches) == [
        ("ga4", "new", "never_loaded", None, TODAY),
        ("ga4", "old", "no_longer_tracked", TODAY, None),
        ("gsc", "fine", "untracked_traffic", None, TODAY),
    ]
