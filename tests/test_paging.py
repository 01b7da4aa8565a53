import json

import pytest

from brandtally.queries import ingestion
from brandtally.sources.layouts import LAYOUTS
from brandtally.sources.pages import validate_pages
from brandtally.sources.paging import fetched_pages, landed_pages, read_extracts
from brandtally.storage.published import PublishedTable
from tests.payloads import search_page
from tests.support import TODAY, rows

FULL = search_page((TODAY, 1), ("not a day", 2))
SHORT = search_page((TODAY, 3))
# Synthetic payload, deliberately truncated.
TRUNCATED_PAGE = FULL[:20]

# Account ID -> (payloads by page number, expected (pages read, records read, finished)).
CASES = {
    "short": ({0: FULL, 1: SHORT, 2: FULL}, (2, 3, True)),
    "exactly full": ({0: FULL, 1: "{}"}, (2, 2, True)),
    "no last page": ({0: FULL, 1: FULL}, (2, 4, False)),
    "hole": ({0: FULL, 2: SHORT}, (1, 2, False)),
    "broken": ({0: FULL, 1: TRUNCATED_PAGE, 2: SHORT}, (1, 2, False)),
    "no first page": ({-1: SHORT, 1: SHORT}, (0, 0, False)),
    "nothing": ({}, (0, 0, False)),
}


@pytest.fixture
def extracted(make):
    def run(page_size):
        settings = make.settings(
            *({"account_id": name} for name in CASES), source="gsc"
        )
        loads = make.loads({"page_size": page_size}, {"status": "failed"})
        pages = [
            {"account_id": name, "page_no": page_no, "payload": payload}
            for name, (payloads, _) in CASES.items()
            for page_no, payload in payloads.items()
        ]
        pages_df = make.pages(
            *pages, *pages, {"account_id": "untracked", "payload": SHORT}
        )
        return read_extracts(loads, settings, landed_pages(pages_df))

    return run


def test_pagination_stops_at_first_non_full_page(extracted):
    result = extracted(page_size=2)
    assert rows(result.progress) == sorted(
        (1, name, *stats) for name, (_, stats) in CASES.items()
    )
    counts_df = result.records(LAYOUTS["gsc"]).groupBy("load_id", "account_id").count()
    assert rows(counts_df) == sorted(
        (1, name, n) for name, (_, (_, n, _)) in CASES.items() if n
    )


def test_unpaginated_source_stops_after_one_page(extracted):
    progress = extracted(page_size=None).progress
    assert rows(progress, "account_id", "pages_read", "finished") == sorted(
        (name, int(0 in pages), 0 in pages) for name, (pages, _) in CASES.items()
    )


def test_fetched_pages_are_retried_and_ready_to_load(make):
    failed_once = set()

    def fetch(extract, page_no):
        """Simulate an API with five records per account; each page's first request fails."""
        request_key = (extract["account_id"], page_no)
        if request_key not in failed_once or request_key == ("down", 1):
            failed_once.add(request_key)
            raise ConnectionError("try later")
        clicks = range(5)[page_no * extract["page_size"] :][: extract["page_size"]]
        records = [{"keys": [str(extract["date_to"])], "clicks": n} for n in clicks]
        return json.dumps({"rows": records}), len(records)

    settings = make.settings({"account_id": "up"}, {"account_id": "down"}, source="gsc")
    result = read_extracts(
        make.loads({"page_size": 2}), settings, fetched_pages(fetch, pause=0)
    )
    assert rows(result.progress) == [(1, "down", 1, 2, False), (1, "up", 3, 5, True)]
    loaded = (
        validate_pages(result.pages, LAYOUTS["gsc"]).groupBy("account_id").sum("clicks")
    )
    assert rows(loaded) == [("down", 1), ("up", 10)]


@pytest.mark.parametrize("source", ["ga4", "gsc"])
def test_error_response_leaves_extract_unfinished(make, source):
    pages = landed_pages(make.pages({"payload": '{"error":{"code":429}}'}))
    result = read_extracts(
        make.loads({"source": source}), make.settings({"source": source}), pages
    )
    assert rows(result.progress) == [(1, "a", 0, 0, False)]


def test_written_record_counts_match_reported_progress(spark, tables, tmp_path):
    progress = ingestion.paged_extract(spark, tables.folder, str(tmp_path)).filter(
        "records > 0"
    )
    written = PublishedTable(
        spark, str(tmp_path), "load_id bigint, account_id string"
    ).read()
    reported = rows(progress, "load_id", "account_id", "records")
    assert (
        reported and rows(written.groupBy("load_id", "account_id").count()) == reported
    )
