"""Executor-side code for calling platform APIs: pagination, retries and a Spark data source.

This module imports nothing else from the library and is pickled by value, so executors do not need
the package installed.
"""

from __future__ import annotations

import itertools
import json
import operator
import secrets
import sys
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import datasource

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ERROR_KEY = "error"
MAX_SKIPPED_ACCOUNTS_PER_TASK = 1_000
DAILY_PAGE_SCHEMA = "account_id string, day date, date_from date, date_to date, page_no int, payload string"

PageFetcher = Callable[[dict, int], tuple[str, int]]
"""Takes an extract's columns and a page number, and returns the payload and its record count."""

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.In: lambda value, choices: value in choices,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


class PageFetchError(OSError):
    """Raised when a platform returns no readable page, which would leave the result incomplete."""


@dataclass(frozen=True)
class RetryingPageClient:
    """Fetches an extract's pages, retrying on `OSError` with exponential backoff."""

    fetch: PageFetcher
    attempts: int = 3
    pause: float = 2.0

    def pages(self, extract: dict) -> Iterator[str]:
        """Yield payloads through the first short page. Exhausted retries yield an error payload."""
        for page_no in itertools.count():
            payload, record_count = self._ask(extract, page_no)
            yield payload
            if not extract["page_size"] or record_count < extract["page_size"]:
                return

    def _ask(self, extract: dict, page_no: int) -> tuple[str, int]:
        for attempt in itertools.count(1):
            try:
                return self.fetch(extract, page_no)
            except OSError as error:
                if attempt >= self.attempts:
                    return (
                        json.dumps({ERROR_KEY: f"{type(error).__name__}: {error}"}),
                        0,
                    )
                time.sleep(self.pause * 2 ** (attempt - 1))


@dataclass(frozen=True)
class RecordDateLocator:
    """Locates the date in a layout's records, looking up `name` in `headers` if there are any."""

    path: Sequence[str | int | None]
    headers: str | None
    name: str

    def split(
        self, payload: str, start: date, end: date
    ) -> Iterator[tuple[date | None, str]]:
        """Split a page by day, grouping records with invalid or out-of-range dates under None."""
        # Round-trip floats as marked strings to preserve their exact digits.
        marker = secrets.token_hex(8)
        page = json.loads(
            payload, parse_float=lambda number: f"{marker}{number}{marker}"
        )
        is_list = isinstance(page, list)
        records = page if is_list else page.get("rows") or []
        if not records and ERROR_KEY in page:
            raise ValueError("the page is an error reply")

        header_names = (
            [header["name"] for header in page[self.headers]] if self.headers else []
        )
        records_by_day = defaultdict(list)
        for record in records:
            day = self._day_of(record, header_names)
            records_by_day[day if day and start <= day <= end else None].append(record)
        for day, day_records in records_by_day.items():
            text = json.dumps(day_records if is_list else page | {"rows": day_records})
            yield day, text.replace(f'"{marker}', "").replace(f'{marker}"', "")

    def _day_of(self, value: object, header_names: list[str]) -> date | None:
        try:
            for key in self.path:
                value = value[header_names.index(self.name) if key is None else key]
            return date.fromisoformat(str(value))
        except (LookupError, TypeError, ValueError):
            return None


@dataclass
class _RequestState(datasource.InputPartition):
    account_id: str
    first: date
    last: date


@dataclass
class _SkipState(datasource.InputPartition):
    start: int


@dataclass
class DailyPageReader(datasource.DataSourceReader):
    """Reads a report as `DAILY_PAGE_SCHEMA` rows, with one task per account and date chunk.

    `request` holds the columns common to all extracts. Each account and day pruned by the pushed
    `filters` yields a placeholder row with a null `page_no`, which those filters then remove.
    """

    caller: RetryingPageClient
    finder: RecordDateLocator
    request: dict
    accounts: Sequence[str]
    days: Sequence[date]
    chunk_days: int
    filters: Sequence[datasource.Filter] = ()

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Store the filters and return them all so that Spark also applies them after the scan."""
        self.filters = list(filters)
        return filters

    def partitions(self) -> list[datasource.InputPartition]:
        chunks: list[tuple[date, date]] = []
        for day in _apply_filters(self.days, "day", self.filters):
            fits_last_chunk = chunks and (day - chunks[-1][0]).days < self.chunk_days
            chunks.append((chunks.pop()[0] if fits_last_chunk else day, day))
        accounts = _apply_filters(self.accounts, "account_id", self.filters)
        requests = (
            _RequestState(account, *chunk)
            for account, chunk in itertools.product(accounts, chunks)
        )
        return [
            *requests,
            *map(
                _SkipState, range(0, len(self.accounts), MAX_SKIPPED_ACCOUNTS_PER_TASK)
            ),
        ]

    def read(self, partition: datasource.InputPartition | None) -> Iterator[tuple]:
        if isinstance(partition, _RequestState):
            yield from self._pages(
                partition.account_id, partition.first, partition.last
            )
        if isinstance(partition, _SkipState):
            yield from self._spared(
                self.accounts[partition.start :][:MAX_SKIPPED_ACCOUNTS_PER_TASK]
            )

    def _spared(self, accounts: Sequence[str]) -> Iterator[tuple]:
        requested_accounts = set(_apply_filters(accounts, "account_id", self.filters))
        pruned_days = set(self.days).difference(
            _apply_filters(self.days, "day", self.filters)
        )
        for account_id in accounts:
            days = pruned_days if account_id in requested_accounts else self.days
            for day in (*days, None) if days else ():
                yield account_id, day, None, None, None, None

    def _pages(self, account_id: str, start: date, end: date) -> Iterator[tuple]:
        extract = self.request | {
            "account_id": account_id,
            "date_from": start,
            "date_to": end,
        }
        # A request's date range may span short gaps between the requested days.
        requested_days = {*self.days, None}
        for page_no, payload in enumerate(self.caller.pages(extract)):
            try:
                daily_pages = list(self.finder.split(payload, start, end))
            except (AttributeError, LookupError, TypeError, ValueError) as error:
                location = f"page {page_no} of {account_id} from {start} to {end}"
                raise PageFetchError(
                    f"{location} is unreadable: {payload!s:.200}"
                ) from error
            for day, day_payload in daily_pages:
                if day in requested_days:
                    yield account_id, day, start, end, page_no, day_payload

    def as_source(self, source_name: str) -> type[datasource.DataSource]:
        """Create a data source named `source_name` that copies this reader for each scan."""
        template = self

        class DailyPages(datasource.DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def schema(self) -> str:
                return DAILY_PAGE_SCHEMA

            def reader(self, schema) -> DailyPageReader:
                return replace(template)

        return DailyPages


def _apply_filters(
    values: Sequence, column: str, filters: Iterable[datasource.Filter]
) -> Sequence:
    """Return the values that satisfy the filters on `column`, ignoring unsupported filters."""
    for predicate in filters:
        is_negated = isinstance(predicate, datasource.Not)
        condition = predicate.child if is_negated else predicate
        if (op := _FILTER_OPERATORS.get(type(condition))) and condition.attribute == (
            column,
        ):
            values = [
                value for value in values if op(value, condition.value) != is_negated
            ]
    return values
