"""Read each account's paginated report and distinguish complete extracts from failed ones.

An *extract* is one account's portion of one load. It is complete at the first page with fewer than
`page_size` records. It fails if a required page is missing or unreadable; later pages are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    from_json,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from brandtally.functions.aggregates import total
from brandtally.operators.skew import join_lookup
from brandtally.runtime import checkpoint, union_by_name, bind_once
from brandtally.sources.calls import RetryingPageClient, PageFetcher
from brandtally.sources.layouts import LAYOUTS, PageLayout
from brandtally.sources.pages import PAGE_KEY, complete_loads, explode_records
from brandtally.storage.published import publish

EXTRACT_KEY = ("load_id", "account_id")

PageSupplier = Callable[[DataFrame], DataFrame]
"""Maps extracts to their pages, with columns `load_id`, `account_id`, `page_no` and `payload`.

An extract has `load_id`, `source`, `report`, `account_id`, `date_from`, `date_to`, `page_size`, and
the platform-native names of the requested `fields`.
"""


def landed_pages(pages_df: DataFrame) -> PageSupplier:
    """Return a supplier that reads pages from an existing table, scanning only requested loads."""

    def get_pages(extracts_df: DataFrame) -> DataFrame:
        requested_loads = extracts_df.select("load_id").distinct().collect()
        return pages_df.filter(
            col("load_id").isin([load_id for (load_id,) in requested_loads])
        )

    return get_pages


def fetched_pages(
    fetch: PageFetcher, attempts: int = 3, pause: float = 2.0
) -> PageSupplier:
    """Return a supplier that fetches extracts from a platform API in parallel on the executors.

    A request that exhausts its retries yields an error response, which fails only that extract.
    Responses are checkpointed to the shared folder immediately, so later steps never refetch them.
    """
    client = RetryingPageClient(fetch, attempts, pause)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for extract in chain.from_iterable(batch.to_pylist() for batch in batches):
            for page_no, payload in enumerate(client.pages(extract)):
                yield pa.record_batch(
                    {
                        "load_id": pa.array([extract["load_id"]], pa.int64()),
                        "account_id": pa.array([extract["account_id"]], pa.string()),
                        "page_no": pa.array([page_no], pa.int32()),
                        "payload": pa.array([payload], pa.string()),
                    }
                )

    def get_pages(extracts_df: DataFrame) -> DataFrame:
        num_partitions = extracts_df.sparkSession.sparkContext.defaultParallelism
        schema = "load_id bigint, account_id string, page_no int, payload string"
        return checkpoint(
            extracts_df.repartition(num_partitions, *EXTRACT_KEY).mapInArrow(
                fetch_partition, schema
            )
        )

    return get_pages


@dataclass(frozen=True)
class PagedExtracts:
    """One `progress` row per extract, plus the `pages` read, ready for `validate_pages`."""

    progress: DataFrame
    pages: DataFrame

    def records(self, layout: PageLayout) -> DataFrame:
        """Return one source's records as unvalidated strings, with their load and account IDs."""
        pages_df = self.pages.filter(col("source") == layout.source.name)
        fields = (value.alias(name) for name, value in layout.fields().items())
        return explode_records(pages_df, layout).select(
            *PAGE_KEY, "record_no", "report", *fields
        )

    def deliver(
        self, path: str, layouts: Mapping[str, PageLayout] = LAYOUTS
    ) -> DataFrame:
        """Publish the `records` of all sources as one table at `path` and return that table."""
        checkpointed = replace(self, pages=checkpoint(self.pages))
        record_dfs = (
            checkpointed.records(layout).withColumn("source", lit(name))
            for name, layout in layouts.items()
        )
        return publish(union_by_name(*record_dfs), path, ["source"])


def read_extracts(
    loads_df: DataFrame,
    settings_df: DataFrame,
    supplier: PageSupplier,
    layouts: Mapping[str, PageLayout] = LAYOUTS,
) -> PagedExtracts:
    """Read the pages of every complete load and tracked account, from page 0 to the last page.

    Records are counted map-side, and the last page is derived from those counts alone. This avoids
    shuffling payloads for that step and spreads an account with many pages across multiple tasks.
    """
    manifests_df = complete_loads(loads_df).drop("loaded_at", "status")
    accounts_df = settings_df.select("source", "account_id")
    extracts_df = join_lookup(
        accounts_df, manifests_df, ["source"], ["account_id"], "inner"
    )
    raw_pages_df = supplier(with_requested_fields(extracts_df, layouts)).filter(
        "page_no >= 0"
    )
    pages_df = join_lookup(
        raw_pages_df, manifests_df, ["load_id"], ["account_id", "page_no"], "inner"
    )
    raw_lengths_df = pages_df.select(
        *PAGE_KEY, "page_size", _page_record_count(layouts).alias("length")
    )
    lengths_df = checkpoint(raw_lengths_df.distinct())

    extract_keys_df = extracts_df.select(*EXTRACT_KEY)
    last_pages_df = find_last_pages(lengths_df).join(
        extract_keys_df, list(EXTRACT_KEY), "left_semi"
    )
    read_pages_df = join_lookup(
        lengths_df, last_pages_df, EXTRACT_KEY, ["page_no"], "inner"
    ).filter("page_no <= last_page AND length IS NOT NULL")
    progress_df = (
        read_pages_df.unionByName(extract_keys_df, allowMissingColumns=True)
        .groupBy(*EXTRACT_KEY)
        .agg(
            count("page_no").alias("pages_read"),
            total("length").alias("records"),
            (count_if(F.expr("page_no = last_page")) > 0).alias("finished"),
        )
    )
    output_pages_df = pages_df.dropDuplicates(list(PAGE_KEY)).join(
        read_pages_df, list(PAGE_KEY), "left_semi"
    )
    return PagedExtracts(progress_df, output_pages_df)


def with_requested_fields(
    extracts_df: DataFrame, layouts: Mapping[str, PageLayout]
) -> DataFrame:
    """Add a `fields` column of platform-native field names; null for an undeclared report."""
    fields_by_report = {
        f"{name}/{report}": layout.source.native_fields(report)
        for name, layout in layouts.items()
        for report in layout.source.report_names
    }
    fields_map = from_json(
        lit(json.dumps(fields_by_report)), "map<string, array<string>>"
    )
    return extracts_df.withColumn(
        "fields", fields_map[concat_ws("/", "source", "report")]
    )


def find_last_pages(lengths_df: DataFrame) -> DataFrame:
    """Return each extract's first missing or non-full page, with `landed` and `readable` flags.

    `lengths_df` has `PAGE_KEY`, `page_size` and `length`. A row with a null page number represents
    an extract that may have no pages. `last_page` can only be 0, a supplied page number or the
    number after one, so only those candidates are checked.
    """
    flag_exprs = {
        "full": F.expr("coalesce(length >= page_size, false)"),
        "landed": isnotnull("page_no"),
        "readable": isnotnull("length"),
    }

    def build_candidate(page_no: Column, is_current_page: bool) -> Column:
        flags = (
            (expr & is_current_page).alias(name) for name, expr in flag_exprs.items()
        )
        return struct(page_no.alias("page_no"), *flags)

    page_no = col("page_no")
    candidates = (
        build_candidate(lit(0), False),
        build_candidate(page_no, True),
        build_candidate(page_no + 1, False),
    )
    last_page_flags = (
        min_by(name, page_no).alias(name) for name in ("landed", "readable")
    )
    return (
        lengths_df.select(*EXTRACT_KEY, inline(array(*candidates)))
        .groupBy(*PAGE_KEY)
        .agg(*(bool_or(name).alias(name) for name in flag_exprs))
        .filter("NOT full AND page_no >= 0")
        .groupBy(*EXTRACT_KEY)
        .agg(F.min(page_no).alias("last_page"), *last_page_flags)
    )


def _page_record_count(layouts: Mapping[str, PageLayout]) -> Column:
    """Return the record count of a page from any source, or null if the page is unreadable."""
    return coalesce(
        *(
            when(
                col("source") == name,
                bind_once(layout.parse(exact_numbers=False), layout.length),
            )
            for name, layout in layouts.items()
        )
    )
