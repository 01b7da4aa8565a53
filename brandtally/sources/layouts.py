"""Response schemas and field mappings for each platform's report pages.

All values are read as strings. A numeric type mismatch then rejects a single record with a reason,
instead of silently becoming null or making the whole page unreadable.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

from brandtally.catalog import GA4, GOOGLE_ADS, GSC, META_ADS, YOUTUBE, Source
from brandtally.functions.actions import sum_actions
from brandtally.functions.parsing import to_decimal_string, parse_json, to_number
from brandtally.runtime import built_once, bind_once
from brandtally.sources.calls import ERROR_KEY

OVERFLOW_BUCKET = "(other)"
MICROS_PER_UNIT = 1_000_000


class PageLayout(ABC):
    """Column expressions that extract records from a page and fields from a record."""

    source: Source
    page_type: str
    # Fields that must be present even in an empty page.
    required: tuple[str, ...] = ()
    # Maximum records per page; None if the platform does not paginate.
    page_size: int | None = None
    # Path to the date within a record. None is a placeholder for its index in `date_headers`.
    date_path: tuple[str | int | None, ...]
    date_headers: str | None = None

    @built_once
    def parse(self, exact_numbers: bool = True) -> Column:
        """Parse the `payload` column; null for error responses, bad JSON or a schema mismatch."""
        payload = col("payload")

        def null_if_error(page: Column) -> Column:
            is_error = array_contains(json_object_keys(payload), ERROR_KEY).eqNullSafe(
                True
            )
            return when(array_size(self.records(page)) > 0, page).when(~is_error, page)

        page = parse_json(payload, self.page_type, self.required, exact_numbers)
        return bind_once(page, null_if_error)

    def length(self, page: Column) -> Column:
        """Count a parsed page's records, valid or not; null if the page is unreadable."""
        return when(page.isNotNull(), coalesce(array_size(self.records(page)), lit(0)))

    def records(self, page: Column) -> Column:
        """Return the page's array of records, or null if it is absent."""
        return page["rows"]

    def header(self, page: Column) -> Column:
        """Return the page metadata needed to parse records, computed once per page."""
        return lit(None)

    @abstractmethod
    def fields(self) -> dict[str, Column]:
        """Map unified field names to expressions over `record`, `header` and `report`."""

    def is_overflow(self) -> Column:
        """Return whether `record` is an overflow bucket that must not be loaded."""
        return lit(False)

    def _positions(self, headers: Column, names: Sequence[str]) -> Column:
        """Return each field's 0-based index in the page headers, or -1 if it is missing."""
        native_names = lit([self.source.native(name) for name in names])
        return transform(
            native_names, lambda n: array_position(headers, n).cast("int") - 1
        )


class WebLayout(PageLayout):
    """GA4 layout: separate dimension and metric headers in any order, with yyyyMMdd dates."""

    source = GA4
    page_type = (
        "struct<dimensionHeaders: array<struct<name: string>>,"
        " metricHeaders: array<struct<name: string>>,"
        " rows: array<struct<dimensionValues: array<struct<value: string>>,"
        " metricValues: array<struct<value: string>>>>>"
    )
    required = ("dimensionHeaders", "metricHeaders")
    page_size = 250_000
    date_path, date_headers = ("dimensionValues", None, "value"), "dimensionHeaders"
    _NAMES = (("dimension", ("date", *GA4.dimensions)), ("metric", tuple(GA4.measures)))

    def header(self, page: Column) -> Column:
        return struct(
            *(
                self._positions(page[f"{kind}Headers"]["name"], names).alias(kind)
                for kind, names in self._NAMES
            )
        )

    def fields(self) -> dict[str, Column]:
        fields = {
            name: expr(f"get(record.{kind}Values, header.{kind}[{index}]).value")
            for kind, names in self._NAMES
            for index, name in enumerate(names)
        }
        return fields | {
            "date": regexp_replace(fields["date"], "^(....)(..)", "$1-$2-")
        }

    def is_overflow(self) -> Column:
        # GA4 aggregates unattributed data into an "(other)" row that double-counts other rows.
        in_bucket = array_contains("record.dimensionValues.value", OVERFLOW_BUCKET)
        return coalesce(in_bucket, lit(False))


class SearchLayout(PageLayout):
    """Search Console layout: named metrics and positional keys (date, then report dimensions)."""

    source = GSC
    page_type = (
        "struct<rows: array<struct<keys: array<string>,"
        " clicks: string, impressions: string, ctr: string, position: string>>>"
    )
    page_size = 25_000
    date_path = ("keys", 0)

    def fields(self) -> dict[str, Column]:
        dimensions = {
            name: expr(f"IF(report = '{report.name}', get(record.keys, {index}), NULL)")
            for report in self.source.reports
            for index, name in enumerate(report.dimensions, start=1)
        }
        measures = {name: col(f"record.{name}") for name in self.source.measures}
        return {"date": expr("get(record.keys, 0)"), **dimensions, **measures}


class VideoLayout(PageLayout):
    """YouTube layout: one list of headers in any order, with rows of mixed strings and numbers."""

    source = YOUTUBE
    page_type = (
        "struct<columnHeaders: array<struct<name: string>>, rows: array<array<string>>>"
    )
    required = ("columnHeaders",)
    date_path, date_headers = (None,), "columnHeaders"
    _NAMES = ("date", *YOUTUBE.measures)

    def header(self, page: Column) -> Column:
        return self._positions(page["columnHeaders"]["name"], self._NAMES)

    def fields(self) -> dict[str, Column]:
        return {
            name: expr(f"get(record, header[{i}])")
            for i, name in enumerate(self._NAMES)
        }


class FlatLayout(PageLayout):
    """Layout for an array of objects keyed by a source's native field names.

    `nested` maps each non-scalar native field to its data type.
    """

    def __init__(self, source: Source, nested: Mapping[str, str] | None = None):
        self.source = source
        self.date_path = (source.native("date"),)
        self._names = ("date", *source.dimensions, *source.measures)
        types = {source.native(name): "string" for name in self._names} | dict(
            nested or {}
        )
        self.page_type = (
            f"array<struct<{', '.join(f'`{k}`: {t}' for k, t in types.items())}>>"
        )

    def records(self, page: Column) -> Column:
        return page

    def fields(self) -> dict[str, Column]:
        return {
            name: col(f"record.`{self.source.native(name)}`") for name in self._names
        }


class SearchAdsLayout(FlatLayout):
    """Google Ads layout: flat records with cost in micros of the account currency."""

    def __init__(self):
        super().__init__(GOOGLE_ADS)

    def fields(self) -> dict[str, Column]:
        fields = super().fields()
        spend = to_decimal_string(to_number(fields["spend"]) / MICROS_PER_UNIT)
        # Pass non-numeric costs through unchanged so that validation rejects them.
        return fields | {"spend": coalesce(spend, fields["spend"])}


class SocialAdsLayout(FlatLayout):
    """Meta Ads layout: flat records with conversions summed over the selected action types."""

    def __init__(self, action_types: Sequence[str] | None = None):
        super().__init__(
            META_ADS, {"actions": "array<struct<action_type: string, value: string>>"}
        )
        self._action_types = action_types

    def fields(self) -> dict[str, Column]:
        conversions = sum_actions(col("record.actions"), self._action_types)
        return super().fields() | {"conversions": to_decimal_string(conversions)}


LAYOUTS: Mapping[str, PageLayout] = {
    layout.source.name: layout
    for layout in (
        WebLayout(),
        SearchLayout(),
        VideoLayout(),
        SearchAdsLayout(),
        SocialAdsLayout(),
    )
}
