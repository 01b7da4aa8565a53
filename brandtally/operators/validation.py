"""Convert loosely typed records into validated fact rows.

Every reader first produces *drafts*: `source`, `report`, the core fields as strings, an `extras`
map and a `reject_reason` that is null unless the reader has already rejected the record.
`validate_drafts` turns drafts into *validated rows*: typed fact columns plus the final
`reject_reason`. No row is dropped, so accepted and rejected rows always add up to the input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    map_filter,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import FractionalType

from brandtally.facts import (
    AMOUNT_METRICS,
    CORE_DIMENSIONS,
    CORE_METRICS,
    COUNT_METRICS,
    FACT_TYPES,
)
from brandtally.functions.parsing import to_decimal_string, to_count, to_day, to_number
from brandtally.runtime import built_once, with_columns_no_pushdown

DRAFT_FIELDS = tuple(
    name for name in (*CORE_DIMENSIONS, *CORE_METRICS) if name != "source"
)
"""The core fields supplied by a record. `source` and `report` come from the record's load."""

RESERVED_KEYS = (*DRAFT_FIELDS, "source", "report")

SOURCE_MISMATCH = "source differs from the source being loaded"
INVALID_DATE = "date is missing or not a real day"
MISSING_ACCOUNT_ID = "account_id is missing"
OUT_OF_RANGE = "date lies outside the range being loaded"


def extras_map(values: Mapping[str, Column]) -> Column:
    """Build an extras map from the non-null values."""
    entries = [
        col for key, value in values.items() for col in (lit(key), value.cast("string"))
    ]
    extras = create_map(*entries).cast(FACT_TYPES["extras"])
    return map_filter(extras, lambda _, value: value.isNotNull())


def draft_columns(fields: Mapping[str, Column]) -> list[Column]:
    """Build a draft's core columns and extras map from a record's named fields."""
    null_col = lit(None)
    core_cols = [
        fields.get(name, null_col).cast("string").alias(name) for name in DRAFT_FIELDS
    ]
    extra_fields = {
        name: value for name, value in fields.items() if name not in RESERVED_KEYS
    }
    return [*core_cols, extras_map(extra_fields).alias("extras")]


def validate_drafts(drafts: DataFrame, in_range: Column | None = None) -> DataFrame:
    """Cast the core fields and set `reject_reason` to each invalid row's first validation failure.

    `in_range` is a predicate on the parsed `date`. Missing metrics are valid and stay null.
    Columns outside the draft schema pass through unchanged.
    """
    reason = (
        _first_reject_reason()
        if in_range is None
        else _first_reject_reason().when(~in_range, OUT_OF_RANGE)
    )
    typed_df = drafts.withColumns(_type_conversions())
    return with_columns_no_pushdown(
        typed_df, reject_reason=coalesce("reject_reason", reason)
    ).drop("_text")


@built_once
def _type_conversions() -> dict[str, Column]:
    return {
        "_text": struct(*CORE_METRICS),
        "date": to_day(F.col("date")),
        "account_name": coalesce("account_name", lit("")),
        **{name: to_count(F.col(name)) for name in COUNT_METRICS},
        **{name: to_number(F.col(name)) for name in AMOUNT_METRICS},
    }


@built_once
def _first_reject_reason() -> Column:
    reason = when(isnull("date"), INVALID_DATE).when(
        isnull("account_id"), MISSING_ACCOUNT_ID
    )
    for name in CORE_METRICS:
        parse_failed = expr(f"_text.{name} IS NOT NULL AND {name} IS NULL")
        expected_type = "a whole number" if name in COUNT_METRICS else "a number"
        reason = reason.when(parse_failed, f"{name} is not {expected_type}")
    return reason


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(isnull("reject_reason"))


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter(isnotnull("reject_reason"))


def with_quarantine_metadata(
    validated_df: DataFrame, origin: Column, raw: Column
) -> DataFrame:
    """Add the origin and raw payload to rejected rows so they can be quarantined."""
    is_rejected = isnotnull("reject_reason")
    return validated_df.withColumns(
        {"origin": when(is_rejected, origin), "raw": when(is_rejected, raw)}
    )


def validate_records(
    records: DataFrame, source: str, report: str, in_range: Column | None = None
) -> DataFrame:
    """Validate any wide DataFrame as rows of one report. Non-core columns become extras."""
    fields = {name: F.col(f"`{name}`") for name in records.columns}
    fractional_cols = (
        field.name
        for field in records.schema
        if isinstance(field.dataType, FractionalType)
    )
    fields |= {name: to_decimal_string(fields[name]) for name in fractional_cols}
    record_source = fields.get("source", lit(source))
    drafts = records.select(
        lit(source).alias("source"),
        lit(report).alias("report"),
        *draft_columns(fields),
        when(record_source != source, SOURCE_MISMATCH).alias("reject_reason"),
        struct("*").alias("_record"),
    )
    validated_df = validate_drafts(drafts, in_range)
    return with_quarantine_metadata(
        validated_df, lit("records"), to_json("_record")
    ).drop("_record")
