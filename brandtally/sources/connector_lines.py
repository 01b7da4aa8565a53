"""Parse flat connector output: one JSON object per line, keyed by the unified field names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    format_string,
    lit,
    map_from_arrays,
    map_keys,
    transform,
    when,
)

from brandtally.dates import DateRange
from brandtally.functions.parsing import parse_json
from brandtally.operators.validation import (
    DRAFT_FIELDS,
    RESERVED_KEYS,
    SOURCE_MISMATCH,
    validate_drafts,
    with_quarantine_metadata,
)
from brandtally.runtime import built_once

NOT_AN_OBJECT = "line is not a JSON object"


def validate_lines(lines: DataFrame, dates: DateRange | None = None) -> DataFrame:
    """Return one validated row per batch or streaming line, rejecting lines outside `dates`.

    The `source` and `report` columns identify the connector request and determine where the row is
    loaded; JSON keys with the same names never do. Non-core fields are preserved in `extras`.
    """
    values = col("_values")
    extra_keys = array_except(map_keys(values), lit(list(RESERVED_KEYS)))
    extras = map_from_arrays(extra_keys, transform(extra_keys, lambda key: values[key]))
    reject_reason = when(values.isNull(), NOT_AN_OBJECT).when(
        values["source"] != col("source"), SOURCE_MISMATCH
    )
    drafts = lines.withColumn("_values", _parse_line()).select(
        *lines.columns,
        *(values[name].alias(name) for name in DRAFT_FIELDS),
        extras.alias("extras"),
        reject_reason.alias("reject_reason"),
    )
    validated = validate_drafts(drafts, None if dates is None else dates.holds())
    return with_quarantine_metadata(
        validated, format_string("line %d", "line_id"), col("line")
    ).drop("line")


@built_once
def _parse_line() -> Column:
    return parse_json(col("line"), "map<string,string>")
