"""Remove double-counted rows from stored history."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from brandtally.catalog import BUILT_IN, GA4, Catalog
from brandtally.facts import FACT_COLUMNS, dimension, parse_extras, report_name
from brandtally.operators.reconcile import HistoryCheck, validate_history
from brandtally.runtime import stage_as_parquet
from brandtally.sources.layouts import OVERFLOW_BUCKET
from brandtally.storage.fact_table import FactTable
from brandtally.storage.published import PublishedTable
from brandtally.storage.quarantine import Quarantine

log = logging.getLogger(__name__)

OVERFLOW_ROW = "the row is the platform's overflow bucket"
DUPLICATE_ROW = "the row is equal to another in every column"
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class RepairResult:
    """The rows removed by a repair and the validation result for the rewritten table.

    `removed` holds each distinct row with its `reject_reason` and number of `copies`. Any
    over-counts that `check` still reports require a reload.
    """

    removed: DataFrame
    check: HistoryCheck


def repair_facts(
    table: FactTable | PublishedTable,
    quarantine: Quarantine,
    batch_name: str,
    catalog: Catalog = BUILT_IN,
) -> RepairResult:
    """Deduplicate the table and drop leftover overflow rows, quarantining the removed rows.

    `table` is a warehouse fact table, or any table of fact rows with extras as JSON strings, which
    are compared as strings. A null report is treated as core. The table is updated atomically,
    after the removed rows have been quarantined under `batch_name`.

    A warehouse table is first screened by row hash. Only the flagged months are shuffled, compared
    exactly and rewritten.
    """
    removed = None

    def repair(facts: DataFrame) -> DataFrame:
        nonlocal removed
        groups = stage_as_parquet(_group_identical_rows(facts), "repair")
        removed = _rows_to_remove(groups)
        quarantine.keep(batch_name, _explode_quarantine_records(removed))
        return groups.filter(~col("overflow")).select(*FACT_COLUMNS)

    if isinstance(table, FactTable):
        table.rewrite(repair, affected=_find_days_to_repair)
    else:
        table.rewrite(repair)
    check = validate_history(parse_extras(table.read()), catalog=catalog)
    if not check.passed:
        log.warning("some breakdowns still exceed their core totals, and need a reload")
    return RepairResult(removed, check)


def _is_overflow() -> Column:
    in_bucket = array_contains(array(*map(dimension, GA4.dimensions)), OVERFLOW_BUCKET)
    return ((col("source") == GA4.name) & in_bucket).eqNullSafe(True)


def _find_days_to_repair(facts: DataFrame) -> DataFrame:
    """Return the source, report and date of overflow rows and rows with a duplicate hash."""
    scalar_columns = (name for name in FACT_COLUMNS if name != "extras")
    row_hash = xxhash64(*scalar_columns, sort_array(map_entries("extras")))
    is_suspect = (count("*") > 1) | bool_or(_is_overflow())
    hash_groups = facts.groupBy("source", "report", "date", row_hash).agg(
        is_suspect.alias("suspect")
    )
    return hash_groups.filter("suspect").select("source", "report", "date")


def _group_identical_rows(facts: DataFrame) -> DataFrame:
    """Group identical rows, adding `copies`, `unnamed` (null-report count) and an `overflow` flag.

    Counting instead of numbering rows allows partial aggregation of duplicates before the shuffle.
    """
    is_map = isinstance(facts.schema["extras"].dataType, MapType)
    extras_key = sort_array(map_entries("extras")) if is_map else col("extras")
    other_columns = (name for name in FACT_COLUMNS if name not in ("report", "extras"))
    groups = facts.groupBy(
        *other_columns, report_name().alias("shape"), extras_key.alias("extras")
    ).agg(
        F.max("report").alias("report"),
        count("*").alias("copies"),
        count_if(isnull("report")).alias("unnamed"),
    )
    stored_extras = map_from_entries("extras") if is_map else col("extras")
    return (
        parse_extras(
            groups.withColumns({"extras": stored_extras, "stored": stored_extras})
        )
        .withColumn("overflow", _is_overflow())
        .withColumn("extras", col("stored"))
        .drop("stored", "shape")
    )


def _rows_to_remove(groups: DataFrame) -> DataFrame:
    """Return the rows to remove, counting null-report rows separately to preserve original values."""

    def build_variant(report: Column, copies: Column) -> Column:
        return struct(report.alias("report"), copies.alias("copies"))

    copies = col("copies")
    is_overflow = col("overflow")
    null_report_duplicates = when(isnotnull("report"), col("unnamed")).otherwise(0)
    variants = array(
        build_variant(
            col("report"), copies - null_report_duplicates - (~is_overflow).cast("int")
        ),
        build_variant(lit(None).cast("string"), null_report_duplicates),
    )
    return groups.select(
        *(name for name in FACT_COLUMNS if name != "report"),
        when(is_overflow, OVERFLOW_ROW).otherwise(DUPLICATE_ROW).alias("reject_reason"),
        inline(variants),
    ).filter("copies > 0")


def _explode_quarantine_records(removed: DataFrame) -> DataFrame:
    """Emit one quarantine record per copy, spreading heavily duplicated rows across tasks."""
    raw = to_json(struct(*FACT_COLUMNS), {"ignoreNullFields": "false"}).alias("raw")
    remaining = explode(sequence("copies", lit(1), lit(-COPIES_PER_TASK))).alias("left")
    chunks = removed.select("source", "report", "reject_reason", raw, remaining)
    chunk_size = least("left", lit(COPIES_PER_TASK)).cast("int")
    origins = explode(array_repeat(lit("fact table"), chunk_size))
    num_partitions = removed.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(num_partitions, "raw", "left").withColumn(
        "origin", origins
    )
