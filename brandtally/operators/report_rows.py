"""A shared schema for a source's reports, with conversions to and from fact rows.

*Report rows* have `report`, `date`, `account_id`, positional dimension slots (`dim1`, `dim2` and so
on) and a typed column per metric. This lets a single aggregation build every report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from brandtally.catalog import Report, Source
from brandtally.facts import CORE_METRICS, FACT_TYPES, dimension, extra, metric
from brandtally.functions.parsing import to_decimal_string
from brandtally.functions.text import display_name
from brandtally.operators.validation import extras_map


def dimension_slot_names(reports: Sequence[Report]) -> list[str]:
    """Return the names of the positional dimension columns required by `reports`."""
    return [
        f"dim{index + 1}" for index in range(max(len(r.dimensions) for r in reports))
    ]


def explode_by_report(df: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Emit each row once per report, copying that report's dimension columns into the slots."""
    slot_names = dimension_slot_names(reports)

    def build_struct_sql(report: Report) -> str:
        dimension_by_slot = dict(zip(slot_names, report.dimensions))
        slots_sql = ", ".join(
            f"CAST({dimension_by_slot.get(n, 'NULL')} AS string) AS {n}"
            for n in slot_names
        )
        return f"struct('{report.name}' AS report, {slots_sql})"

    exploded = df.selectExpr(
        "*", f"explode(array({', '.join(map(build_struct_sql, reports))})) AS _shape"
    )
    return exploded.select("*", "_shape.*").drop("_shape")


def to_facts(
    report_rows: DataFrame, source: Source, reports: Sequence[Report]
) -> DataFrame:
    """Convert report rows to fact rows, keeping only the fields each row's report declares.

    An optional `label` column provides the account name.
    """
    cases: dict[str, list[str]] = {}
    for report in reports:
        slot_by_dimension = dict(zip(report.dimensions, dimension_slot_names(reports)))
        for name in report.fields:
            column = slot_by_dimension.get(name, name)
            cases.setdefault(name, []).append(f"WHEN '{report.name}' THEN {column}")
    fields = {
        name: expr(f"CASE report {' '.join(clauses)} END")
        for name, clauses in cases.items()
    }
    extras = {
        name: to_decimal_string(value) if name in source.measures else value
        for name, value in fields.items()
        if name not in FACT_TYPES
    }

    label = col("label") if "label" in report_rows.columns else lit(None)
    columns = fields | {
        "date": col("date"),
        "source": lit(source.name),
        "report": col("report"),
        "account_id": col("account_id"),
        "account_name": display_name(source, col("account_id"), label, lit("")),
        "extras": extras_map(extras),
    }
    return report_rows.select(
        *(
            columns.get(name, lit(None)).cast(FACT_TYPES[name]).alias(name)
            for name in FACT_TYPES
        )
    )


def from_facts(
    facts: DataFrame,
    reports: Sequence[Report],
    value_types: Mapping[str, str],
    passthrough_columns: Sequence[str] = ("report", "date", "account_id"),
) -> DataFrame:
    """Convert fact rows to report rows.

    Selects `passthrough_columns`, the dimension slots, then a typed column per `value_types` entry.
    """

    def extract_dimension(index: int) -> Column:
        return coalesce(
            *(
                when(col("report") == report.name, dimension(report.dimensions[index]))
                for report in reports
                if index < len(report.dimensions)
            )
        )

    def extract_value(name: str, data_type: str) -> Column:
        if name in CORE_METRICS:
            return col(name).cast(data_type)
        if reports_with_tag := [
            report.name for report in reports if name in report.tags
        ]:
            return when(
                col("report").isin(reports_with_tag), extra(name).try_cast(data_type)
            )
        return (
            metric(name) if data_type == "double" else extra(name).try_cast(data_type)
        )

    return facts.select(
        *passthrough_columns,
        *(
            extract_dimension(index).alias(name)
            for index, name in enumerate(dimension_slot_names(reports))
        ),
        *(
            extract_value(name, data_type).alias(name)
            for name, data_type in value_types.items()
        ),
    )
