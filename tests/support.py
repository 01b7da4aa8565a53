"""Test DataFrame builders and result comparison helpers."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from brandtally.facts import FACT_SCHEMA
from brandtally.runtime import local_table
from brandtally.sources.tables import SCHEMAS

TODAY = date(2025, 3, 30)
NOON = datetime(2025, 3, 30, 12)


def march(day):
    return date(2025, 3, day)


def after(**duration):
    return NOON + timedelta(**duration)


class TableBuilder:
    """Builds DataFrames from dicts that specify only the columns relevant to a test."""

    def __init__(self, spark):
        self.spark = spark

    def table(self, schema, records, **defaults):
        """Build a DataFrame from records. Callable defaults receive the 1-based row number."""
        schema = SCHEMAS.get(schema, schema)
        columns = StructType.fromDDL(schema).names
        data = [
            {
                name: value(row_no) if callable(value) else value
                for name, value in defaults.items()
            }
            | record
            for row_no, record in enumerate(records, start=1)
        ]
        assert all(set(record) <= set(columns) for record in data)
        return local_table(
            self.spark, ([r.get(name) for name in columns] for r in data), schema
        )

    def facts(self, *records, **overrides):
        defaults = {"date": TODAY, "source": "ga4", "report": "core", "extras": {}}
        identifiers = {"account_id": "a", "account_name": "Acme"}
        return self.table(FACT_SCHEMA, records, **defaults | identifiers | overrides)

    def events(self, *records, **overrides):
        defaults = {
            "event_id": int,
            "ts": lambda n: after(seconds=n),
            "received_at": NOON,
        }
        identifiers = {"account_id": "a", "user_id": "u", "event": "page_view"}
        return self.table("web_events", records, **defaults | identifiers | overrides)

    def impressions(self, *records, **overrides):
        defaults = {"date": TODAY, "account_id": "a", "clicked": False}
        return self.table("search_log", records, **defaults | overrides)

    def settings(self, *records, **overrides):
        defaults = {"source": "ga4", "account_id": "a"}
        return self.table("account_settings", records, **defaults | overrides)

    def loads(self, *records, **overrides):
        defaults = {
            "load_id": int,
            "source": "gsc",
            "report": "core",
            "status": "complete",
        }
        window = {"date_from": date(2025, 2, 28), "date_to": TODAY, "loaded_at": NOON}
        return self.table("report_loads", records, **defaults | window | overrides)

    def pages(self, *records):
        return self.table("report_pages", records, load_id=1, account_id="a", page_no=0)

    def lines(self, *texts, source="mailer", report="core"):
        records = [{"line": text} for text in texts]
        metadata = {"source": source, "report": report, "received_at": NOON}
        return self.table("connector_rows", records, line_id=int, **metadata)

    def runs(self, *records):
        defaults = {"id": int, "source": "ga4", "started_at": NOON, "status": "success"}
        coverage = {"date_from": TODAY, "date_to": TODAY, "rows_written": 0}
        return self.table("sync_runs", records, **defaults | coverage)


def _sort_key(row):
    return [
        (v is None, f"{v + 0.0:.9g}" if isinstance(v, float) else str(v)) for v in row
    ]


def rows(df, *columns):
    """Collect rows as tuples, sorted by their string values with nulls last."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_rows_equal(actual, expected):
    """Compare two collections of rows in any order, allowing for floating-point error."""
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert all(map(_is_close, got, wanted)) and len(got) == len(
            wanted
        ), f"{got} != {wanted}"


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting rows read by later jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
