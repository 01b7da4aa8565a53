"""The input tables of a marketing warehouse, read from one folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandtally.facts import FACT_SCHEMA, FACT_TYPES, parse_extras
from brandtally.storage.run_log import RUN_SCHEMA
from brandtally.storage.settings import SETTINGS_SCHEMA

SCHEMAS = {
    "daily_facts": FACT_SCHEMA.replace(FACT_TYPES["extras"], "string"),
    "report_loads": (
        "load_id bigint, source string, report string, date_from date, date_to date,"
        " loaded_at timestamp_ntz, status string, page_size int"
    ),
    "report_pages": "load_id bigint, account_id string, page_no int, payload string",
    "connector_rows": (
        "line_id bigint, source string, report string, received_at timestamp_ntz, line string"
    ),
    "sync_runs": RUN_SCHEMA,
    "web_events": (
        "event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, account_id string,"
        " user_id string, event string, params array<struct<key:string, value:string>>,"
        " page string, campaign string, channel string, traffic_source string, medium string,"
        " device string, country string, engagement_seconds double, revenue double"
    ),
    "search_log": (
        "date date, account_id string, query string, page string, device string, country string,"
        " search_appearance string, position double, clicked boolean"
    ),
    "account_settings": SETTINGS_SCHEMA,
    "directory_pages": "listing_id bigint, login string, source string, payload string",
    "account_requests": (
        "request_id bigint, requested_at timestamp_ntz, login string, source string,"
        " account_ids array<string>"
    ),
    "saved_funnels": (
        "funnel_id bigint, account_id string, date_from date, date_to date,"
        " steps array<struct<name:string, event:string, page:string, param_name:string,"
        " param_value:string, match_mode:string>>"
    ),
    "saved_exports": (
        "export_id bigint, name string, field_names array<string>, sources array<string>,"
        " report string, date_preset string, filename string"
    ),
}


class Tables:
    """A folder of tables, each stored as a Parquet file or folder named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table as stored, using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def facts(self) -> DataFrame:
        """`daily_facts` in the schema that operators expect, with `extras` parsed into a map."""
        return parse_extras(self["daily_facts"])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
