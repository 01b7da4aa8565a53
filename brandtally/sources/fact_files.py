"""I/O for external fact files: JSON Lines and legacy-schema Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandtally.facts import FACT_COLUMNS, FACT_SCHEMA, parse_extras, report_name
from brandtally.sources.tables import SCHEMAS

# Compressed files are not splittable, so each one is read by a single task.
LINES_PER_FILE = 250_000
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def write_json_lines(facts: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write fact rows to a new directory as UTF-8 JSON Lines, with extras as a nested object.

    Every line repeats the field names, so the files are compressed unless `compression` is "none".
    """
    df = parse_extras(facts).withColumn("report", report_name()).select(*FACT_COLUMNS)
    writer = df.write.options(maxRecordsPerFile=LINES_PER_FILE, **_FAST_GZIP_OPTIONS)
    writer.json(path, compression=compression)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read fact rows from JSON Lines with an explicit schema, failing on any malformed line."""
    return spark.read.schema(FACT_SCHEMA).option("mode", "FAILFAST").json(path)


def read_mixed_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet fact files with or without a `report` column, defaulting to the core report."""
    df = spark.read.schema(SCHEMAS["daily_facts"]).parquet(*paths)
    return df.withColumn("report", report_name())
