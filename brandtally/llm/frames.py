"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Cap the Arrow batch size: executors retain the buffers of the largest batch sent to Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 5 << 20}


def sanitize_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced so that Python can decode it."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, replacing any with the same names.

    The struct is evaluated once per row, however many of its fields are selected or filtered on.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = (
        quoted(name) for name in df.columns if name.lower() not in field_names
    )
    return df.select(*passthrough_cols, fields)


def nested_literal(value: dict | list, schema: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding one Spark call per element."""
    return from_json(lit(json.dumps(value)), schema)


def quoted(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def uniform(*cols: Column | str, seed: int = 0) -> Column:
    """Hash `cols` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(2**53)


def content_hash(row: Column) -> Column:
    """Hash an entire struct, cast to a string because Spark cannot hash maps or variants."""
    return xxhash64(row.cast("string"))


def document_identity(row: Column) -> tuple[Column, Column]:
    """Return a document struct's hash inputs: `doc_id`, plus its content hash if the id is null."""
    return row["doc_id"], when(row["doc_id"].isNull(), content_hash(row))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows (never more) by first-column hash, or all rows if they fit."""
    sample_key = uniform(quoted(df.columns[0]))
    return (
        df.filter(sample_key * df.count() < 1.2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
