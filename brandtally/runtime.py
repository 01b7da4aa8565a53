"""Spark session and DataFrame utilities shared by jobs."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# For stages that are expensive relative to their shuffle size. With the default partition size,
# most cores would sit idle waiting for a few straggler tasks.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# For stages with wide schemas. The JVM does not JIT-compile generated methods above this size.
CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_DEFAULTS_LOCK = threading.Lock()
# Number of active `default_settings` contexts per (session, config key).
_default_ref_counts: Counter[tuple[str, str]] = Counter()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results that all executors can access.

    Uses the session's `spark.checkpoint.dir`. Falls back to a temporary directory only in local
    mode, where everything runs on one machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="brandtally-")
    path = path.rstrip("/")
    if path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(path)
    return path


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet so each reader can prune columns."""
    path = scratch_folder(rows.sparkSession, prefix)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of configuration rows with exact size statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive columns while blocking predicate pushdown on them.

    The optimizer pushes a filter below a projection by duplicating its expressions, which would
    parse each JSON string twice. It cannot push a filter below the generator that produces them.
    """
    passthrough_cols = (name for name in rows.columns if name not in columns)
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*passthrough_cols, inline(array(values)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Settings are reference-counted across concurrent jobs and unset when the last one exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _DEFAULTS_LOCK:
        unset = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset:
            spark.conf.set(key, settings[key])
        acquired = [
            key
            for key in settings
            if key in unset or _default_ref_counts[session_id, key]
        ]
        _default_ref_counts.update((session_id, key) for key in acquired)
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in acquired:
                _default_ref_counts[session_id, key] -= 1
                if not _default_ref_counts[session_id, key]:
                    del _default_ref_counts[session_id, key]
                    spark.conf.unset(key)


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize an expression builder for the lifetime of the SparkContext.

    Every column operation is a JVM call, and the overhead adds up over many chunks or batches.
    """
    cached_build = functools.lru_cache(
        lambda _, *args, **kwargs: build(*args, **kwargs)
    )

    @functools.wraps(build)
    def wrapper(*args, **kwargs):
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
