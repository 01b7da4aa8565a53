"""Deduplicate lines across documents using an LSM-style index of line hashes.

Documents arrive in batches. The hashes of all lines seen so far are stored in runs: Parquet folders
that are bucketed and sorted by hash. Each batch is sort-merge anti-joined with every run, and the
remaining hashes form a new run that records which document owns each line. Occurrences in other
documents are duplicates. When a level is full, its runs are compacted into one run on the next
level, so a batch is joined with only a logarithmic number of runs, none of which is shuffled.

Even a line that occurs in a third of all documents causes no skew: each task pre-aggregates it to
one row before the join, and all other steps are keyed by both line and document.
"""

from __future__ import annotations

import json
import math
import string
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import chain, count, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from brandtally.llm.frames import get_shuffle_partitions
from brandtally.operators.skew import join_lookup
from brandtally.runtime import (
    default_settings,
    scratch_folder,
    stage_as_parquet,
    bind_once,
)
from brandtally.storage.bucketed import ORDERED_SCAN_CONF, BucketSpec
from brandtally.storage.files import Folder

HASH_COLUMNS = ["high", "low"]
RUN_SCHEMA = "high long, low long, document long"
LINE_SCHEMA = f"{RUN_SCHEMA}, text_hash long, line_no int"
LINES_PER_BUCKET = 20_000_000
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate `text` lines across documents, adding `n_lines` (original count) and `n_dropped`.

    Lines are split on line feeds and compared ignoring surrounding whitespace and ASCII case. A line
    of at least `min_length` code points that occurs in at least `min_documents` documents is kept
    only in the one with the largest `doc_id`, which retains every occurrence. Documents are added
    to a new `LineIndex` in `batches` id ranges; the batch count does not affect the result.

    A null or empty text counts as one line and is unchanged, and a text that loses all its lines
    becomes empty. Texts are never truncated. Rows sharing a `doc_id` are one document, so duplicate
    rows count once and get the same result; rows with a null id form one lowest-priority document.
    All other columns are preserved, except that existing `n_lines` and `n_dropped` are replaced.
    Empty input yields empty output.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    spark = docs.sparkSession
    lines_df = stage_as_parquet(hash_lines(docs, min_length), "line-hashes")
    quantiles = [i / batches for i in range(1, batches + 1)]
    num_lines, upper_bounds = lines_df.agg(
        F.count("*"), percentile_approx("document", quantiles, 100)
    ).first()
    buckets = max(get_shuffle_partitions(docs), math.ceil(num_lines / LINES_PER_BUCKET))

    index = LineIndex(spark, scratch_folder(spark, "line-index"), buckets)
    boundaries = sorted(
        {LOWEST_ID - 1, *(upper_bounds or [])[:-1], HIGHEST_ID}, reverse=True
    )
    for batch_id, (upper, lower) in enumerate(pairwise(boundaries)):
        index.add(lines_df.filter(col("document").between(lower + 1, upper)), batch_id)
    return remove_lines(docs, index.repeats(min_documents))


def hash_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return the 128-bit hash, document key and line number of each line of at least `min_length`."""
    line = btrim("line", lit(string.whitespace))
    # `lower` is much faster but also changes non-ASCII letters, so use it only on ASCII lines.
    key = when(length(line) == octet_length(line), F.lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.select(*_document_key(), _text().alias("text"))
        .select("*", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(length(line) >= min_length)
        .withColumn("key", key)
        .withColumns(
            {col_name: xxhash64(lit(col_name), "key") for col_name in HASH_COLUMNS}
        )
        .select(*HASH_COLUMNS, "document", "text_hash", "line_no")
    )


def remove_lines(docs: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Remove the lines in `lines_df` (rows from `hash_lines`) and add `n_lines` and `n_dropped`."""
    join_keys = ["document", "text_hash"]
    removals_df = stage_as_parquet(
        lines_df.groupBy(join_keys).agg(collect_set("line_no").alias("gone")), "lines"
    )
    keyed_df = docs.drop("n_lines", "n_dropped").select(
        struct("*").alias("row"), *_document_key()
    )
    text = col("row.text").cast("string")
    dropped_line_nos = col("gone")

    def join_remaining_lines(lines: Column) -> Column:
        line_nos = array_except(sequence(lit(0), size(lines) - 1), dropped_line_nos)
        return array_join(transform(line_nos, lambda line_no: lines[line_no]), "\n")

    cleaned_text = when(dropped_line_nos.isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )
    num_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    # Force a sort-merge join: the lines to remove grow with the corpus, so never broadcast them.
    cleaned_df = keyed_df.join(removals_df.hint("merge"), join_keys, "left").select(
        col("row").withField("text", cleaned_text).alias("row"),
        (coalesce(num_newlines, lit(0)) + 1).cast("long").alias("n_lines"),
        coalesce(array_size(dropped_line_nos), lit(0)).cast("long").alias("n_dropped"),
    )
    return cleaned_df.select("row.*", "n_lines", "n_dropped")


@dataclass
class _IndexManifest:
    """Index metadata: the run folders by level and the folder of duplicate lines for each batch."""

    buckets: int
    levels: list[list[str]] = field(default_factory=lambda: [[]])
    repeats: list[str] = field(default_factory=list)

    @property
    def layout(self) -> BucketSpec:
        return BucketSpec(RUN_SCHEMA, self.buckets, HASH_COLUMNS)


class LineIndex:
    """Incremental index of line hashes stored at `path`. The first batch containing a line owns it.

    A batch is committed once its manifest file exists, so a failed batch leaves the index unchanged
    and the same path can be reopened for later batches. `buckets` applies only to a new index.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int, runs_per_level: int = 2
    ):
        if buckets < 1 or runs_per_level < 2:
            raise ValueError("an index needs a bucket, and at least two runs per level")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._buckets = buckets
        self._runs_per_level = runs_per_level

    @property
    def runs_by_level(self) -> list[int]:
        """The number of runs on each level, newest level first."""
        return [len(runs) for runs in self._contents().levels]

    def add(self, lines_df: DataFrame, batch_id: int) -> None:
        """Index the next batch of `hash_lines` rows, numbered from 0. Re-adding a batch is a no-op.

        Within a batch the largest document id owns a line. `lines_df` is read twice, so stage it first.
        """
        manifest = self._contents()
        if batch_id < len(manifest.repeats):
            return
        if batch_id > len(manifest.repeats):
            raise ValueError(
                f"the next batch is {len(manifest.repeats)}, not {batch_id}"
            )
        with default_settings(self._spark, ORDERED_SCAN_CONF):
            self._compact(manifest)
            new_run = self._write_run(
                manifest.layout.deal(self._unseen(lines_df, manifest)), manifest
            )
        owners_df = self._read_run(new_run, manifest)
        duplicates_folder = f"repeats-{uuid.uuid4().hex}"
        duplicates_df = lines_df.join(
            owners_df.hint("merge"), [*HASH_COLUMNS, "document"], "left_anti"
        )
        duplicates_df.write.parquet(f"{self._folder.path}/{duplicates_folder}")

        manifest.levels[0].append(new_run)
        manifest.repeats.append(duplicates_folder)
        self._folder.create(f"batch-{batch_id:012d}.json", json.dumps(asdict(manifest)))

    def unseen(self, lines_df: DataFrame) -> DataFrame:
        """Return the hashes in `lines_df` not yet indexed, each with its largest `document`."""
        return self._unseen(lines_df, self._contents())

    def repeats(self, min_documents: int = 2) -> DataFrame:
        """Return the non-owner occurrences of lines seen in at least `min_documents` documents."""
        folders = [f"{self._folder.path}/{name}" for name in self._contents().repeats]
        duplicates_df = self._spark.read.schema(LINE_SCHEMA).parquet(*folders)
        doc_counts_df = duplicates_df.groupBy(HASH_COLUMNS).agg(
            (count_distinct("document") + 1).alias("holders")
        )
        frequent_df = stage_as_parquet(
            doc_counts_df.filter(col("holders") >= min_documents).select(HASH_COLUMNS),
            "shared",
        )
        return join_lookup(
            duplicates_df,
            frequent_df,
            HASH_COLUMNS,
            ["document", "line_no"],
            "left_semi",
        )

    def _contents(self) -> _IndexManifest:
        latest_file = self._folder.last_name("batch-*.json")
        if latest_file is None:
            return _IndexManifest(self._buckets)
        return _IndexManifest(**json.loads(self._folder.read(latest_file)))

    def _unseen(self, lines_df: DataFrame, manifest: _IndexManifest) -> DataFrame:
        unseen_df = lines_df.groupBy(HASH_COLUMNS).agg(
            F.max("document").alias("document")
        )
        # The null check is always true. It stops the optimizer from pushing the join below the
        # aggregation, which would send every occurrence of a frequent line to one task.
        join_condition = expr(
            "high = run_high AND low = run_low AND document IS NOT NULL"
        )
        for name in chain(*manifest.levels):
            run = (
                self._read_run(name, manifest)
                .select(HASH_COLUMNS)
                .toDF("run_high", "run_low")
            )
            unseen_df = unseen_df.join(run.hint("merge"), join_condition, "left_anti")
        return unseen_df

    def _compact(self, manifest: _IndexManifest) -> None:
        """Merge the runs of each full level into a single run on the next level."""
        levels = manifest.levels
        for level in count():
            if len(levels[level]) < self._runs_per_level:
                return
            merged_df = reduce(
                _merge_runs, (self._read_run(run, manifest) for run in levels[level])
            )
            if level + 1 == len(levels):
                levels.append([])
            levels[level + 1].append(self._write_run(merged_df, manifest))
            levels[level] = []

    def _write_run(self, hashes_df: DataFrame, manifest: _IndexManifest) -> str:
        name = f"run-{uuid.uuid4().hex}"
        manifest.layout.append(hashes_df, f"{self._folder.path}/{name}")
        return name

    def _read_run(self, name: str, manifest: _IndexManifest) -> DataFrame:
        return manifest.layout.read(self._spark, f"{self._folder.path}/{name}")


def _merge_runs(run: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two runs with disjoint hashes, bucket by bucket."""
    joined_df = run.join(
        other.withColumnRenamed("document", "other").hint("merge"), HASH_COLUMNS, "full"
    )
    return joined_df.select(
        *HASH_COLUMNS, coalesce("document", "other").alias("document")
    )


def _text() -> Column:
    return col("text").cast("string")


def _document_key() -> tuple[Column, Column]:
    """Return a row's document id and a hash identifying the text that its line numbers refer to."""
    document = coalesce(col("doc_id").cast("long"), lit(LOWEST_ID))
    return document.alias("document"), xxhash64(_text()).alias("text_hash")
