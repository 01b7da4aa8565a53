"""Store a corpus as Huffman-encoded token ids, in document order and with random access.

A dataset directory contains two Parquet tables. `codebook` stores the code length of every token id
in the corpus, which defines a canonical Huffman code. `documents` has one row per document, sorted
by ascending `doc_id` within and across files, with `start` (the global token offset), `n_tokens`,
the encoded `bits`, and `checkpoints` (the bit offset of each token block). Files are committed by
Spark's writer, so any storage backend works and task retries leave no partial output.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    substr,
)

from brandtally.llm.batches import (
    batch_slices_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
    batch_slices,
    split_bytes,
)
from brandtally.llm.huffman import (
    IDS_PER_BLOCK,
    HuffmanCode,
    block_counts,
    compute_code_lengths,
)
from brandtally.llm.tokens import Vocabulary, map_token_ids
from brandtally.runtime import stage_as_parquet

CODEBOOK_SCHEMA = "token_id long, length int"
DOCUMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)
MAX_FILES = 100_000
ENCODE_BATCH_BYTES = 1 << 19
DECODE_BATCH_BLOCKS = 6_000

Batches = Iterable[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    max_code_bits: int = 18,
    ids_per_file: int = 16_000_000,
) -> None:
    """Encode each document's full `text` and write the token ids to `output_dir`, which must be new.

    Each text is tokenized once. The Huffman code is built from corpus-wide token counts, and only
    encoded documents are shuffled. Each file holds about `ids_per_file` tokens, or more if the file
    count would otherwise exceed `MAX_FILES`.

    Null or empty text yields only the end-of-document id, and long texts span multiple blocks. Rows
    with duplicate ids are all written, ordered by `bits`, and rows with a null `doc_id` sort first.
    Other columns are ignored. Empty input produces empty files.
    """
    vocab_size = vocabulary.size
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def build_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        packed_ids = split_bytes(ids.astype(id_dtype), offsets)
        return pa.record_batch(
            {"doc_id": doc_ids, "n_tokens": np.diff(offsets), "ids": packed_ids}
        )

    schema = "doc_id long, n_tokens long, ids binary"
    tokens_df = stage_as_parquet(
        map_token_ids(docs, vocabulary, build_batch, schema), "token-ids"
    )
    counts = _count_token_ids(tokens_df, id_dtype, vocab_size)
    code_lengths = compute_code_lengths(counts, max_code_bits)
    used_ids = np.flatnonzero(code_lengths)
    codebook = pa.table(
        {"token_id": used_ids, "length": code_lengths[used_ids].astype(np.int32)}
    )
    docs.sparkSession.createDataFrame(codebook).coalesce(1).write.parquet(
        f"{output_dir}/codebook"
    )

    bounds = _compute_file_bounds(
        tokens_df, min(MAX_FILES, math.ceil(counts.sum() / ids_per_file))
    )
    file_window = Window.partitionBy("file").orderBy("doc_id", "bits", "n_tokens")
    running_total = F.sum("n_tokens").over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("file_start") + running_total - col("n_tokens")
    (
        _huffman_encode(tokens_df, id_dtype, code_lengths, bounds)
        .repartitionById(len(bounds) + 1, "file")
        .join(broadcast(_compute_file_offsets(tokens_df, bounds)), "file")
        .select("doc_id", start.alias("start"), "n_tokens", "checkpoints", "bits")
        .write.parquet(f"{output_dir}/documents")
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and decoded `ids` (little-endian uint32)."""
    return _huffman_decode(
        spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{input_dir}/documents"), input_dir
    )


def read_token_range(
    spark: SparkSession, input_dir: str, range_start: int, range_end: int
) -> DataFrame:
    """Read the tokens at global offsets `[range_start, range_end)`, in `read_token_files` format.

    Only blocks that overlap the range are decoded, regardless of document length.
    """
    encoded_df = spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{input_dir}/documents")
    start = col("start")
    num_tokens = col("n_tokens")
    relative_start = greatest(range_start - start, lit(0))
    relative_end = least(range_end - start, num_tokens)
    skipped_blocks = floor(relative_start / IDS_PER_BLOCK)
    blocks_df = encoded_df.filter(
        (start < range_end) & (relative_start < relative_end)
    ).withColumns(
        {
            "start": start + skipped_blocks * IDS_PER_BLOCK,
            "n_tokens": relative_end - skipped_blocks * IDS_PER_BLOCK,
            "checkpoints": F.slice(
                "checkpoints",
                skipped_blocks + 1,
                ceil(relative_end / IDS_PER_BLOCK) - skipped_blocks,
            ),
        }
    )
    return _huffman_decode(blocks_df, input_dir).withColumns(
        {
            "start": start + relative_start,
            "n_tokens": num_tokens - relative_start,
            "ids": substr("ids", 4 * relative_start + 1),
        }
    )


def _count_token_ids(
    tokens_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Per-task and final results have at most one row per id."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for span in batch_slices_by_bytes(batch["ids"], ENCODE_BATCH_BYTES):
                data, _ = flatten_bytes(batch["ids"][span])
                totals += np.bincount(data.view(id_dtype), minlength=vocab_size)
        used_ids = np.flatnonzero(totals)
        yield pa.record_batch({"token_id": used_ids, "count": totals[used_ids]})

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "token_id long, count long"
    )
    counts_table = (
        partial_counts_df.groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[counts_table["token_id"].to_numpy()] = counts_table["count"].to_numpy()
    return counts


def _compute_file_bounds(tokens_df: DataFrame, num_files: int) -> np.ndarray:
    """Return `doc_id` boundaries that split the documents into roughly equal-sized ranges."""
    if num_files < 2:
        return np.empty(0, np.int64)
    quantiles = lit(np.arange(1, num_files) / num_files)
    bounds = tokens_df.agg(
        percentile_approx("doc_id", quantiles, max(1_000, 4 * num_files))
    ).first()[0]
    return np.unique(np.array(bounds or [], np.int64))


def _assign_files(doc_ids: pa.Array, bounds: np.ndarray) -> np.ndarray:
    sort_keys = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    return np.searchsorted(bounds, sort_keys).astype(np.int32)


def _compute_file_offsets(tokens_df: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Return each file's starting token offset. The result has at most `MAX_FILES` rows."""

    def assign_file_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_ids = _assign_files(batch["doc_id"], bounds)
            yield pa.record_batch({"file": file_ids, "size": batch["n_tokens"]})

    assigned_df = tokens_df.select("doc_id", "n_tokens").mapInArrow(
        assign_file_ids, "file int, size long"
    )
    file_sizes_df = assigned_df.groupBy("file").agg(F.sum("size").alias("size"))
    start = F.sum("size").over(Window.orderBy("file")) - col("size")
    return file_sizes_df.select("file", start.alias("file_start"))


def _huffman_encode(
    tokens_df: DataFrame,
    id_dtype: np.dtype,
    code_lengths: np.ndarray,
    bounds: np.ndarray,
) -> DataFrame:
    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths)
        for batch in batches:
            for span in batch_slices_by_bytes(batch["ids"], ENCODE_BATCH_BYTES):
                chunk = batch[span]
                data, offsets = flatten_bytes(chunk["ids"])
                bits, encoded_offsets, checkpoints = codec.encode(
                    data.view(id_dtype), offsets // id_dtype.itemsize
                )
                block_offsets = sizes_to_offsets(
                    block_counts(chunk["n_tokens"].to_numpy())
                )
                yield pa.record_batch(
                    {
                        "file": _assign_files(chunk["doc_id"], bounds),
                        "doc_id": chunk["doc_id"],
                        "n_tokens": chunk["n_tokens"],
                        "checkpoints": pa.ListArray.from_arrays(
                            block_offsets, checkpoints
                        ),
                        "bits": split_bytes(bits, encoded_offsets),
                    }
                )

    schema = (
        "file int, doc_id long, n_tokens long, checkpoints array<long>, bits binary"
    )
    return tokens_df.mapInArrow(encode_partition, schema)


def _huffman_decode(encoded_df: DataFrame, input_dir: str) -> DataFrame:
    reader = encoded_df.sparkSession.read.schema(CODEBOOK_SCHEMA)
    codebook = reader.parquet(f"{input_dir}/codebook").toArrow()
    token_ids = codebook["token_id"].to_numpy()
    code_lengths = np.zeros(token_ids.max(initial=0) + 1, np.uint8)
    code_lengths[token_ids] = codebook["length"].to_numpy()

    def decode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths)
        for batch in batches:
            doc_lengths = batch["n_tokens"].to_numpy()
            for span in batch_slices(block_counts(doc_lengths), DECODE_BATCH_BLOCKS):
                chunk = batch[span]
                checkpoints = chunk["checkpoints"].flatten().to_numpy()
                ids = codec.decode(
                    *flatten_bytes(chunk["bits"]), checkpoints, doc_lengths[span]
                )
                yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids",
                    split_bytes(
                        ids.astype("<u4", copy=False),
                        sizes_to_offsets(doc_lengths[span]),
                    ),
                )

    return encoded_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
