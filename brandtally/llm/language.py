"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is assigned
the language whose dictionary compresses it to the fewest bytes. The prediction is rejected if
another dictionary does nearly as well.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    length,
    sort_array,
    struct,
    xxhash64,
)

from brandtally.llm.frames import uniform, sanitize_utf8_text, with_struct_fields
from brandtally.operators.skew import join_lookup, top_n_rows
from brandtally.runtime import stage_as_parquet

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"
MAX_ENTRY_LENGTH = 48
# In longer segments, back-references would point to the text itself more than to the dictionary.
SEGMENT_BYTES = 1024
# The compressor stores input uncompressed unless it saves enough, which hides differences of a few
# bytes between dictionaries. This padding guarantees sufficient savings.
TAIL_PADDING = bytes(32)
NON_LETTER_BYTES = (string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, in descending order of training document count."""

    dictionaries: dict[str, bytes]


def train_language_model(
    docs: DataFrame,
    sample_documents: int = 1_000,
    dictionary_bytes: int = 1 << 16,
    model_bytes: int = 1 << 24,
) -> LanguageModel:
    """Build the dictionaries from about `sample_documents` full texts per `lang`.

    Each dictionary is capped at `dictionary_bytes` or an equal share of `model_bytes`, whichever is
    smaller, so any number of languages is supported. `doc_id` is used only for sampling; duplicate
    rows are sampled together and each contributes to the word counts. Frequency ties are broken by
    word hash. Rows with no language or no letters are ignored, and empty input yields an empty model.
    """
    labelled_df = docs.select(
        "doc_id", col("lang").cast("string"), sanitize_utf8_text()
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts_df = labelled_df.groupBy("lang").agg(
        approx_count_distinct(xxhash64("doc_id")).alias("size")
    )
    staged_counts_df = stage_as_parquet(counts_df, "languages")
    bytes_per_language = max(
        model_bytes // max(staged_counts_df.count(), 1), MAX_ENTRY_LENGTH + 1
    )
    dictionary_bytes = min(dictionary_bytes, bytes_per_language)

    @arrow_udf("array<binary>")
    def extract_entries(texts: pa.Array) -> pa.Array:
        return pa.array(
            (list(_entries(text.as_py())) for text in texts), pa.list_(pa.binary())
        )

    with_counts_df = join_lookup(
        labelled_df, staged_counts_df, ["lang"], ["doc_id"], "inner"
    )
    sample_df = with_counts_df.filter(
        uniform("doc_id") * col("size") < sample_documents
    )
    entry_groups = sample_df.select(
        "lang", explode(extract_entries("text")).alias("entry")
    ).groupBy("lang", "entry")
    order = [desc("count"), xxhash64("entry")]
    ranked_df = top_n_rows(
        entry_groups.count(), order, dictionary_bytes // 2, per=["lang"]
    )
    cumulative_bytes = F.sum(length("entry")).over(
        Window.partitionBy("lang").orderBy("rank_no")
    )
    # Put the most frequent words last, where back-references to them are cheapest.
    rarest_first = sort_array(collect_list(struct("rank_no", "entry")), asc=False)[
        "entry"
    ]
    selected_df = ranked_df.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= dictionary_bytes
    )
    lang_rows = (
        selected_df.groupBy("lang")
        .agg(rarest_first.alias("entries"))
        .join(staged_counts_df, "lang")
        .collect()
    )
    lang_rows.sort(key=lambda row: (-row.size, row.lang))
    return LanguageModel({row.lang: b"".join(row.entries) for row in lang_rows})


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each `text`, adding or replacing `lang_pred`, `score` and `rejected`.

    The score is the margin: the fraction of bytes the best dictionary saves over the runner-up, or
    over no dictionary if the model has one language. A text below `min_margin` is rejected but
    keeps its prediction; ties go to the more frequent language. If the text is null or has no
    letters, or the model has no languages, the result is `und` with score 0 and is rejected.
    All words are compressed in order, including repeats; long texts are split into segments and
    never truncated. Only `text` is read, so duplicate rows get identical predictions. Empty input
    yields empty output.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(model.dictionaries)

    @arrow_udf(PREDICTION_SCHEMA)
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = list(dictionaries_bc.value)
        dictionaries = list(dictionaries_bc.value.values())
        size_fns = [
            _make_compressed_size_fn(content)
            for content in dictionaries + [b""] * (len(dictionaries) == 1)
        ]

        def predict_language(text: str | None) -> tuple[str, float, bool]:
            if not languages or not any(map(str.isalpha, text or "")):
                return UNDETERMINED, 0.0, True
            words = b" ".join([b"", *_split_words(text), b""])
            sizes = [size_fn(words) for size_fn in size_fns]
            best, runner_up = sorted(sizes)[:2] if len(languages) > 1 else sizes
            margin = max(0.0, 1 - best / runner_up)
            return languages[sizes.index(best)], margin, margin < min_margin

        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        for texts in batches:
            yield pa.array(
                [predict_language(text.as_py()) for text in texts], result_type
            )

    return with_struct_fields(docs, predict_batches(sanitize_utf8_text()))


def _split_words(text: str) -> list[bytes]:
    """Split into lowercase words, dropping digits and punctuation, which carry no language signal."""
    return text.lower().encode().translate(None, NON_LETTER_BYTES).split()


def _entries(text: str) -> Iterator[bytes]:
    """Yield candidate dictionary entries: distinct words, or chunks for scripts without spaces."""
    for word in dict.fromkeys(_split_words(text)):
        for start in range(0, len(word), MAX_ENTRY_LENGTH):
            yield word[start : start + MAX_ENTRY_LENGTH] + b" "


def _make_compressed_size_fn(content: bytes) -> Callable[[bytes], int]:
    """Build a function that measures compressed size with one dictionary, minus fixed overhead."""
    # Scale the tables with the dictionary so that task memory stays proportional to the model size.
    table_log = min(16, max(10, len(content).bit_length()))
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        search_log=3,
        hash_log=table_log,
        chain_log=table_log,
        window_log=max(18, len(content).bit_length() + 1),
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    overhead = len(compress(TAIL_PADDING))

    def get_compressed_size(data: bytes) -> int:
        starts = range(0, len(data), SEGMENT_BYTES)
        frames = (
            compress(data[start : start + SEGMENT_BYTES] + TAIL_PADDING)
            for start in starts
        )
        return sum(max(1, len(frame) - overhead) for frame in frames)

    return get_compressed_size
