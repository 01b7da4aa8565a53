"""Predefined corpus jobs that each take a SparkSession and an input folder.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and
`embeddings` (vec_id, embedding, label), stored as `<table>.parquet`. Tokenization jobs load their
tokenizer files from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from brandtally.llm.alignment import align_tokens, count_links, score_links
from brandtally.llm.embedding_dedup import group_near_duplicate_vectors
from brandtally.llm.frames import SMALL_BATCH_CONF
from brandtally.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from brandtally.llm.licenses import scan_licenses
from brandtally.llm.line_dedup import drop_repeated_lines
from brandtally.llm.merkle import (
    build_manifest,
    compute_leaf_hashes,
    compute_root_from_proof,
    build_leaf_versions,
)
from brandtally.llm.mixing import (
    Mixture,
    TemperatureTarget,
    assign_sample_counts,
    estimated_tokens,
    fit_rates,
)
from brandtally.llm.packing import PackingRules, split_into_pieces, pack_pieces
from brandtally.llm.sharding import assign_shards
from brandtally.llm.simhash import group_by_simhash
from brandtally.llm.token_files import read_token_files, write_token_files
from brandtally.llm.token_pairs import TokenizerPair
from brandtally.llm.tokens import Vocabulary
from brandtally.llm.topics import TopicModel, assign_topics, fit_topics, term_vector
from brandtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from brandtally.llm.vector_search import (
    build_approximation_files,
    quantize_vectors,
    top_k,
)
from brandtally.runtime import default_settings, scratch_folder, stage_as_parquet

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
TOXICITY_THRESHOLD = 0.7
DUPLICATE_COSINE_THRESHOLD = 0.93
QUERY_SAMPLE_INTERVAL = 50
NUM_SHARDS = 16
SHARED_LINE_MIN_LENGTH = 20
SHARED_LINE_MIN_DOCUMENTS = 3
PACKING = PackingRules(tokens=4096, documents=512)
MIXTURE = Mixture(
    targets={
        "topic": TemperatureTarget(0.9),
        "lang": {"en": 0.55, "de": 0.165, "fr": 0.165, "es": 0.12},
        "source": TemperatureTarget(0.5),
    },
    budget=0.5,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the holdout set, the third of the corpus excluded from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return fold.eqNullSafe(1).alias("held_out")


def build_mixing_features(docs: DataFrame) -> tuple[DataFrame, TopicModel]:
    """Return each document's `tokens` and `MIXTURE` dimensions, plus the fitted topic model."""
    text, terms = col("text"), col("terms")
    feature_columns = estimated_tokens(text).alias("tokens"), term_vector(text).alias(
        "terms"
    )
    features = stage_as_parquet(
        docs.select("doc_id", "source", "lang", *feature_columns), "term-vectors"
    )
    topic_model = fit_topics(features, terms)
    with_topics = assign_topics(features, terms, topic_model)
    return (
        with_topics.select("doc_id", "source", "lang", "topic", "tokens"),
        topic_model,
    )


def language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Train language identification dictionaries on documents outside the holdout set."""
    return train_language_model(table(spark, folder, "documents").filter(~held_out()))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on labels outside the holdout set."""
    labels = table(spark, folder, "labels").filter(~held_out())
    return train_toxicity_model(table(spark, folder, "documents"), labels)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces that fit a sequence, each with token `ids` and their checksum."""
    vocabulary = _load_vocabulary(tokenizer_dir, "word_bpe_49k.json", end_id=1)
    return _with_checksum(split_into_pieces(docs, vocabulary, PACKING))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses and the IDs of the matching sentences."""
    scanned = scan_licenses(table(spark, folder, "documents"))
    delimited_columns = (
        array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    )
    return scanned.select("doc_id", "license", "category", *delimited_columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    features, _ = build_mixing_features(table(spark, folder, "documents"))
    sample_counts = assign_sample_counts(
        features, fit_rates(features, MIXTURE, col("tokens"))
    )
    return sample_counts.withColumn("kept", col("copies") > 0).drop("copies")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    return group_near_duplicate_vectors(
        table(spark, folder, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = group_by_simhash(
        table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as encoded token IDs, then read the files back and return an index."""
    output_dir = scratch_folder(spark, "token-files")
    vocabulary = _load_vocabulary(tokenizer_dir, "byte_bpe_50k.json", end_id=2)
    write_token_files(table(spark, folder, "documents"), output_dir, vocabulary)
    return _with_checksum(read_token_files(spark, output_dir)).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language by compression and flag low-margin predictions."""
    predictions = identify_languages(
        table(spark, folder, "documents"), language_model(spark, folder)
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each one's sequence and offset."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), PACKING)


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by integer inner product."""
    vectors = quantize_vectors(table(spark, folder, "embeddings"), scale=256)
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_k(queries, build_approximation_files(vectors), k=5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    model = toxicity_model(spark, folder)
    scored = score_toxicity(
        table(spark, folder, "documents"), model, TOXICITY_THRESHOLD
    )
    return scored.select("doc_id", held_out(), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards with equal row counts, stratified by source.

    `law` records that shards are balanced by row count. `grown_shard` is null because adding a
    shard would redistribute documents across all shards.
    """
    utf8 = coalesce(col("text").cast("string"), lit("")).cast("binary")
    digests = table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (length(utf8).cast("long") + 1).alias("size"),
        crc32(utf8).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(digests, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and a hash of each remaining text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(
        docs, SHARED_LINE_MIN_LENGTH, SHARED_LINE_MIN_DOCUMENTS
    )
    text_hash = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_hash)


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document across two tokenizers and score its links by corpus frequency."""
    filenames = "byte_bpe_50k.json", "piece_bpe_32k.model"
    tokenizers = TokenizerPair(
        *(_tokenizer_path(tokenizer_dir, name) for name in filenames)
    )
    count_columns = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "byte_cuts",
        "n_links": "links",
    }
    summaries = align_tokens(table(spark, folder, "documents"), tokenizers).select(
        "doc_id",
        *(
            size(array).cast("long").alias(name)
            for name, array in count_columns.items()
        ),
        when(col("groups") == "", "")
        .otherwise(sha2("groups", 256))
        .alias("groups_sha256"),
        "links",
    )
    with default_settings(spark, SMALL_BATCH_CONF):
        aligned = stage_as_parquet(summaries, "alignment")
        scored = score_links(aligned, count_links(aligned))
        columns = "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
        return stage_as_parquet(scored.select(*columns), "link-scores")


def manifest_proofs(
    docs: DataFrame, edits: Mapping[str, Column] | None = None
) -> DataFrame:
    """Summarize each document's Merkle proof and check whether it still verifies after `edits`."""
    leaves = compute_leaf_hashes(docs, edits=edits)
    siblings = concat_ws("", flatten("proof.siblings"))
    computed_root = coalesce(
        "version_root", compute_root_from_proof(col("leaf"), col("proof"))
    )
    proofs = build_leaf_versions(build_manifest(leaves), changes=leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        computed_root.alias("folded_root"),
    )
    return proofs.withColumn("verified", col("folded_root") == col("root"))


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _load_vocabulary(tokenizer_dir: str | None, name: str, end_id: int) -> Vocabulary:
    return Vocabulary(_tokenizer_path(tokenizer_dir, name), end_id)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids"))
