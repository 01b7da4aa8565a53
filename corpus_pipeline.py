"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory, whose
`documents` and `labels` tables train the two classifiers. All stages but the last only filter rows
and preserve any extra columns, regardless of name. Every stage processes texts of any length
without truncation and accepts nulls in any column. Duplicate rows are treated identically, except
that deduplication keeps only one. Empty input produces empty output.

The stages limit the size of batches sent to Python workers, unless the session already sets a
limit. `run` and `run_with_checkpoints` restore the config when they finish. A stage called directly
has to leave the limit set, because its result is evaluated lazily.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
import functools
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from brandtally.llm import queries
from brandtally.llm.frames import SMALL_BATCH_CONF
from brandtally.llm.language import identify_languages
from brandtally.llm.mixing import fit_rates, mix_documents
from brandtally.llm.packing import pack_pieces
from brandtally.llm.simhash import drop_near_duplicates
from brandtally.llm.topics import assign_topics, term_vector
from brandtally.llm.toxicity import score_toxicity
from brandtally.runtime import default_settings, stage_as_parquet
from brandtally.storage.files import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_batch_size_limit(stage: Stage) -> Stage:
    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for conf_key, limit in SMALL_BATCH_CONF.items():
            if spark.conf.get(conf_key, None) is None:
                spark.conf.set(conf_key, limit)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_batch_size_limit
def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an ambiguous language (e.g. tied scores), no text or no letters."""
    predictions = identify_languages(
        _wrap_documents(docs, "text"), queries.language_model(spark, sf_dir)
    )
    return predictions.filter(~col("rejected")).select("document.*")


@_with_batch_size_limit
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    model = queries.toxicity_model(spark, sf_dir)
    scored_df = score_toxicity(
        _wrap_documents(docs, "text"), model, queries.TOXICITY_THRESHOLD
    )
    return scored_df.filter(col("predicted") == 0).select("document.*")


@_with_batch_size_limit
def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens at the target proportions, using topics fitted on `docs`.

    A null source or language forms its own group. Null or empty text has no topic.
    """
    features_df, topics = queries.build_mixing_features(docs)
    rates = fit_rates(features_df, queries.MIXTURE, col("tokens"))
    wrapped_docs = _wrap_documents(docs, "doc_id", "text", "lang", "source")
    docs_with_topics = assign_topics(wrapped_docs, term_vector(col("text")), topics)
    return mix_documents(docs_with_topics.drop("text"), rates).select("document.*")


@_with_batch_size_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token IDs into 4096-token sequences. Null text yields only the EOS token.

    Best-fit ties go to the sequence that was opened first.
    """
    packed_df = pack_pieces(queries.token_pieces(docs), queries.PACKING)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    with default_settings(spark, SMALL_BATCH_CONF):
        for name, stage in STAGES:
            docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage to `<output>/<stage>` and return the results by stage.

    A stage's directory appears only once it is complete, and completed stages are skipped.
    Repeating the call therefore resumes an interrupted run; different inputs need a new `output`.
    """
    output_dir, results = Folder(spark, output), {}
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.exists(name):
            staging_path = f"_drafts/{uuid.uuid4().hex}"
            with default_settings(spark, SMALL_BATCH_CONF):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output}/{staging_path}", compression="zstd"
                )
            output_dir.rename(staging_path, name)
        docs = results[name] = spark.read.parquet(f"{output}/{name}")
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; finished ones are kept"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    for name, df in run_with_checkpoints(spark, args.tables, args.output).items():
        print(f"{name}: {df.count():,} rows")


def _wrap_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and nest the full row in `document` so operators cannot overwrite it."""
    return docs.select(*input_cols, struct("*").alias("document"))


if __name__ == "__main__":
    main()
