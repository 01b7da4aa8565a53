"""Integration tests for the built-in corpus jobs and the pipeline, using the shared tables."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from brandtally.llm import queries
from brandtally.llm.frames import SMALL_BATCH_CONF
from brandtally.queries.sql import statement_for
from brandtally.runtime import default_settings, stage_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    reference_simhash,
    reference_components,
    table,
    unpack_ids,
)
from tests.support import assert_rows_equal, rows

# In tables this small, some mixture groups have too few tokens to reach their target.
pytestmark = pytest.mark.filterwarnings("ignore::brandtally.llm.mixing.TargetMissed")


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {
        row.doc_id: row
        for row in sorted(queries.table(spark, folder, "documents").collect())
    }


@pytest.fixture(scope="module")
def labels(spark, folder):
    return {row.doc_id: row for row in queries.table(spark, folder, "labels").collect()}


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_detects_all_license_notices(spark, folder, documents):
    scanned = queries.document_licenses(spark, folder).collect()
    actual = {row.doc_id for row in scanned if row.license}
    markers = ("Licensed under", "licensed under", "Released under", "rights reserved")
    assert actual and actual == {
        n for n, d in documents.items() if any(m in d.text for m in markers)
    }


def test_mixture_meets_language_targets_and_token_budget(spark, folder):
    mixture_rows = queries.mixed_sources(spark, folder).collect()
    expected_tokens = Counter()
    for row in mixture_rows:
        expected_tokens[row.lang] += row.tokens * row.rate
    budget = queries.MIXTURE.budget * sum(row.tokens for row in mixture_rows)
    targets = {
        lang: share * budget for lang, share in queries.MIXTURE.targets["lang"].items()
    }
    assert expected_tokens == pytest.approx(targets, rel=0.01)


def test_language_accuracy_on_held_out_documents(spark, folder, documents):
    predictions = queries.document_languages(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    correct = [
        row.lang_pred == documents[row.doc_id].lang and not row.rejected
        for row in held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored = queries.document_toxicity(spark, folder).filter("held_out")
    labelled = scored.join(queries.table(spark, folder, "labels"), "doc_id")
    confusion_matrix = Counter(labelled.select("toxic", "predicted").collect())
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_token_file_index_matches_reference_token_ids(
    spark, folder, documents, byte_vocabulary
):
    expected, start = [], 0
    encoded = reference_token_ids(
        byte_vocabulary, [row.text for row in documents.values()]
    )
    for doc_id, ids in zip(documents, encoded, strict=True):
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(queries.token_file_index(spark, folder).collect()) == expected


@pytest.mark.parametrize(
    "job", [queries.highest_inner_products, queries.deduplicated_lines]
)
def test_jobs_match_reference_sql(spark, folder, job):
    conn = duckdb.connect()
    for name in ("documents", "embeddings"):
        conn.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = conn.sql(statement_for(job)).fetchall()
    assert expected
    assert_rows_equal(job(spark, folder).collect(), expected)


def test_embedding_duplicates_match_reference(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 32)).repeat(5, axis=0) + 0.22 * rng.normal(
        size=(300, 32)
    )
    vectors = vectors.astype(np.float32).astype(float)
    labels = rng.integers(0, 2, 300)
    input_rows = zip(range(300), vectors.tolist(), labels.tolist(), strict=True)
    schema = "vec_id long, embedding array<float>, label int"
    table(spark, input_rows, schema).write.parquet(str(tmp_path / "embeddings.parquet"))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_components(range(300), np.argwhere(adjacency).tolist())
    actual = queries.embedding_duplicates(spark, str(tmp_path))
    assert actual.columns == ["vec_id", "n_links", "component_id", "kept"]
    expected = [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(300)
    ]
    assert sorted(actual.collect()) == expected


def test_simhash_duplicates_match_reference(spark, folder, documents):
    hashes = {doc_id: reference_simhash(row.text) for doc_id, row in documents.items()}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    components = reference_components(hashes, edges)
    actual = rows(
        queries.simhash_duplicates(spark, folder),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert edges and sorted(actual) == [
        (n, f"{hashes[n]:016x}", components[n]) for n in hashes
    ]


def test_packed_pieces_match_reference(spark, folder, documents, word_vocabulary):
    encoded = reference_token_ids(
        word_vocabulary, [row.text for row in documents.values()]
    )
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(piece := ids[start : start + 4096]),
            checksum(piece),
        )
        for doc_id, ids in zip(documents, encoded, strict=True)
        for start in range(0, len(ids), 4096)
    ]
    actual = queries.packed_pieces(spark, folder).collect()
    seq_lens = Counter()
    assert (
        sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in actual)
        == expected
    )
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == seq_lens[row.sequence_id]
        seq_lens[row.sequence_id] += row.length
    assert (
        max(seq_lens.values()) <= 4096
        and len(seq_lens) <= 1.01 * seq_lens.total() / 4096 + 1
    )


def test_shards_cover_all_documents_and_are_balanced(spark, folder, documents):
    actual = sorted(queries.document_shards(spark, folder).collect())
    texts = [row.text.encode() for row in documents.values()]
    assert [(r.size, r.text_crc32) for r in actual] == [
        (len(t) + 1, zlib.crc32(t)) for t in texts
    ]
    assert set(Counter(row.shard for row in actual).values()) == {62, 63}


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, documents, labels, word_vocabulary
):
    # Train the classifiers on the larger tables: a few dozen toxic texts lack most rare insults.
    folder = str(data_dir / "sf0.1")
    edge_cases = [(n and 10_000 + n, *rest) for n, *rest in EDGE_CASE_ROWS]
    docs = table(
        spark, [row[:4] for row in documents.values()] + edge_cases, clashing=True
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    stage_rows = [docs.collect()]
    for name, stage in filters:
        docs = stage_as_parquet(stage(spark, docs, folder), name)
        stage_rows.append(docs.collect())
        assert stage_rows[-1][0].asDict().keys() == stage_rows[0][0].asDict().keys()
        assert Counter(stage_rows[-1]) < Counter(stage_rows[-2])
    identified, non_toxic, deduped, mixed = (
        {row.doc_id for row in rows} for rows in stage_rows[1:]
    )

    assert len(identified & set(documents)) >= 990 and not identified & {
        10_001,
        10_002,
        10_004,
    }
    counts = Counter((row.toxic, n in non_toxic) for n, row in labels.items())
    assert (
        counts[1, True] <= 0.15 * counts[1, False]
        and counts[0, False] <= 0.02 * counts[0, True]
    )
    assert (
        len({row.text for row in stage_rows[3]}) == len(deduped) == len(stage_rows[3])
    )
    assert 10_006 in deduped and 10_007 not in deduped
    assert 0.35 < len(mixed) / len(deduped) < 0.7

    packed = defaultdict(list)
    for piece in sorted(
        pack(spark, docs, folder).collect(), key=lambda piece: piece.start
    ):
        packed[piece.doc_id] += unpack_ids(piece.ids)
    encoded = reference_token_ids(word_vocabulary, [row.text for row in stage_rows[4]])
    assert packed == {
        row.doc_id: ids for row, ids in zip(stage_rows[4], encoded, strict=True)
    }


def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, folder, odd_docs, word_vocabulary
):
    *filters, pack = (stage for _, stage in corpus_pipeline.STAGES)
    with default_settings(spark, SMALL_BATCH_CONF):
        results = [stage(spark, odd_docs, folder).collect() for stage in filters]
        pieces = pack(spark, odd_docs, folder).collect()
    assert all(Counter(result) <= Counter(odd_docs.collect()) for result in results)

    identified, non_toxic, deduped, mixed = (
        Counter(r.doc_id for r in result) for result in results
    )
    assert not identified.keys() & {1, 2, 3, 4} and identified[6] == 2 * identified[7]
    assert {1, 2, 3, 4} <= non_toxic.keys() and non_toxic[6] == 2 * non_toxic[7]
    assert deduped == dict.fromkeys([-8, 1, 4, 5, 6, None], 1)
    assert mixed and mixed[6] in (0, 2)
    encoded = reference_token_ids(
        word_vocabulary, [text for _, text, *_ in EDGE_CASE_ROWS]
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded))
    assert [unpack_ids(piece.ids) for piece in pieces if piece.doc_id in (1, 2)] == [
        [1],
        [1],
    ]


def test_pipeline_handles_empty_input_and_restores_spark_conf(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (conf_key,) = SMALL_BATCH_CONF
    spark.conf.unset(conf_key)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.get(conf_key, None) is None
