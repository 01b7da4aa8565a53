"""Line deduplication with sorted runs drops the same lines as a corpus-wide reference count."""

import random
import string
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from brandtally.llm.line_dedup import (
    LineIndex,
    drop_repeated_lines,
    hash_lines,
    remove_lines,
)
from brandtally.runtime import default_settings
from brandtally.storage.bucketed import ORDERED_SCAN_CONF
from brandtally.storage.files import Folder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extras_intact,
    generate_text,
    table,
    with_unhashable_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, rows

SCHEMA = "doc_id long, text string"
FOOTER = "Subscribe to our newsletter"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(docs, min_length=20, min_documents=3):
    def normalise(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    def should_keep(line, rank):
        ranks = ranks_by_line[normalise(line)]
        return (
            len(normalise(line)) < min_length
            or len(ranks) < min_documents
            or rank == max(ranks)
        )

    ranked = [(-(2**63) if n is None else n, n, text) for n, text in docs]
    ranks_by_line = defaultdict(set)
    for rank, _, text in ranked:
        for line in (text or "").split("\n"):
            ranks_by_line[normalise(line)].add(rank)
    for rank, doc_id, text in ranked:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, rank)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def deduplicate_lines(docs, **options):
    return drop_repeated_lines(docs, **options).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 2), (6, 3)])
def test_matches_reference_for_any_batch_count(
    spark, no_broadcast, batches, min_documents
):
    rng = random.Random(batches)
    pool = [
        generate_text(n, rng.randint(2, 6), rng.choice(["en", "fr"]))
        for n in range(400)
    ]
    transforms = [
        str,
        str.upper,
        str.title,
        " {}\r".format,
        "\t{}\v\f".format,
        "\xa0{}".format,
    ]

    def make_text():
        lines = [
            *rng.choices(pool, k=rng.randint(0, 6)),
            *[FOOTER, ""] * rng.randint(0, 2),
        ]
        return "\n".join(rng.choice(transforms)(line) for line in lines)

    docs = [(doc_id, make_text()) for doc_id in rng.sample(range(-1_000, 1_000), 300)]
    actual = deduplicate_lines(
        table(spark, docs, SCHEMA), batches=batches, min_documents=min_documents
    )
    assert_rows_equal(
        actual.collect(), reference_line_dedup(docs, min_documents=min_documents)
    )
    assert "Python" not in get_physical_plan(
        actual
    ) and "Arrow" not in get_physical_plan(actual)


def test_handles_edge_case_rows_and_boundary_values(spark):
    boundary_text = "\n".join(["😀" * 19, "😀" * 20, FOOTER, FOOTER])
    many_lines = "\n".join(f"line number {n} of a long list" for n in range(30_000))
    extra_rows = [(n, boundary_text, None, None) for n in (-(2**63) + 1, 20, 2**63 - 1)]
    extra_rows += [(n, many_lines, None, None) for n in (30, 30, 31, 32)]
    extra_rows += [
        (None, FOOTER, None, None),
        (20, f"the same id, another text\n{FOOTER}", None, None),
    ]
    docs = with_unhashable_columns(
        table(spark, EDGE_CASE_ROWS + extra_rows, clashing=True)
    )
    actual = drop_repeated_lines(
        docs.selectExpr("*", "'old' AS N_Lines", "'gone' AS gone")
    )

    expected = list(
        reference_line_dedup([row[:2] for row in EDGE_CASE_ROWS + extra_rows])
    )
    assert_rows_equal(rows(actual, "doc_id", "text", "n_lines", "n_dropped"), expected)
    assert {(1, None, 1, 0), (20, "😀" * 19, 4, 3), (30, "", 30_000, 30_000)} < set(
        expected
    )
    assert_extras_intact(actual)


def test_empty_input_returns_no_rows(no_docs):
    assert deduplicate_lines(no_docs).collect() == []


def test_runs_are_sorted_compacted_and_merged_without_a_shuffle(spark, tmp_path):
    def build_line_hashes(doc_id):
        lines = [FOOTER, *(f"sentence {n} of document {doc_id}" for n in range(40))]
        return hash_lines(table(spark, [(doc_id, "\n".join(lines))], SCHEMA))

    run_counts = []
    for batch in range(5):
        index = LineIndex(spark, str(tmp_path), buckets=8 + batch)
        index.add(build_line_hashes(batch), batch)
        run_counts.append(index.runs_by_level)
    assert run_counts == [[1], [2], [1, 1], [2, 1], [1, 0, 1]]
    assert rows(index.repeats(), "document", "line_no") == [
        (n, 0) for n in (1, 2, 3, 4)
    ]
    assert index.repeats(min_documents=6).collect() == []

    for file in tmp_path.glob("run-*/*.parquet"):
        hashes = pq.read_table(file)["high"].to_pylist()
        assert hashes == sorted(hashes)
    with default_settings(spark, ORDERED_SCAN_CONF):
        plan = get_physical_plan(index.unseen(build_line_hashes(9)))
    assert plan.count("SortMergeJoin") == plan.count("LeftAnti") == 2
    assert plan.count("Exchange") == plan.count("- Sort [") == 1
    assert (
        plan.index("SortMergeJoin") < plan.index("Exchange") < plan.index("partial_max")
    )
    assert spark.catalog.listTables() == []


def test_add_is_idempotent_for_failed_or_replayed_batches(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise OSError("power cut")

    first, second = (
        table(spark, [(n, f"own words\n{FOOTER}")], SCHEMA) for n in (1, 2)
    )
    index = LineIndex(spark, str(tmp_path), buckets=2)
    index.add(hash_lines(first), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "create", simulate_crash)
        index.add(hash_lines(second), 1)
    for _ in range(2):
        index.add(hash_lines(second), 1)
    actual = remove_lines(first.union(second), index.repeats())
    assert rows(actual, "text", "n_dropped") == [
        ("own words", 1),
        (f"own words\n{FOOTER}", 0),
    ]
    with pytest.raises(ValueError, match="next batch is 2"):
        index.add(hash_lines(second), 3)
