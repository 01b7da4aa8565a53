"""Tests that a failed pipeline run resumes after its last completed stage."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import texts_table


def test_resume_skips_completed_stages(spark, tmp_path, monkeypatch, capsys):
    texts_table(spark, "abcde").write.parquet(str(tmp_path / "documents.parquet"))
    started_stages = []

    def make_stage(name, condition):
        def apply_filter(_spark, docs, _folder):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply_filter

    def run_pipeline(second_condition):
        stages = [
            make_stage("first", "doc_id > 0"),
            make_stage("second", second_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "output")])

    with pytest.raises(PySparkException, match="broke off"):
        run_pipeline("IF(doc_id = 4, raise_error('broke off'), true)")
    assert not (tmp_path / "output" / "second").exists()

    run_pipeline("doc_id < 3")
    assert started_stages == ["first", "second", "second"]
    assert capsys.readouterr().out == "first: 4 rows\nsecond: 2 rows\n"
