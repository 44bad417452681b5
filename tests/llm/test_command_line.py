"""Tests for the corpus query CLI."""

import pyarrow.parquet as pq

from quotefolio.llm import __main__ as command_line


def test_writes_full_query_result(spark, sample_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output = tmp_path / "shards"
    command_line.main(
        ["document_shards", "--data", sample_folder, "--output", str(output)]
    )
    assert len(pq.read_table(output)) == len(
        pq.read_table(f"{sample_folder}/documents.parquet")
    )
    assert len(command_line.QUERIES) == 10
