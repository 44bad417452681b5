"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotefolio.llm.frames import materialize
from quotefolio.llm.tokens import Tokenizer
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text("benchmark item", 20)
FOOTER = generate_text("footer", 10)


def make_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text for these tests."""
    return generate_text(seed, 60).replace(" ", "### ")


def write_tables(folder, rows, labels):
    def write_parquet(name, table_rows, **column_types):
        records = [dict(zip(column_types, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )

    doc_rows = [(doc_id, text, text and len(text) or 0) for doc_id, text in rows]
    write_parquet(
        "documents", doc_rows, doc_id=pa.int64(), text=pa.string(), n_chars=pa.int64()
    )
    write_parquet(
        "labels", labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    write_parquet(
        "benchmark",
        [(1, BENCHMARK_ITEM)] * bool(rows),
        item_id=pa.int64(),
        text=pa.string(),
    )
    return str(folder)


def run_pipeline_stages(spark, docs, folder):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, folder), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(30)}
    texts |= {doc_id: make_corrupted_text(doc_id) for doc_id in range(30, 40)}
    labels = [(doc_id, int(doc_id < 30), 0) for doc_id in range(10, 38)]
    texts[0] += f"\n{FOOTER}"
    texts |= {
        40: f"{generate_text(40, 50)}\n{FOOTER}",
        41: texts[1],
        42: f"{texts[2]} again",
        43: f"{generate_text(43, 50)} {BENCHMARK_ITEM.upper()}.",
        44: f"Answer: {BENCHMARK_ITEM}",
    }
    folder = write_tables(tmp_path, texts.items(), labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *cleaned_dfs, batches = run_pipeline_stages(spark, docs, folder)

    expected_changes = [
        dict.fromkeys(range(30, 40)),
        {40: generate_text(40, 50), 41: None},
        {42: None},
        {43: f"{generate_text(43, 50)} .", 44: None},
    ]
    for result, change in zip(cleaned_dfs, expected_changes, strict=True):
        texts = {doc_id: text for doc_id, text in (texts | change).items() if text}
        assert_same_rows(
            result, [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        )
    encode = Tokenizer().encoding().encode_ordinary
    token_counts = [(doc_id, len(encode(text))) for doc_id, text in texts.items()]
    assert_same_rows(batches.select("doc_id", "n_tokens"), token_counts)


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    docs = documents(
        spark, make_edge_case_documents(), "kept", "clean_text", "n_hit", "component_id"
    )
    *_, cleaned_df, batches = run_pipeline_stages(
        spark, docs, write_tables(tmp_path, make_edge_case_documents(), [])
    )
    # Once its repeated line is removed, document 6 is a near-duplicate of document 5.
    expected_ids = [(doc_id,) for doc_id in (1, 2, 3, 4, 5, 5, -7, 8, None, None)]
    assert_same_rows(cleaned_df.select("doc_id"), expected_ids)
    assert_same_rows(batches.filter("token_start = 0").select("doc_id"), expected_ids)
    assert cleaned_df.drop("doc_id", "text").distinct().collect() == [
        tuple(docs.columns[2:])
    ]


@pytest.mark.parametrize("rows", [[], [(1, "A single short document.")]])
def test_runs_end_to_end_on_empty_or_single_document_input(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, rows, [])).count() == len(
        rows
    )
