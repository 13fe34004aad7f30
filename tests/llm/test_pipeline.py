"""Test the five pipeline stages on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from assayer.frames import create_small_df
from assayer.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_toxic_text,
    sort_rows,
    prose,
    add_conflicting_columns,
)

BENCHMARK_PASSAGE = prose(7777, 30)
CLEAN_DOCS = {n: prose(n, 80) for n in range(100)}
TOXIC_DOCS = {n: generate_toxic_text(n, 80) for n in range(100, 125)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1].upper()}
CONTAMINATED_DOCS = {300: f"{prose(300, 50)} {BENCHMARK_PASSAGE}"}
PII_DOCS = {400: f"{prose(400, 50)} someone@mail.test"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    texts = [
        *(
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
        ).items(),
        *EDGE_CASE_ROWS,
    ]
    rows = [
        (n, text, None, n and f"s{n % 4}" or None, len(text or "")) for n, text in texts
    ]
    label_rows = [(n, int(n in TOXIC_DOCS)) for n in range(120)]
    tables = {
        "documents": documents(
            spark, rows, ", lang string, source string, n_chars bigint"
        ),
        "labels": create_small_df(spark, label_rows, "doc_id bigint, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, BENCHMARK_PASSAGE)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = add_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    dropped_ids_by_stage = [
        set(TOXIC_DOCS),
        {*DUPLICATE_DOCS, 901, 902},
        set(CONTAMINATED_DOCS),
        set(),
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = materialize(stage(spark, docs, folder), "test")
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").subtract(output_df.select("doc_id"))
        assert {row.doc_id for row in dropped_df.collect()} == expected
        docs = output_df
    redacted = docs.filter("doc_id = 400").first()
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)

    mixed = corpus_pipeline.run(spark, folder)
    assert sort_rows(mixed) == sort_rows(
        corpus_pipeline.mix(spark, docs, folder).select(mixed.columns)
    )
    word_count = sum(len((row.text or "").encode().split()) for row in docs.collect())
    assert sum(row.taken for row in mixed.collect()) == pytest.approx(
        1.5 * word_count, abs=3
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_empty_output(spark, folder, stage):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert stage(spark, empty_df, folder).isEmpty()
