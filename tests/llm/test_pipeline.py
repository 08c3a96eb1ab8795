"""End-to-end tests for the corpus pipeline. All documents and toxic terms are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from reviewdock.storage import materialise
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

FOOTER = "\nAll rights reserved."
CLEAN = [(n, generate_text(n) + FOOTER, "site") for n in range(20, 80)]
TOXIC = [(n, f"{generate_text(n)} zlork", f"forum{n}") for n in range(20)]
DUPLICATES = [
    (90, generate_text(90, 3000), "a"),
    (91, generate_text(90, 3000), "b"),
    (92, generate_text(90, 3001), "c"),
]
LOW_QUALITY = [(95, "too short", "a"), (96, "buy it now " * 50, "a")]


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(docs):
        docs_df = make_documents_df(spark, docs).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        labels_df = make_df(
            spark, [(n, int(n < 20)) for n in range(5, 70)], "doc_id BIGINT, toxic INT"
        )
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_output_of_previous_stage(spark, corpus):
    corpus_dir = corpus(
        [*CLEAN, *TOXIC, *DUPLICATES, *LOW_QUALITY, *EDGE_CASE_DOCUMENTS]
    )
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], corpus_dir)))
    assert [df.dtypes for df in stage_dfs[1:4]] == [stage_dfs[0].dtypes] * 3

    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")} for df in stage_dfs
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        {95, 96, -5, -4, -3, -2, -1, 2**62 + 1},
        set(range(20)),
        {91, 92, -6},
        set(),
    ]
    cleaned_docs = collect_sorted_rows(
        stage_dfs[3].filter("source = 'site'"), "doc_id", "text", "n_chars"
    )
    assert cleaned_docs == [
        (n, generate_text(n), len(generate_text(n))) for n in range(20, 80)
    ]
    assert collect_sorted_rows(stage_dfs[4].agg(F.sum("n_tokens"))) == [
        (62 * 60 + 3000 + 70_000,)
    ]


def test_empty_corpus_produces_no_placements(spark, corpus):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, corpus([])), "doc_id", "bin_id")
        == []
    )
