"""End-to-end pipeline tests and empty-input tests for the queries."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridetally.llm import queries
from ridetally.llm.tables import SCHEMAS
from ridetally.sources.workspace import materialize
from tests.llm.corpus import table, write_corpus
from tests.physical_plans import explain_plan, written_plans


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, sample_dir):
    labeled_docs = pd.read_parquet(f"{sample_dir}/documents.parquet").merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    text_a, text_b = labeled_docs.query(
        "quality == 1 and toxic == 0 and 2000 < n_chars < 4000"
    ).text[-2:]
    # The toxic, repetitive and duplicate cases are synthetic.
    texts = {
        1: text_a,
        2: text_b,
        3: text_b + " idiot moron loser clown" * 4,
        4: None,
        5: "the end " * 50,
        6: f"{text_a} more",
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (2, text_b)]
    ]
    docs_df = table(spark, SCHEMAS["documents"], rows).withColumns(
        dict.fromkeys(["score", "kept", "row"], F.lit("own"))
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir), name)
        doc_ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
    assert doc_ids_by_stage == {
        "toxicity": [1, 2, 2, 4, 5, 6],
        "quality_rules": [1, 2, 2, 6],
        "near_duplicates": [1, 2],
        "packing": [1, 2],
    }


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.warc_round_trip,
        queries.chat_perspectives,
        queries.url_verdicts,
        queries.embedding_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows_and_plans_avoid_cross_joins_and_row_udfs(
    spark, empty_corpus, query
):
    with written_plans() as plans:
        result_df = query(spark, empty_corpus)
    assert result_df.collect() == []
    for plan in (*plans, explain_plan(result_df)):
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
        )
