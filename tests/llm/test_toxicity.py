"""Tests for the toxicity classifier on held-out labels and on synthetic texts with invented words as insults."""

from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridetally.llm import queries
from ridetally.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, insults: list[str], num_words: int = 100) -> str:
    return " ".join(
        [
            generate_text(seed, num_words),
            *Random(seed).choices(insults, k=num_words // 25),
        ]
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    scores = queries.toxicity_scores(spark, sample_dir).orderBy("doc_id").toPandas()
    held_out = scores[scores.held_out].merge(labels)
    assert (
        len(scores) == 1000
        and scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.03

    labels.loc[labels.doc_id.isin(held_out.doc_id), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    retrained_scores = (
        queries.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )
    assert list(retrained_scores.score) == pytest.approx(list(scores.score))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_text(seed, 100)
            if seed % 4
            else generate_toxic_text(seed, ["grumblewart", "snotchpug"])
        )
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(400)]
    edge_case_labels = [
        (0, 0),
        (0, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
        (400, 0),
    ]
    docs_df = make_documents(
        spark, [*texts, texts[0], None, "no id"], [*range(400), 0, 400, None]
    )
    conflicting_column_df = docs_df.withColumn("label", F.lit(1))
    return train_toxicity_model(
        conflicting_column_df,
        table(spark, LABEL_SCHEMA, labels + edge_case_labels),
        max_rows_per_label=150,
    )


def test_detects_unseen_misspellings(spark, model):
    texts = [
        generate_toxic_text(500, [insult])
        for insult in ("GRUMBLEWART!", "grumblewort", "snotchpuggg", "marmalade")
    ]
    scores_df = score_toxicity(make_documents(spark, texts), model)
    assert [row.predicted for row in scores_df.collect()] == [1, 1, 1, 0]


def test_scores_edge_case_texts_without_truncation(spark, model):
    toxic_suffix_text = generate_toxic_text(1, ["grumblewart"], 100_000)
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, toxic_suffix_text]).withColumns(
        {"score": F.lit("x"), "other": F.lit(3)}
    )
    actual = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in actual] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert (
        0 < actual[0].score == actual[1].score == actual[2].score
        and actual[0].other == 3
    )
    assert [
        row.score
        for row in score_toxicity(make_documents(spark, [None]), model).collect()
    ] == [actual[0].score]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "only clean ones"]
)
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = make_documents(spark, ["some words", "more words"])
    untrained_model = train_toxicity_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    assert [
        row.predicted for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [0, 0]
    assert score_toxicity(docs_df.limit(0), untrained_model).collect() == []
