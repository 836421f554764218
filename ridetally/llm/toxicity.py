"""Score texts for toxicity with a bag-of-subwords classifier trained on labelled documents."""

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.subword_bag import Bags, SubwordBagModel
from ridetally.llm.texts import map_texts, sanitize_text, with_batch_columns
from ridetally.sources.workspace import materialize, tidy_run

# A subword's weight decay starts at `_DECAY`. It grows steeply as the subword's z-score falls below
# `_SURE_EVIDENCE`, and also grows with its frequency in clean texts, where it would only add noise.
_DECAY = 0.1
_SURE_EVIDENCE = 8
_DOUBT_POWER = 8
_DECAY_PER_CLEAN_SHARE = 500


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 5000,
    max_subwords: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SubwordBagModel:
    """Train on the full text of up to `max_rows_per_label` documents per label, sampled by id hash.

    Spark selects the `max_subwords` subwords most associated with toxic texts and computes their frequencies
    in each text. Only that bounded feature matrix is collected for training. Features come from the text alone.

    Labels other than 0 and 1, and those without an id or a matching document, are ignored. Examples are
    deduplicated by id and by text, and count as toxic if any duplicate is labelled toxic. Null text is treated
    as empty. A model trained with no toxic examples, or no examples at all, classifies every text as clean.
    """
    with tidy_run(documents.sparkSession):
        examples = _sample_training_examples(
            documents, labels, max_rows_per_label, id_col, text_col, label_col
        )
        subwords, z_scores = _select_top_subwords(examples, max_subwords)
        features, is_toxic = _build_feature_matrix(examples, subwords)
    uncertainty = np.maximum(min(z_scores.max(initial=0), _SURE_EVIDENCE) / z_scores, 1)
    weight_decay = (
        _DECAY * uncertainty**_DOUBT_POWER
        + _DECAY_PER_CLEAN_SHARE * features.mean(axis=0, where=is_toxic[:, None] == 0)
    )
    return SubwordBagModel.train(subwords, features, is_toxic, weight_decay)


def score_toxicity(
    documents: DataFrame, model: SubwordBagModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `predicted`, which is 1 when `score` >= 0.5.

    Null or empty text gets the same score as text with no known subwords. Each row is scored independently,
    with no truncation, deduplication or shuffle. Existing columns with those names are replaced.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = model.probabilities(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return with_batch_columns(
        documents,
        sanitize_text(text_col),
        "score double, predicted int",
        lambda: score_batch,
    )


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    label = F.col("label")
    doc_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    texts = documents.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    doc_labels = (
        doc_labels.where(label.isin(0, 1))
        .groupBy("id")
        .agg(F.max(label).alias("label"))
    )
    doc_labels = materialize(
        doc_labels.join(texts.select("id").distinct(), "id", "left_semi"), "labels"
    )
    clean, toxic = (
        doc_labels.where(label == value).orderBy(F.xxhash64("id")).limit(max_rows)
        for value in (0, 1)
    )
    sampled = (
        texts.join(F.broadcast(clean.union(toxic)), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    return materialize(
        sampled.groupBy("text").agg(F.max(label).alias("label")), "examples"
    )


def _select_top_subwords(
    examples: DataFrame, max_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords most significantly overrepresented in toxic texts, with their z-scores from a score test."""
    toxic_rate = examples.agg(F.avg("label")).first()[0]

    def compute_partial_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = Bags.of(batch["text"])
        terms = (batch["label"].to_numpy() - toxic_rate)[bags.text_of_use] * np.sqrt(
            bags.shares
        )
        codes, subwords = pd.factorize(bags.subwords)
        word_sums = (
            np.bincount(bags.word_of_use, values, bags.words)
            for values in (terms, terms**2)
        )
        sums = [
            np.bincount(codes, values[bags.word_of_subword]).astype(float)
            for values in word_sums
        ]
        return pa.record_batch([subwords, *sums], names=["subword", "total", "squares"])

    # Round so that subwords that always co-occur tie regardless of floating-point summation order.
    z_score = F.round(F.try_divide(F.sum("total"), F.sqrt(F.sum("squares"))), 6)
    top_subwords = (
        map_texts(
            examples,
            compute_partial_sums,
            "subword bigint, total double, squares double",
        )
        .groupBy("subword")
        .agg(z_score.alias("evidence"))
        .where(F.col("evidence") > 0)
        .orderBy(F.desc("evidence"), "subword")
        .limit(max_subwords)
        .toArrow()
    )
    return top_subwords["subword"].to_numpy(), top_subwords["evidence"].to_numpy()


def _build_feature_matrix(
    examples: DataFrame, subwords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's subword frequencies and label, plus an extra empty-text example labelled clean."""

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_indices, vocab_indices, freqs = Bags.of(batch["text"]).shares_of(
            pd.Index(subwords)
        )
        flat_features = np.bincount(
            text_indices * len(subwords) + vocab_indices,
            freqs,
            len(batch) * len(subwords),
        ).astype(np.float32)
        # The rows are very sparse, so they compress well.
        compressed = [
            zstandard.compress(row, 1) for row in np.split(flat_features, len(batch))
        ]
        return pa.record_batch({"shares": compressed, "label": batch["label"]})

    rows = sorted(
        map_texts(examples, featurize_batch, "shares binary, label int").collect()
    )
    features = [
        np.frombuffer(zstandard.decompress(row.shares), np.float32) for row in rows
    ]
    return np.stack([*features, np.zeros(len(subwords), np.float32)]), np.array(
        [*(row.label for row in rows), 0]
    )
