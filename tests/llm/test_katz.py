"""Tests for the distributed Katz backoff model against a pure-Python reference."""

from collections import Counter, defaultdict
from functools import cache
from math import log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ridetally.llm import queries
from ridetally.llm.katz import KatzModel, good_turing_discounts
from tests.comparison import assert_has_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents,
    generate_text,
    table,
    load_texts,
    split_into_words,
)

END_TOKEN = ""


def reference_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [None] * (order - 1) + split_into_words(text, lower=True) + [END_TOKEN]
    return list(zip(*(tokens[offset:] for offset in range(order))))


class ReferenceKatz:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)
        for size in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in reference_ngrams(text, size)
            )
            count_of_counts = Counter(counts.values())
            self.discounts[size - 1] = dict(
                enumerate(
                    good_turing_discounts([count_of_counts[n] for n in range(1, 7)]), 1
                )
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
        self.words = self.followers[()]
        self.tokens = sum(self.words.values())

    def seen(self, context: tuple) -> dict[str, float]:
        counts = self.followers[context]
        discounted = {
            word: count * self.discounts[len(context)].get(count, 1)
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def backoff(self, context: tuple) -> float:
        seen_probs = self.seen(context)
        lower_order_mass = (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else len(self.words) + 1
        )
        return (1 - sum(seen_probs.values())) / lower_order_mass

    def probability(self, context: tuple, word: str) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, *texts: str | None) -> tuple:
        ngrams = [
            ngram for text in texts for ngram in reference_ngrams(text, self.order)
        ]
        counts = [self.words.get(ngram[-1], 0) for ngram in ngrams]
        base_score = sum(
            log10((count + 0.5) / (self.tokens + 0.5 * (len(self.words) + 1)))
            for count in counts
        )
        score = sum(log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            pytest.approx(base_score, rel=1e-9),
            pytest.approx(score, rel=1e-7),
        )


def scores_by_id(scores) -> dict:
    return {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scores
    }


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = load_texts(sample_dir)
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceKatz(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    actual = queries.katz_scores(spark, sample_dir).collect()
    assert scores_by_id(actual) == {
        doc_id: reference.scores(text) for doc_id, text in texts.items()
    }
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {reference.tokens}
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


# One bigram accounts for a third of the tokens, and one context has no rare continuations.
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 3000),
    " ".join(f"hot pair {generate_text(seed, 1)}" for seed in range(900)),
    "x y z " * 9,
]


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    """Fit and reload a model with shard and broadcast limits low enough to exercise hot contexts and rare words."""
    model_dir = str(tmp_path_factory.mktemp("katz") / "a model")
    KatzModel.fit(
        make_documents(spark, TRAINING_TEXTS),
        model_dir,
        tokens_per_shard=700,
        max_frequent=30,
    )
    return KatzModel.load(spark, model_dir)


def test_loaded_model_scores_edge_case_rows(spark, small_model):
    texts = [
        *TRAINING_TEXTS,
        generate_text(2, 50_000),
        "hot pair " * 5000,
        "x y unheard",
    ]
    rows = [
        *enumerate(texts),
        (None, "hot"),
        (None, None),
        (-5, "ba be"),
        (-5, "ba be"),
        (2**63 - 1, "ba"),
    ]
    docs_df = table(spark, TEXT_SCHEMA, rows).withColumns(
        {"score": F.lit(1), "word": F.lit(2)}
    )
    reference = ReferenceKatz(TRAINING_TEXTS, 3)
    expected = {
        doc_id: reference.scores(*(text for row_id, text in rows if row_id == doc_id))
        for doc_id, _ in rows
    }
    assert scores_by_id(small_model.score(docs_df).collect()) == expected


def test_conditional_probabilities_sum_to_one(spark, small_model):
    reference = ReferenceKatz(TRAINING_TEXTS, 3)
    contexts = ["", "hot", "hot pair", "x y", "ba be", "unheard pair", "quite unheard"]
    texts = [
        f"{context} {word}"
        for context in contexts
        for word in [*reference.words, "unknown"]
    ]
    scores = {
        texts[row.doc_id]: row.score
        for row in small_model.score(make_documents(spark, texts)).collect()
    }

    def get_conditional_probability(context: str, word: str) -> float:
        """Return P(word | context) by dividing the text's probability by that of its other tokens."""
        ngrams = reference_ngrams(f"{context} {word}", 3)
        del ngrams[len(context.split())]
        return 10 ** (
            scores[f"{context} {word}"]
            - sum(log10(reference.probability(n[:-1], n[-1])) for n in ngrams)
        )

    for context in contexts:
        in_vocab_mass = sum(
            get_conditional_probability(context, word) for word in reference.words
        )
        assert in_vocab_mass + (len(reference.words) + 1) * get_conditional_probability(
            context, "unknown"
        ) == pytest.approx(1, abs=1e-6)


def test_empty_tables(spark, tmp_path):
    model = KatzModel.fit(make_documents(spark, []), str(tmp_path / "model"), order=2)
    assert model.score(make_documents(spark, [])).collect() == []
    assert_has_rows(
        model.score(make_documents(spark, ["two words"])), [(0, 3, 0, 0.0, 0.0)]
    )


def test_discounted_mass_equals_singleton_count():
    count_of_counts = [1000, 350, 180, 110, 75, 55]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[0] == pytest.approx((0.7 - 0.33) / 0.67)
    assert sum(
        (1 - d) * count * n
        for count, (d, n) in enumerate(zip(discounts, count_of_counts), 1)
    ) == pytest.approx(1000)
    assert len(good_turing_discounts([1000, 350, 180, 110, 500, 0])) == 3
    assert good_turing_discounts([0] * 6) == [0.5]
