"""Tests for the Jaccard similarity join on synthetic near-duplicates against a brute-force reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridetally.llm import queries
from ridetally.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicates,
    compute_signatures,
)
from ridetally.llm.shingles import HASH_BITS, frequency_bucket
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_matches_sql,
    reference_components,
    make_documents,
    generate_text,
    table,
    split_into_words,
)


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = split_into_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: Fraction
) -> list[tuple]:
    similarities = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x
    )
    return [
        (a, b, overlap / union_size)
        for a, b, overlap, union_size in similarities
        if overlap >= threshold * union_size
    ]


def perturb_text(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_text(
            rng.randrange(50), rng.randrange(2)
        ).split()
    return " ".join(words)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.jaccard_components(spark, sample_dir), "jaccard_components", sample_dir
    )


def test_skewed_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng, chain = Random(1), [generate_text(2, 140)]
    for _ in range(40):
        chain.append(perturb_text(chain[-1], 3, rng))
    near_duplicates = [
        perturb_text(generate_text(1, 68), rng.randrange(5), rng) for _ in range(200)
    ]
    shared_passage_texts = [
        f"{generate_text(3, 60)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 160)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *near_duplicates,
        *shared_passage_texts,
        *[near_duplicates[0]] * 1100,
    ]
    rng.shuffle(texts)
    shingle_sets = {
        doc_id: reference_shingles(text, 5) for doc_id, text in enumerate(texts)
    }
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    members = {
        doc_id: canonical_ids[shingles] if shingles else doc_id
        for doc_id, shingles in shingle_sets.items()
    }
    pairs = brute_force_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in sorted(canonical_ids.values())},
        Fraction(4, 5),
    )
    components = reference_components(
        shingle_sets, [*members.items(), *(pair[:2] for pair in pairs)]
    )

    join = JaccardJoin(make_documents(spark, texts), chunk_tokens=3000)
    assert collect_sorted(join.members()) == [
        (doc_id, len(shingles), members[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
    assert collect_sorted(join.pairs()) == pairs
    assert collect_sorted(join.components()) == [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def test_threshold_is_inclusive_and_texts_are_not_truncated(spark):
    def make_numeric_text(start: int, count: int) -> str:
        return " ".join(map(str, range(start, start + count)))

    long_text = generate_text(1, 60_000)
    texts = [
        make_numeric_text(0, 23),
        make_numeric_text(0, 20),
        make_numeric_text(100, 23),
        make_numeric_text(100, 19),
        None,
        None,
        "A b",
        "a  B",
    ]
    texts += [
        long_text,
        f"{long_text} and more",
        f"{long_text} {generate_text(2, 12_000)}",
    ]
    result_df = find_near_duplicates(
        make_documents(spark, texts), width=4, threshold=0.85
    )
    expected = zip(texts, [0, 0, 2, 3, 4, 5, 6, 6, 8, 8, 10])
    assert collect_sorted(result_df) == [
        (doc_id, len(reference_shingles(text, 4)), root)
        for doc_id, (text, root) in enumerate(expected)
    ]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (7, text_a),
        (-3, f"{text_a} more"),
        (4, text_b),
        (4, text_b),
        (4, None),
        *[(None, text_a)] * 2,
        (5, ""),
        (6, ""),
    ]
    docs_df = table(spark, TEXT_SCHEMA, rows).withColumns(
        {"row": F.lit(1), "component_id": F.lit(2)}
    )
    expected = [
        (None, text_a),
        (None, text_a),
        (-3, f"{text_a} more"),
        (4, text_b),
        (5, ""),
        (6, ""),
    ]
    assert collect_sorted(drop_near_duplicates(docs_df)) == [
        (*row, 1, 2) for row in expected
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(1)
    for _ in range(1500):
        union_size = int(rng.integers(1, 150))
        doc_frequencies = rng.choice(
            rng.choice([2, 40, 2000], rng.integers(1, 4)), union_size
        )
        tokens = np.sort(
            frequency_bucket(doc_frequencies) << HASH_BITS
            | rng.integers(2**HASH_BITS, size=union_size)
        )
        # Worst case: the sets differ in their rarest tokens.
        num_differing = int(union_size * (1 - threshold))
        membership = np.append(
            rng.random(num_differing) < rng.choice([0, 0.5]),
            np.full(union_size - num_differing, 2),
        )
        left = tokens[membership != 0]
        right = tokens[membership != 1]
        assert compute_signatures(left, len(left), threshold) & compute_signatures(
            right, len(right), threshold
        )


def test_frequent_tokens_are_only_indexed_in_combinations():
    rare, frequent = (
        frequency_bucket(doc_frequency) << HASH_BITS | np.arange(100)
        for doc_frequency in (2, 100)
    )
    assert compute_signatures(rare, 100, Fraction(4, 5)) == set(rare[:21])
    assert compute_signatures(frequent, 100, Fraction(4, 5)).isdisjoint(frequent)
