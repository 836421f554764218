"""Tests for quality metrics against a pure-Python reference, and for compression bands on synthetic texts."""

from base64 import b64encode
from collections import Counter
from inspect import getdoc, getsource
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm import queries
from ridetally.llm.quality import CompressionBand, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    load_texts,
    split_into_words,
)
from tests.physical_plans import explain_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def generate_noise(num_lines: int) -> str:
    return "\n".join(
        b64encode(Random(seed).randbytes(57)).decode() for seed in range(num_lines)
    )


def test_query_matches_reference_metrics_and_keeps_normal_texts(spark, sample_dir):
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    expected = {
        doc_id: reference_metrics(text)
        for doc_id, text in load_texts(sample_dir).items()
    }
    assert {
        row.doc_id: tuple(row[name] for name in METRIC_COLUMNS) for row in actual
    } == expected
    assert not any(row.kept and row.base_failed for row in actual)
    assert sum(row.kept for row in actual) >= 0.99 * sum(
        not row.base_failed for row in actual
    )


def test_handles_edge_case_texts_and_threshold_boundaries(spark):
    numbers = [str(number) for number in range(45)]
    boundary_texts = map(
        " ".join,
        [numbers[:9], numbers[:10], numbers + numbers[:5], numbers[:44] + numbers[:5]],
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), *boundary_texts]
    actual = evaluate_quality(
        make_documents(spark, texts).withColumn("kept", F.lit("x"))
    ).collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in actual] == [
        reference_metrics(text) for text in texts
    ]
    assert [row.reason for row in actual[-5:]] == [
        None,
        "too_short",
        None,
        None,
        "repeated_words",
    ]
    (null_text_row,) = evaluate_quality(make_documents(spark, [None])).collect()
    assert (
        null_text_row.compression_ratio,
        null_text_row.reason,
        null_text_row.kept,
    ) == (1.0, "too_short", False)


def test_compression_bands_flag_texts_that_pass_word_count_rules(spark):
    log_text = "\n".join(
        f"request {line} served_from_the_cache_of_the_primary_gateway in {line} ms"
        for line in range(400)
    )
    expected_reasons = {
        log_text: "repetitive",
        generate_noise(100): "incompressible",
        f"{generate_text(1, 3000)}\n{generate_noise(120)}": "odd_chunks",
        f"{generate_text(1, 3000)}\n{log_text}": "odd_chunks",
        f"{generate_text(1, 3000)}\n{generate_noise(10)}": None,
        "Bikes are counted every hour at each of the stations in town.": None,
        getdoc(DataFrame.join): None,
        getsource(Random): None,
    }
    assert [
        row.reason
        for row in evaluate_quality(make_documents(spark, expected_reasons)).collect()
    ] == list(expected_reasons.values())


def test_band_bounds_are_inclusive_and_filter_evaluates_udf_once(spark):
    docs_df = make_documents(spark, [generate_text(1, 100)])
    ratio = evaluate_quality(docs_df).first().compression_ratio
    filtered_df = evaluate_quality(docs_df, [CompressionBand(1, ratio, ratio)]).filter(
        "kept"
    )
    assert (
        filtered_df.count() == 1
        and explain_plan(filtered_df).count("ArrowEvalPython") == 1
    )
