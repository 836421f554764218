"""Detect repetitive and incompressible text by its zstandard compression ratio.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetition;
a much higher one indicates noise, such as encoded files. Each document is measured as a whole, to catch
long-range repetition, and in fixed-size chunks, to catch bad sections that the overall ratio would hide.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ridetally.llm.arrays import (
    from_binary,
    hash_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_sums,
    spans,
)
from ridetally.llm.texts import (
    WordBatch,
    split_words,
    sanitize_text,
    with_batch_columns,
)


class CompressionBand(NamedTuple):
    """The accepted range of compression ratios (compressed / original) for prose of `size` UTF-8 bytes."""

    size: int
    lowest: float
    highest: float


# Wide enough for source code at the lower end and for Chinese at the upper. Short texts do not compress.
COMPRESSION_BANDS = (
    CompressionBand(64, 0.35, 1.00),
    CompressionBand(128, 0.32, 1.00),
    CompressionBand(256, 0.30, 0.93),
    CompressionBand(512, 0.27, 0.84),
    CompressionBand(1024, 0.24, 0.76),
    CompressionBand(4096, 0.19, 0.69),
    CompressionBand(16384, 0.15, 0.65),
    CompressionBand(65536, 0.12, 0.62),
)

_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COMPRESSION_LEVEL = 3
# Size of the frame and block headers, excluded because they would dominate the ratio of a short text.
_HEADER_BYTES = 9
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, compression_ratio double, odd_chunk_share double, reason string, kept boolean"""


def evaluate_quality(
    documents: DataFrame,
    bands: Sequence[CompressionBand] = COMPRESSION_BANDS,
    chunk_bytes: int = 2048,
    max_odd_share: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, a `kept` flag and, for rejected rows, the first failed check as `reason`.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines`
      (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in duplicate 5-grams).
    - `base_failed`: fewer than 10 words (`too_short`), or over 20% repeated words (`repeated_words`).
    - `compression_ratio` of the whole text: `repetitive` if below its band, `incompressible` if above.
      The bounds are inclusive and are interpolated between `bands` by log size.
    - `odd_chunk_share`: the fraction of bytes in chunks whose ratio is outside their own band. Values
      above `max_odd_share` are rejected as `odd_chunks`.

    Null text is treated as empty: it has counts of 0 and a ratio of 1, and is too short. Each row is
    evaluated independently, with no truncation, deduplication or shuffle. Input columns with the same
    name as an output column are overwritten.
    """
    compute_metrics = partial(
        _compute_metrics, sorted(bands), chunk_bytes, max_odd_share
    )
    return with_batch_columns(
        documents, sanitize_text(text_col), _METRICS_SCHEMA, lambda: compute_metrics
    )


def _compute_metrics(
    bands: Sequence[CompressionBand],
    chunk_bytes: int,
    max_odd_share: float,
    texts: pa.Array,
) -> list:
    words = split_words(texts)
    content, sizes = from_binary(texts)
    repeated_word_counts = _count_repeated_words(words)
    starts = lengths_to_offsets(sizes)[:-1]
    ratios = _compression_ratios(content, starts, sizes)
    too_low, too_high = _flag_ratio_outliers(bands, ratios, sizes)

    chunk_counts = -(-sizes // chunk_bytes)
    doc_indices = lengths_to_run_ids(chunk_counts)
    chunk_offsets = spans(0, chunk_counts) * chunk_bytes
    chunk_sizes = np.minimum(sizes[doc_indices] - chunk_offsets, chunk_bytes)
    is_outlier = np.logical_or(
        *_flag_ratio_outliers(
            bands,
            _compression_ratios(
                content, starts[doc_indices] + chunk_offsets, chunk_sizes
            ),
            chunk_sizes,
        )
    )
    outlier_share = run_sums(chunk_sizes * is_outlier, chunk_counts) / np.maximum(
        sizes, 1
    )

    failure_masks = {
        "too_short": words.lengths < _MIN_WORDS,
        "repeated_words": 100 * repeated_word_counts
        > _MAX_REPEAT_PERCENT * words.lengths,
        "repetitive": too_low,
        "incompressible": too_high,
        "odd_chunks": outlier_share > max_odd_share,
    }
    reasons = np.select(list(failure_masks.values()), list(failure_masks), "")
    return [
        words.lengths,
        run_sums(pc.utf8_length(words.distinct).to_numpy()[words.codes], words.lengths),
        run_sums(_IS_SYMBOL[content], sizes),
        _count_duplicate_lines(texts),
        repeated_word_counts,
        failure_masks["too_short"] | failure_masks["repeated_words"],
        ratios,
        outlier_share,
        pa.array(reasons, pa.string(), mask=reasons == ""),
        reasons == "",
    ]


def _compression_ratios(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    ).compress
    compressed_sizes = np.array(
        [
            len(compress(content[start : start + size]))
            for start, size in zip(starts, sizes)
        ]
    )
    return np.where(
        sizes > 0, (compressed_sizes - _HEADER_BYTES) / np.maximum(sizes, 1), 1.0
    )


def _flag_ratio_outliers(
    bands: Sequence[CompressionBand], ratios: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    band_sizes, min_ratios, max_ratios = zip(*bands)
    interpolate = partial(np.interp, np.log(np.maximum(sizes, 1)), np.log(band_sizes))
    return ratios < interpolate(min_ratios), ratios > interpolate(max_ratios)


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    window_counts = np.maximum(words.lengths - _REPEAT_WINDOW + 1, 0)
    starts = spans(lengths_to_offsets(words.lengths)[:-1], window_counts)
    keys = hash_rows(
        [
            lengths_to_run_ids(window_counts),
            *(words.codes[starts + offset] for offset in range(_REPEAT_WINDOW)),
        ]
    )
    duplicate_starts = starts[pd.Index(keys).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[duplicate_starts + offset] = True
    return run_sums(is_repeated, words.lengths)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    line_counts = lines_by_doc.value_lengths().to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = (
        lengths_to_run_ids(line_counts) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    return run_sums(pd.Index(keys).duplicated() & has_word, line_counts)
