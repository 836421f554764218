"""Word counts for a training corpus, and encoding of texts as n-grams of word ids."""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.llm.arrays import Columns, lengths_to_offsets, run_sums, spans
from ridetally.llm.broadcasts import broadcast
from ridetally.llm.shards import pack_columns, unpack_columns
from ridetally.llm.texts import hash_strings, map_texts, split_words
from ridetally.sources.workspace import write_table

FREQUENT_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
)
OTHER_WORDS_SCHEMA = "doc_id bigint, word bigint"

_WORD_COUNTS_SCHEMA = "word bigint, count bigint"
# Padding id for the positions before a text's first word.
_START_ID = 0
_RARE_ID_BIT = 1 << 62
_PSEUDOCOUNT = 0.5


class Tokens(NamedTuple):
    """A tokenized batch of texts: ASCII-lowercased words, with an empty token marking the end of each text."""

    # 64-bit hashes of the distinct tokens, each token's index into them, and the token count per text.
    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words, codes, lengths = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(pa.concat_arrays([words, pa.array([""], words.type)]))
        return cls(
            hashes,
            np.insert(codes, lengths_to_offsets(lengths)[1:], len(words)),
            lengths + 1,
        )


def tokenize(texts: DataFrame) -> DataFrame:
    """Tokenize texts for reuse across passes: one row per batch with distinct `words`, `counts` and a packed `cell`."""

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, codes, lengths = Tokens.of(batch["text"])
        return pa.record_batch(
            {
                "words": [hashes],
                "counts": [np.bincount(codes)],
                "cell": [pack_columns([codes, lengths])],
            }
        )

    return map_texts(
        texts, tokenize_batch, "words array<bigint>, counts array<bigint>, cell binary"
    )


def map_tokens(
    tokenized: DataFrame, func: Callable[[Tokens], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, packed in zip(*batch.columns):
                yield func(
                    Tokens(words.values.to_numpy(), *unpack_columns(packed.as_py()))
                )

    return tokenized.select("words", "cell").mapInArrow(process_batches, schema)


class FrequentWords:
    """Lookup of the most frequent words. They use their rank as a compact id; other words get a hash-based id."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.lexsort((hashes, -counts))
        self._hashes = hashes[order]
        self._counts = np.append(counts[order], 0)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self._hashes)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's count, or 0 if it is not a frequent word."""
        return self._counts[self._ranks.get_indexer(hashes)]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self._ranks.get_indexer(hashes)
        return np.where(ranks >= 0, ranks + 1, hashes % _RARE_ID_BIT + _RARE_ID_BIT)

    def ngrams(self, tokens: Tokens, order: int) -> list[np.ndarray]:
        """Return n-gram columns with one row per token: its context ids, nearest first, then its own id."""
        ids = self.ids(tokens.hashes)[tokens.codes]
        positions = spans(0, tokens.lengths)
        return [
            *(
                np.where(positions < lag, _START_ID, np.roll(ids, lag))
                for lag in range(1, order)
            ),
            ids,
        ]


class Vocabulary:
    """A stored table of all training words, of which at most `max_frequent` are broadcast."""

    def __init__(self, spark: SparkSession, folder: str, max_frequent: int):
        self.table = spark.read.schema(_WORD_COUNTS_SCHEMA).parquet(folder)
        count = F.col("count")
        buckets = self.table.groupBy(F.floor(4 * F.log2(count))).agg(
            F.min(count), F.count("*"), F.sum(count)
        )
        self.size = 0
        self.tokens = 0
        is_frequent = F.lit(False)
        for _, min_count, num_words, num_tokens in sorted(
            buckets.collect(), reverse=True
        ):
            self.size, self.tokens = self.size + num_words, self.tokens + num_tokens
            if self.size <= max_frequent:
                is_frequent = count >= min_count
        frequent = self.table.where(is_frequent).toArrow()
        self.frequent = broadcast(
            spark,
            FrequentWords(frequent["word"].to_numpy(), frequent["count"].to_numpy()),
        )
        self._rare = self.table.where(~is_frequent)

    @staticmethod
    def write(tokenized: DataFrame, folder: str) -> None:
        batch_counts = tokenized.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
            "word", "count"
        )
        write_table(
            batch_counts.groupBy("word").agg(F.sum("count").alias("count")), folder
        )

    def frequent_word_scorer(
        self,
    ) -> Callable[[np.ndarray, Tokens], tuple[Columns, Columns]]:
        """Return an executor-side function that scores documents using only the frequent words.

        It returns the scores (`FREQUENT_SCORES_SCHEMA`) and the words treated as unknown (`OTHER_WORDS_SCHEMA`).
        """
        frequent = self.frequent
        smoothed_total = self.tokens + _PSEUDOCOUNT * (self.size + 1)

        def score(doc_ids: np.ndarray, tokens: Tokens) -> tuple[Columns, Columns]:
            hashes, codes, lengths = tokens
            counts = frequent.value.counts(hashes)
            is_other = (counts == 0)[codes]
            num_other = run_sums(is_other, lengths)
            scores = run_sums(
                np.log10((counts + _PSEUDOCOUNT) / smoothed_total)[codes], lengths
            ).view(np.int64)
            return [doc_ids, lengths, lengths - num_other, scores], [
                np.repeat(doc_ids, num_other),
                hashes[codes[is_other]],
            ]

        return score

    def unigram_scores(
        self, frequent_scores: DataFrame, other_words: DataFrame
    ) -> DataFrame:
        """Return `n_tokens`, `n_known` and `base_score` (log10 probability with add-half smoothing) per `doc_id`."""
        adjustment = F.log10(1 + F.col("count") / _PSEUDOCOUNT)
        rare_adjustments = other_words.join(self._rare, "word").select(
            "doc_id", F.lit(0), F.lit(1), adjustment
        )
        sums = (
            F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score")
        )
        return frequent_scores.union(rare_adjustments).groupBy("doc_id").agg(*sums)
