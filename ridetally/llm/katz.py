"""An n-gram language model with Katz backoff, trained and evaluated over partitioned tables.

    P(word | context) = d(c) * c / total(context)                     if the n-gram was seen c > 0 times
                      = backoff(context) * P(word | shorter context)  otherwise

`d` are Katz's Good-Turing discounts. The backoff weight redistributes exactly the discounted mass to words
not seen after the context, so every distribution sums to 1 (Katz, 1987). The mass discounted from the V known
words is split evenly across V + 1 unknown words. No n-grams are pruned.

Each n-gram order is a *level* with a counts table and a backoff weights table, both hash-partitioned by
context. To avoid skew, the n-grams of a *hot* context are partitioned by the full n-gram instead, and its
total and backoff weight are broadcast. Scoring routes each token to its shard at the highest level; on a
miss, it applies the backoff weight and falls back to the next lower level. The model is never shuffled.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    Columns,
    RowIndex,
    hash_rows,
    run_sums,
    find_runs,
    sort_unique_rows,
)
from ridetally.llm.shards import (
    CELLS_SCHEMA,
    Shards,
    add_by_key,
    cells_to_rows,
    merge_batches,
    rebatch,
    pack_columns,
    read_cell,
    unpack_columns,
    write_sharded,
)
from ridetally.llm.texts import map_texts, sanitize_text
from ridetally.llm.vocabulary import (
    FREQUENT_SCORES_SCHEMA,
    OTHER_WORDS_SCHEMA,
    Tokens,
    Vocabulary,
    map_tokens,
    tokenize,
)
from ridetally.sources import folders
from ridetally.sources.workspace import materialize, new_folder, tidy_run, write_table

Batches = Iterator[pa.RecordBatch]

# Counts above this are considered reliable and are not discounted, as Katz recommends.
_MAX_DISCOUNTED = 5
_MAX_HOT_CONTEXTS = 2**20
# Scores are summed as integer multiples of this unit, so the result is independent of summation order.
_SCORE_UNIT = 2.0**-26
# Sentinel shard ids for cells that need no lookup: partial scores and the two inputs to the unigram baseline.
_SETTLED, _FREQUENT, _OTHERS = -1, -2, -3
_SCORES_AT_ONCE = 2**20
_NULL_ID = -(2**63)
_COUNTS_SCHEMA = "shard int, cell binary, tally array<bigint>, hot array<bigint>"
_HOT_SUMS_SCHEMA = "context bigint, total bigint, freed double, lower_mass double"
_BACKOFFS_SCHEMA = f"shard int, cell binary, hot array<struct<{_HOT_SUMS_SCHEMA}>>"


def good_turing_discounts(counts_of_counts: list[int]) -> list[float]:
    """Return discount factors for counts from 1 up, given the number of n-grams seen 1, 2, ..., 6 times.

    If the counts of counts are too sparse or irregular to give factors in (0, 1], fewer counts are
    discounted. The final fallback discounts only singletons, by half.
    """
    for cutoff in range(_MAX_DISCOUNTED, 1, -1):
        if (
            all(counts_of_counts[: cutoff + 1])
            and (
                correction := (cutoff + 1)
                * counts_of_counts[cutoff]
                / counts_of_counts[0]
            )
            < 1
        ):
            ratios = [
                (count + 1)
                * counts_of_counts[count]
                / (count * counts_of_counts[count - 1])
                for count in range(1, cutoff + 1)
            ]
            if all(correction < ratio <= 1 for ratio in ratios):
                return [(ratio - correction) / (1 - correction) for ratio in ratios]
    return [0.5]


@dataclass(frozen=True)
class _NgramLevel:
    """Executor-side view of one n-gram order. `hot` is a DataFrame of `total` and `backoff`, indexed by context."""

    order: int
    folder: str
    shards: Shards
    hot: Broadcast
    discounts: tuple[float, ...] = ()

    def shard_of(self, ngrams: Columns) -> np.ndarray:
        keys = _contexts(ngrams)
        is_hot = self.hot.value.index.get_indexer(keys) >= 0
        keys[is_hot] = hash_rows([keys[is_hot], ngrams[-1][is_hot]])
        return (keys >> 31) * self.shards.count >> 32

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            * np.array([0, *self.discounts, 1])[
                np.minimum(counts, len(self.discounts) + 1)
            ]
        )

    def read_counts(self, shard: int) -> list[np.ndarray]:
        """Read the shard's n-gram columns followed by their counts, with rows grouped by context."""
        cell = read_cell(f"{self.folder}/counts", shard)
        return (
            unpack_columns(cell) if cell else [np.empty(0, np.int64)] * (self.order + 1)
        )


class _ShardIndex:
    """In-memory index of one shard of a trained level. Each value array ends with the default for unseen keys."""

    def __init__(self, level: _NgramLevel, shard: int):
        *ngrams, counts = level.read_counts(shard)
        contexts = _contexts(ngrams)
        starts, run_lengths = find_runs(contexts)
        self._level, self._shard = level, shard
        self._ngrams = RowIndex(ngrams)
        self._contexts = [words[starts] for words in _context_words(ngrams)]
        totals = _totals(
            run_sums(counts, run_lengths),
            run_sums(counts - level.discounted(counts), run_lengths),
        )
        totals = self._unless_hot(contexts[starts], totals, "total")
        self._counts = np.append(counts, 0)
        self._totals = np.append(np.repeat(totals, run_lengths), 1)

    def look_up(self, ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's count and context total. The total is only meaningful for nonzero counts."""
        indices = self._ngrams.places(ngrams)
        return self._counts[indices], self._totals[indices]

    def backoffs(self, ngrams: Columns) -> np.ndarray:
        context_index, weights = self._stored_backoffs
        return self._unless_hot(
            _contexts(ngrams),
            weights[context_index.places(_context_words(ngrams))],
            "backoff",
        )

    @cached_property
    def _stored_backoffs(self) -> tuple[RowIndex, np.ndarray]:
        cell = read_cell(f"{self._level.folder}/backoffs", self._shard)
        return RowIndex(self._contexts), np.append(
            np.frombuffer(zstandard.decompress(cell)) if cell else [], 1.0
        )

    def _unless_hot(
        self, contexts: np.ndarray, values: np.ndarray, column: str
    ) -> np.ndarray:
        """Overwrite the shard-local values of hot contexts with their global values, in place."""
        hot_stats = self._level.hot.value
        indices = hot_stats.index.get_indexer(contexts)
        values[indices >= 0] = hot_stats[column].to_numpy()[indices[indices >= 0]]
        return values


class KatzModel:
    """A Katz backoff model, created by `fit` or `load`. Its folder must be readable by pyarrow on all executors."""

    def __init__(self, vocabulary: Vocabulary, levels: list[_NgramLevel]):
        self.vocabulary, self._levels = vocabulary, levels

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        folder: str,
        order: int = 3,
        tokens_per_shard: int = 1_000_000,
        max_frequent: int = 2**20,
        text_col: str = "text",
    ) -> "KatzModel":
        """Train a model on all n-grams from unigrams up to `order` and write it to a new folder.

        Tokens are ASCII-lowercased words, identified by a hash of at least 62 bits, plus an end token
        after each text. Null text is treated as empty, and rows are not deduplicated. With empty input,
        every token has probability 1. `tokens_per_shard` bounds task memory and `max_frequent` limits the
        number of broadcast words; neither changes the model.
        """
        spark = documents.sparkSession
        texts = documents.select(sanitize_text(text_col).alias("text"))
        with tidy_run(spark):
            tokenized = materialize(tokenize(texts), "tokens")
            Vocabulary.write(tokenized, f"{folder}/words")
            vocabulary = Vocabulary(spark, f"{folder}/words", max_frequent)
            shards = Shards.for_rows(spark, vocabulary.tokens, tokens_per_shard)
            hot_threshold = max(
                tokens_per_shard // 8, vocabulary.tokens // _MAX_HOT_CONTEXTS
            )
            counted_levels, hot_contexts = [], []
            for ngram_order in range(1, order + 1):
                # Every text begins with the same context of start tokens, so always treat it as hot.
                start_context = _contexts([np.zeros(1, np.int64)] * ngram_order)
                hot_broadcast = spark.sparkContext.broadcast(
                    pd.DataFrame(index=[*start_context, *hot_contexts])
                )
                level = _NgramLevel(
                    ngram_order,
                    folders.qualify_path(spark, f"{folder}/order-{ngram_order}"),
                    shards,
                    hot_broadcast,
                )
                level, hot_contexts = _count_ngrams(
                    level, tokenized, vocabulary, hot_threshold
                )
                counted_levels.append(level)

        levels = []
        for level in counted_levels:
            backoffs = (
                _build_ngram_backoffs(spark, level, levels[-1])
                if levels
                else _build_unigram_backoffs(spark, level)
            )
            write_sharded(backoffs, f"{level.folder}/backoffs")
            levels.append(
                replace(level, hot=_broadcast_hot_weights(spark, level.folder))
            )
        settings = {
            "shards": asdict(shards),
            "max_frequent": max_frequent,
            "discounts": [x.discounts for x in levels],
        }
        folders.write_note(spark, f"{folder}/model.json", json.dumps(settings))
        return cls(vocabulary, levels)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        settings = json.loads(folders.read_metadata_file(spark, f"{folder}/model.json"))
        levels = []
        for order, discounts in enumerate(settings["discounts"], 1):
            level_path = folders.qualify_path(spark, f"{folder}/order-{order}")
            levels.append(
                _NgramLevel(
                    order,
                    level_path,
                    Shards(**settings["shards"]),
                    _broadcast_hot_weights(spark, level_path),
                    tuple(discounts),
                )
            )
        return cls(
            Vocabulary(spark, f"{folder}/words", settings["max_frequent"]), levels
        )

    def score(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the log10 probability of the full text as `score`, plus a unigram baseline, for each `doc_id`.

        `base_score` is the log10 probability under a unigram model with add-half smoothing. `n_tokens` counts
        all tokens and `n_known` those in the vocabulary. Null or empty text is scored as just the end token.
        Rows with the same id, including null, are summed as one document. Empty input returns no rows.
        Other columns are ignored.
        """
        spark = documents.sparkSession
        doc_id = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NULL_ID))
        texts = documents.select(
            doc_id.alias("doc_id"), sanitize_text(text_col).alias("text")
        )
        top_level = self._levels[-1]
        frequent_words = self.vocabulary.frequent
        score_frequent = self.vocabulary.frequent_word_scorer()

        def build_requests(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens = Tokens.of(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            ngrams = frequent_words.value.ngrams(tokens, top_level.order)
            requests = _lookup_shards(top_level).send(
                top_level.shard_of(ngrams),
                [np.repeat(doc_ids, tokens.lengths), *ngrams],
            )
            baseline_cells = map(
                top_level.shards.carry,
                (_FREQUENT, _OTHERS),
                score_frequent(doc_ids, tokens),
            )
            return pa.concat_batches([requests, *baseline_cells])

        output_path = new_folder(spark, "scores")
        with tidy_run(spark):
            cells = _compute_partial_scores(
                map_texts(texts, build_requests, CELLS_SCHEMA),
                self._levels,
                self.vocabulary.size + 1,
            )
            partial_scores, frequent_scores, other_words = (
                cells.where(F.col("shard") == kind)
                for kind in (_SETTLED, _FREQUENT, _OTHERS)
            )
            baseline_scores = self.vocabulary.unigram_scores(
                cells_to_rows(frequent_scores, FREQUENT_SCORES_SCHEMA),
                cells_to_rows(other_words, OTHER_WORDS_SCHEMA),
            )
            scores = baseline_scores.join(
                _sum_scores(partial_scores, top_level.shards), "doc_id"
            )
            return write_table(
                scores.withColumn("doc_id", F.nullif("doc_id", F.lit(_NULL_ID))),
                output_path,
            )


def _context_words(ngrams: Columns) -> Columns:
    """Return the context columns of the n-grams. Unigrams share a constant placeholder context."""
    return ngrams[:-1] or [np.zeros_like(ngrams[0])]


def _contexts(ngrams: Columns) -> np.ndarray:
    return hash_rows(_context_words(ngrams))


def _lower_order_ngrams(ngrams: Columns) -> list[np.ndarray]:
    """Drop the most distant context word from each n-gram."""
    return [*ngrams[:-2], ngrams[-1]]


def _lookup_shards(level: _NgramLevel) -> Shards:
    return replace(level.shards, spread_hot=True)


def _totals(count_sums: np.ndarray, discount_sums: np.ndarray) -> np.ndarray:
    """Return context totals, adding 1 where nothing was discounted so that no word has zero probability."""
    return count_sums + (discount_sums == 0)


def _backoff_weights(sums: pd.DataFrame) -> np.ndarray:
    """Divide each context's leftover probability mass by the lower-order mass of its unseen words."""
    leftover_mass = np.where(sums["freed"] == 0, 1, sums["freed"]) / _totals(
        sums["total"], sums["freed"]
    )
    return np.asarray(
        leftover_mass / np.maximum(1 - sums["lower_mass"], np.finfo(float).eps)
    )


def _count_ngrams(
    level: _NgramLevel, tokenized: DataFrame, vocabulary: Vocabulary, hot_threshold: int
) -> tuple[_NgramLevel, list]:
    """Write the level's n-gram counts. Return the level with its discounts, and the next order's hot contexts."""
    frequent_words = vocabulary.frequent

    def partition_unigrams(batches: Batches) -> Batches:
        for hashes, counts in rebatch(
            [column.to_numpy() for column in batch.columns] for batch in batches
        ):
            word_ids = frequent_words.value.ids(hashes)
            yield level.shards.send(level.shard_of([word_ids]), [word_ids, counts])

    def partition_ngrams(tokens: Tokens) -> pa.RecordBatch:
        ngrams, counts, _ = sort_unique_rows(
            frequent_words.value.ngrams(tokens, level.order)
        )
        return level.shards.send(level.shard_of(ngrams), [*ngrams, counts])

    def aggregate_counts(shard: int, batches: Iterator[Columns]) -> Batches:
        *ngrams, counts = merge_batches(batches, _merge_counts)
        counts_of_counts = [
            np.count_nonzero(counts == count) for count in range(1, _MAX_DISCOUNTED + 2)
        ]
        hot_keys = hash_rows(
            [words[counts > hot_threshold] for words in (ngrams[-1], *ngrams[:-1])]
        )
        row = {
            "shard": np.int32([shard]),
            "cell": [pack_columns([*ngrams, counts])],
            "tally": [counts_of_counts],
            "hot": [hot_keys],
        }
        yield pa.record_batch(row)

    if level.order == 1:
        cells = vocabulary.table.mapInArrow(partition_unigrams, CELLS_SCHEMA)
    else:
        cells = map_tokens(tokenized, partition_ngrams, CELLS_SCHEMA)
    write_sharded(
        level.shards.receive(cells, aggregate_counts, _COUNTS_SCHEMA),
        f"{level.folder}/counts",
    )
    counts_df = tokenized.sparkSession.read.schema(_COUNTS_SCHEMA).parquet(
        f"{level.folder}/counts"
    )
    sum_exprs = (
        F.zeroifnull(F.sum(F.col("tally")[index]))
        for index in range(_MAX_DISCOUNTED + 1)
    )
    hot_contexts, *counts_of_counts = counts_df.agg(
        F.flatten(F.collect_list("hot")), *sum_exprs
    ).first()
    return (
        replace(level, discounts=tuple(good_turing_discounts(counts_of_counts))),
        hot_contexts,
    )


def _merge_counts(rows: Columns) -> Columns:
    ngrams, run_lengths, sort_indices = sort_unique_rows(rows[:-1])
    return [*ngrams, run_sums(rows[-1][sort_indices], run_lengths)]


def _build_unigram_backoffs(spark: SparkSession, level: _NgramLevel) -> DataFrame:
    """Build the unigram backoff table, which assigns all discounted mass to unknown words."""

    def compute_weights(shard: int) -> pa.RecordBatch:
        *unigrams, counts = level.read_counts(shard)
        return _build_shard_backoffs(
            level, shard, _contexts(unigrams), counts, np.zeros(len(counts))
        )

    return level.shards.map(spark, compute_weights, _BACKOFFS_SCHEMA)


def _build_ngram_backoffs(
    spark: SparkSession, level: _NgramLevel, lower_level: _NgramLevel
) -> DataFrame:
    """Build a higher-order backoff table by looking up each shard's n-grams in the next lower level."""
    shards = level.shards

    def build_requests(shard: int) -> pa.RecordBatch:
        lower_ngrams, _, _ = sort_unique_rows(
            _lower_order_ngrams(level.read_counts(shard)[:-1])
        )
        indices = np.arange(len(lower_ngrams[0]))
        return shards.send(
            lower_level.shard_of(lower_ngrams),
            [np.full_like(indices, shard), indices, *lower_ngrams],
        )

    def look_up_counts(shard: int, requests: Iterator[Columns]) -> Batches:
        shard_index = _ShardIndex(lower_level, shard)
        for source_shards, indices, *ngrams in requests:
            yield shards.send(source_shards, [indices, *shard_index.look_up(ngrams)])

    def compute_weights(shard: int, responses: Iterator[Columns]) -> Batches:
        *ngrams, counts = level.read_counts(shard)
        _, run_lengths, sort_indices = sort_unique_rows(_lower_order_ngrams(ngrams))
        unique_ngram_probs = np.empty(len(run_lengths))
        lower_probs = np.empty(len(counts))
        for indices, lower_counts, totals in responses:
            unique_ngram_probs[indices] = lower_level.discounted(lower_counts) / totals
        lower_probs[sort_indices] = np.repeat(unique_ngram_probs, run_lengths)
        yield _build_shard_backoffs(
            level, shard, _contexts(ngrams), counts, lower_probs
        )

    responses = shards.receive(
        shards.map(spark, build_requests, CELLS_SCHEMA), look_up_counts, CELLS_SCHEMA
    )
    return shards.receive(responses, compute_weights, _BACKOFFS_SCHEMA)


def _build_shard_backoffs(
    level: _NgramLevel,
    shard: int,
    contexts: np.ndarray,
    counts: np.ndarray,
    lower_probs: np.ndarray,
) -> pa.RecordBatch:
    """Build one shard's row of the backoff table, given each n-gram's lower-order probability."""
    starts, run_lengths = find_runs(contexts)
    terms = {
        "total": counts,
        "freed": counts - level.discounted(counts),
        "lower_mass": lower_probs,
    }
    sums = pd.DataFrame(
        {"context": contexts[starts]}
        | {name: run_sums(x, run_lengths) for name, x in terms.items()}
    )
    hot_sums = pa.record_batch(
        sums[sums["context"].isin(level.hot.value.index)].reset_index(drop=True)
    ).to_struct_array()
    row = {
        "shard": np.int32([shard]),
        "cell": [zstandard.compress(_backoff_weights(sums))],
    }
    return pa.record_batch(
        row | {"hot": pa.ListArray.from_arrays([0, len(hot_sums)], hot_sums)}
    )


def _broadcast_hot_weights(spark: SparkSession, folder: str) -> Broadcast:
    """Broadcast the global totals and backoff weights of the hot contexts (at most `_MAX_HOT_CONTEXTS`)."""
    partial_sums = (
        spark.read.schema(_BACKOFFS_SCHEMA)
        .parquet(f"{folder}/backoffs")
        .select(F.inline("hot"))
    )
    sums = partial_sums.groupBy("context").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
    sums = sums.toArrow().to_pandas().set_index("context")
    weights = pd.DataFrame(
        {
            "total": _totals(sums["total"], sums["freed"]),
            "backoff": _backoff_weights(sums),
        }
    )
    return spark.sparkContext.broadcast(weights)


def _compute_partial_scores(
    requests: DataFrame, levels: list[_NgramLevel], num_unknown_words: int
) -> DataFrame:
    """Return cells of document ids and partial scores, backing off recursively from the last of `levels`."""
    *lower_levels, level = levels

    def score_shard(shard: int, batches: Iterator[Columns]) -> Batches:
        shard_index = _ShardIndex(level, shard)
        for doc_ids, *ngrams in batches:
            counts, totals = shard_index.look_up(ngrams)
            factors, miss_indices = level.discounted(counts) / totals, np.flatnonzero(
                counts == 0
            )
            unseen_ngrams = [words[miss_indices] for words in ngrams]
            factors[miss_indices] = shard_index.backoffs(unseen_ngrams) / (
                1 if lower_levels else num_unknown_words
            )
            starts, run_lengths = find_runs(doc_ids)
            costs = run_sums(
                np.rint(-np.log10(factors) / _SCORE_UNIT).astype(np.int64), run_lengths
            )
            yield level.shards.carry(_SETTLED, [doc_ids[starts], costs])
            if lower_levels:
                lower_ngrams = _lower_order_ngrams(unseen_ngrams)
                yield _lookup_shards(level).send(
                    lower_levels[-1].shard_of(lower_ngrams),
                    [doc_ids[miss_indices], *lower_ngrams],
                )

    results = materialize(
        _lookup_shards(level).receive(requests, score_shard, CELLS_SCHEMA), "lookups"
    )
    resolved = results.where(F.col("shard") < 0)
    pending = results.where(F.col("shard") >= 0)
    return (
        resolved.union(
            _compute_partial_scores(pending, lower_levels, num_unknown_words)
        )
        if lower_levels
        else resolved
    )


def _sum_scores(partial_scores: DataFrame, shards: Shards) -> DataFrame:
    """Sum partial scores by `doc_id`. They come from many shards, so they are also shuffled as packed cells."""

    def partition_by_doc_id(batches: Batches) -> Batches:
        cells = (
            unpack_columns(cell.as_py()) for batch in batches for cell in batch["cell"]
        )
        for doc_ids, costs in map(add_by_key, rebatch(cells, _SCORES_AT_ONCE)):
            yield shards.send(hash_rows([doc_ids]) % shards.count, [doc_ids, costs])

    def aggregate_scores(_: int, batches: Iterator[Columns]) -> Batches:
        doc_ids, costs = merge_batches(batches, add_by_key)
        yield pa.record_batch({"doc_id": doc_ids, "score": -costs * _SCORE_UNIT})

    return shards.receive(
        partial_scores.mapInArrow(partition_by_doc_id, CELLS_SCHEMA),
        aggregate_scores,
        "doc_id bigint, score double",
    )
