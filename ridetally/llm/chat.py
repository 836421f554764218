"""Render each conversation once per participant, with that participant as the assistant."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.llm.texts import sanitize_text
from ridetally.llm.token_ids import load_tokenizer
from ridetally.operators.groups import with_cumulative_weight
from ridetally.sources.workspace import materialize

# ChatML turn delimiters. They use the first two token ids after the tokenizer's vocabulary.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_ASSISTANT_ROLE = "assistant"
_TIE_BREAK_BUCKETS = 2**16
_TURNS_PER_BUCKET = 256
_SEGMENTS_PER_BATCH = 64


def build_chat_examples(
    turns: DataFrame,
    tokenizer_file: str | Path,
    max_turns: int = 512,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Build one training example per conversation and participant, identified by the `assistant` column.

    In the ChatML `text`, that participant's turns have the header `assistant` and the others `user name=...`.
    The `system` speaker is not a participant and keeps its header. `loss_spans` (`start` and `end` as code
    point offsets into `text`) and `loss_mask` (one flag per token in `ids`) cover the assistant's content and
    its closing delimiter. Each turn is tokenized once, separately from its header, so no token crosses a
    mask boundary. Delimiters or special tokens that appear in a turn's content are encoded as plain text.

    Conversations longer than `max_turns` are split into consecutive segments, numbered in `segment`, so no
    task holds an entire long conversation. Each segment is rendered for the participants who speak in it.

    Rows are deduplicated on the four input columns. Null turn numbers sort last, and ties are broken by
    content hash. Null text is treated as empty, long text is not truncated, a null speaker becomes `unknown`,
    and rows with a null conversation id form one conversation. Input without participants returns no rows.
    Other input columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    normalized_turns = turns.select(
        # Wrap the id in a struct to make joins on it null-safe.
        F.struct(F.col(conversation_col).alias("id")).alias("conversation"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.when(F.col(speaker_col).isNull(), UNKNOWN)
        .otherwise(sanitize_text(speaker_col))
        .alias("speaker"),
        sanitize_text(text_col).alias("text"),
    )
    grouped_turns = (
        _with_segment(normalized_turns, max_turns)
        .groupBy("conversation", "segment")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "speaker", "text"))).alias(
                "turns"
            )
        )
    )
    segments = _with_token_ids(
        grouped_turns, turns.sparkSession.sparkContext.broadcast(tokenizer_json)
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    return segments.withColumn("assistant", F.explode(participants)).select(
        F.col("conversation.id").alias("conv_id"),
        "segment",
        "assistant",
        F.size("turns").alias("n_turns"),
        *_text_and_spans(),
        *_ids_and_mask(tokenizer_json),
    )


def _with_segment(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's sort key (`place`) and `segment` number.

    Only the counts per sort key are ranked, in buckets. Only keys past the first segment are joined back. They
    are materialized so that Spark can broadcast them when small, in which case the text is shuffled only once.
    """
    is_unnumbered = F.col("turn").isNull().alias("unnumbered")
    turn_number = F.zeroifnull("turn").alias("number")
    content_hash = F.xxhash64("speaker", "text")
    join_keys = ["conversation", "place"]
    keyed_turns = turns.withColumn(
        "place",
        F.struct(
            is_unnumbered,
            turn_number,
            F.pmod(content_hash, F.lit(_TIE_BREAK_BUCKETS)).alias("tie"),
        ),
    )
    bucket = F.struct(
        "place.unnumbered", F.floor(F.col("place.number") / _TURNS_PER_BUCKET)
    )
    counts = keyed_turns.groupBy(join_keys).agg(
        F.count_distinct(content_hash).alias("turns")
    )
    ranked = with_cumulative_weight(
        counts, ["conversation"], F.col("place"), bucket, F.col("turns")
    )
    segments = ranked.select(
        *join_keys, F.floor(F.col("weight_before") / max_turns).alias("segment")
    )
    later_segments = materialize(
        segments.filter(F.col("segment") > 0), "later-segments"
    )
    return keyed_turns.join(later_segments, join_keys, "left").withColumn(
        "segment", F.zeroifnull("segment")
    )


def _with_token_ids(segments: DataFrame, tokenizer_broadcast: Broadcast) -> DataFrame:
    """Add token ids for the speaker header (`heading_ids`) and the text (`ids`) to each element of `turns`."""

    @F.arrow_udf("array<array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_broadcast.value)
        tokenizer.encode_special_tokens = True
        for batch in batches:
            for start in range(0, len(batch), _SEGMENTS_PER_BATCH):
                sub_batch = batch[start : start + _SEGMENTS_PER_BATCH].to_pylist()
                encoded = (
                    tokenizer.encode_batch_fast(texts, add_special_tokens=False)
                    for texts in sub_batch
                )
                yield pa.array(
                    [[enc.ids for enc in encodings] for encodings in encoded],
                    pa.list_(pa.list_(pa.int32())),
                )

    def add_token_ids(turn: Column, index: Column) -> Column:
        with_header = turn.withField("heading_ids", F.get("encoded", index))
        return with_header.withField("ids", F.get("encoded", F.size("turns") + index))

    encoded = encode(
        F.concat(F.transform("turns.speaker", _speaker_header), "turns.text")
    )
    return segments.withColumn("encoded", encoded).withColumn(
        "turns", F.transform("turns", add_token_ids)
    )


def _speaker_header(speaker: Column) -> Column:
    """Build a non-assistant speaker's header, sanitizing the name so it cannot inject a newline or delimiter."""
    name = F.regexp_replace(speaker, r"[\r\n|]", "_")
    return F.when(speaker == SYSTEM, SYSTEM).otherwise(
        F.concat(F.lit("user name="), name)
    )


def _is_assistant_turn(turn: Column) -> Column:
    return turn["speaker"] == F.col("assistant")


def _text_and_spans() -> tuple[Column, Column]:
    def render_prefix(turn: Column) -> Column:
        header = F.when(_is_assistant_turn(turn), _ASSISTANT_ROLE).otherwise(
            _speaker_header(turn["speaker"])
        )
        return F.concat(F.lit(OPEN), header, F.lit("\n"))

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(render_prefix(turn))
        end = start + F.length(turn["text"]) + len(CLOSE)
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(_is_assistant_turn(turn), appended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    rendered = F.transform(
        "turns",
        lambda turn: F.concat(render_prefix(turn), turn["text"], F.lit(f"{CLOSE}\n")),
    )
    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    spans = F.aggregate("turns", initial, add_span)["spans"]
    return F.array_join(rendered, "").alias("text"), spans.alias("loss_spans")


def _ids_and_mask(tokenizer_json: str) -> tuple[Column, Column]:
    tokenizer = load_tokenizer(tokenizer_json)
    assistant_ids, newline_ids = (
        F.lit(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in (_ASSISTANT_ROLE, "\n")
    )
    open_id, close_id = (
        F.lit([tokenizer.get_vocab_size() + offset]) for offset in (0, 1)
    )

    def build_prefix_ids(turn: Column) -> Column:
        return F.concat(
            open_id,
            F.when(_is_assistant_turn(turn), assistant_ids).otherwise(
                turn["heading_ids"]
            ),
            newline_ids,
        )

    def build_mask(turn: Column) -> Column:
        return F.concat(
            F.array_repeat(F.lit(False), F.size(build_prefix_ids(turn))),
            F.array_repeat(_is_assistant_turn(turn), F.size(turn["ids"]) + 1),
            F.array_repeat(F.lit(False), F.size(newline_ids)),
        )

    ids = F.transform(
        "turns",
        lambda turn: F.concat(
            build_prefix_ids(turn), turn["ids"], close_id, newline_ids
        ),
    )
    return F.flatten(ids).alias("ids"), F.flatten(
        F.transform("turns", build_mask)
    ).alias("loss_mask")
