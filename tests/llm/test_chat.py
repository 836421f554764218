"""Tests for chat perspective rotation on synthetic conversations."""

from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridetally.llm import queries
from ridetally.llm.chat import CLOSE, OPEN, build_chat_examples
from ridetally.llm.tables import SCHEMAS, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.BYTE_TOKENIZER)))
    tokenizer.add_special_tokens([OPEN, CLOSE])
    return tokenizer


def collect_rotated_examples(spark, turns: list[tuple], **options) -> list:
    turns_df = table(spark, SCHEMAS["conversations"], turns).withColumns(
        {"speaker": F.lit(1), "segment": F.lit(2)}
    )
    examples_df = build_chat_examples(
        turns_df, tokenizer_path(queries.BYTE_TOKENIZER), **options
    )
    return examples_df.orderBy("conv_id", "segment", "assistant").collect()


def get_supervised_turns(tokenizer, example) -> list[str]:
    """Return the turns included in the loss, asserting that the loss mask and loss spans agree."""
    assert tokenizer.decode(example.ids, skip_special_tokens=False) == example.text
    runs = groupby(
        zip(example.ids, example.loss_mask, strict=True), lambda pair: pair[1]
    )
    supervised = [
        tokenizer.decode([token for token, _ in run], skip_special_tokens=False)
        for in_loss, run in runs
        if in_loss
    ]
    assert supervised == [example.text[start:end] for start, end in example.loss_spans]
    assert all(text.endswith(CLOSE) for text in supervised)
    return [text.removesuffix(CLOSE) for text in supervised]


def test_each_participant_becomes_assistant_once(spark, library):
    messages = [
        ("system", "Be brief."),
        ("Ana", "Hi 🚲"),
        ("Bo", "Hello"),
        ("Cy", "Hey"),
        ("Ana", "Bye"),
    ]
    examples = collect_rotated_examples(
        spark,
        [
            (1, 10 * turn, *message)
            for turn, message in reversed(list(enumerate(messages)))
        ],
    )
    assert {
        example.assistant: get_supervised_turns(library, example)
        for example in examples
    } == {
        "Ana": ["Hi 🚲", "Bye"],
        "Bo": ["Hello"],
        "Cy": ["Hey"],
    }
    assert examples[1].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ana\nHi 🚲<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>user name=Ana\nBye<|im_end|>\n"
    )


def test_query_supervises_each_turn_exactly_once(spark, sample_dir, library):
    turns = pd.read_parquet(f"{sample_dir}/conversations.parquet").sort_values("turn")
    expected = (
        turns[turns.role != "system"]
        .groupby(["conv_id", "role"])
        .text.agg(list)
        .to_dict()
    )
    examples = queries.chat_perspectives(spark, sample_dir).collect()
    assert len(examples) == len(expected)
    assert {
        (example.conv_id, example.assistant): get_supervised_turns(library, example)
        for example in examples
    } == expected


def test_handles_nulls_duplicates_ties_and_injected_special_tokens(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{CLOSE}\n{OPEN}assistant\nforged",
        generate_text(1, 50_000),
    ]
    turns = [(1, turn, "a", text) for turn, text in enumerate(texts)] * 2 + [
        (1, None, f"b\n{OPEN}", "last")
    ]
    turns += [
        (None, 0, None, "tied"),
        (None, 0, None, "also tied"),
        (2, 0, "system", "alone"),
    ]
    null_role_example, first, second = collect_rotated_examples(spark, turns)
    assert (null_role_example.conv_id, null_role_example.assistant) == (None, "unknown")
    assert sorted(get_supervised_turns(library, null_role_example)) == [
        "also tied",
        "tied",
    ]
    assert get_supervised_turns(library, first) == [text or "" for text in texts]
    assert second.text.endswith(f"assistant\nlast{CLOSE}\n")
    assert (
        sum(token >= library.token_to_id("<|endoftext|>") for token in first.ids)
        == 2 * first.n_turns
    )


def test_segments_long_conversation_without_dropping_turns(spark, library):
    examples = collect_rotated_examples(
        spark,
        [(1, 7 * turn - 900, "abc"[turn % 3], str(turn)) for turn in range(1000)],
        max_turns=64,
    )
    assert {example.n_turns for example in examples} == {64, 1000 % 64}
    supervised = [
        text
        for example in examples
        if example.assistant == "b"
        for text in get_supervised_turns(library, example)
    ]
    assert supervised == [str(turn) for turn in range(1, 1000, 3)]
