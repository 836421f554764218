"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridetally.llm import bpe, queries
from ridetally.llm.byte_pairs import ByteLevelBPE
from ridetally.llm.tables import tokenizer_path
from ridetally.llm.transducer import CELL_DTYPE, Transducer, compile_transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    load_texts,
)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelBPE(tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path(queries.BYTE_TOKENIZER)))


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_text(library, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def test_round_trip_query_matches_reference(spark, sample_dir, library):
    expected = {}
    for doc_id, text in load_texts(sample_dir).items():
        ids = encode_text(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[doc_id] = (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
    assert {
        row[0]: row[1:] for row in queries.bpe_round_trip(spark, sample_dir).collect()
    } == expected


@pytest.mark.parametrize(
    "known_texts", [[], EDGE_CASE_TEXTS], ids=["empty lexicon", "own lexicon"]
)
def test_round_trip_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, tokenizer, library, known_texts
):
    lexicon = bpe.compile_lexicon(
        make_documents(spark, known_texts), tokenizer, str(tmp_path)
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    df = make_documents(spark, texts, [None] * len(texts)).withColumns(
        {"IDS": F.lit(1), "decoded": F.lit(2)}
    )
    actual = bpe.decode(bpe.encode(df, tokenizer, lexicon), tokenizer).collect()
    assert [tuple(row) for row in actual] == [
        (None, text, pack_token_ids(encode_text(library, text)), text or "")
        for text in texts
    ]
    assert (
        bpe.decode(bpe.encode(df.limit(0), tokenizer, lexicon), tokenizer).collect()
        == []
    )


def test_lexicon_keeps_most_frequent_words_and_breaks_ties_lexicographically(
    spark, tmp_path, tokenizer
):
    path = bpe.compile_lexicon(
        make_documents(spark, [" c c c b a once", " a b"]),
        tokenizer,
        str(tmp_path),
        max_words=2,
    )
    found_mask, _ = Transducer(np.memmap(path, CELL_DTYPE, "r")).look_up(
        pa.array([" a", " b", " c", " once"])
    )
    assert found_mask.tolist() == [True, False, True, False]


def test_decode_matches_reference_for_unknown_ids_and_truncated_characters(
    spark, tokenizer, library
):
    id_lists = [encode_text(library, "🚲 日本")[:-1], [5, 10**6, 6], [50256]]
    df = table(
        spark,
        "ids binary",
        [(pack_token_ids(ids),) for ids in id_lists]
        + [(None,), (pack_token_ids([5]) + b"\1",)],
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*id_lists, [], [5]]
    ]
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == expected


FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "\n",
    "　",
    " ",
    "é",
    "7",
    ".",
    "<|endoftext|>",
    "<|",
    "ab" * 40,
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_split_and_merge_match_reference_for_arbitrary_text(tokenizer, library, texts):
    words, counts = tokenizer.split(pa.array(texts))
    ids = iter(tokenizer.merge(words).to_pylist())
    assert [sum((next(ids) for _ in range(count)), []) for count in counts] == [
        encode_text(library, text) for text in texts
    ]


WORDS = st.text("ab", max_size=5).map(str.encode)


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_lookup_matches_compiled_entries(entries, extra_words):
    words = [*entries, *extra_words]
    found_mask, ids = Transducer(compile_transducer(entries.items())).look_up(
        pa.array(words, pa.binary())
    )
    assert found_mask.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_transducer_shares_states_for_common_suffixes():
    def count_states(stems: bytes) -> int:
        suffixes = {b"ing": 1, b"ed": 2}
        entries = [
            (bytes([stem]) + suffix, [stem, token])
            for stem in stems
            for suffix, token in suffixes.items()
        ]
        return Transducer(compile_transducer(entries)).state_count

    # The initial state, plus one each after the stem, "i", "in", "e", a complete word and the end-of-word marker.
    assert count_states(b"a") == count_states(b"abcdefgh") == 7


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBPE(tokenizer_path(queries.WORD_TOKENIZER))
