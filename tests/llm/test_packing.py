"""Exact round-trip tests for sequence packing against the `tokenizers` library."""

from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridetally.llm import queries
from ridetally.llm.packing import (
    assemble_sequences,
    partition_balanced,
    pack_windows,
    pack_documents,
)
from ridetally.llm.tables import tokenizer_path
from ridetally.llm.token_ids import CachingEncoder
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, load_texts


def encode_texts(
    texts: list[str | None], tokenizer_name: str = queries.WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack(docs_df, **options):
    return pack_documents(docs_df, tokenizer_path(queries.WORD_TOKENIZER), 2, **options)


def get_sequence_lengths(pieces: list, capacity: int) -> dict[int, int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


def test_query_packs_each_token_once_with_low_padding(spark, sample_dir):
    texts = load_texts(sample_dir)
    ids_by_doc = {
        doc_id: np.array([*token_ids, 2], "<u4")
        for doc_id, token_ids in zip(texts, encode_texts(list(texts.values())))
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(list(get_sequence_lengths(pieces, 4096).values())) >= 0.985 * 4096


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *["again"] * 300,
        "no id",
        "no id",
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 1), *[77] * 300, None, None]
    docs_df = make_documents(spark, texts, doc_ids).withColumns(
        {"ids": F.lit(1), "pool": F.lit(2)}
    )
    actual = []
    for sequence in assemble_sequences(
        pack(docs_df, capacity=64, max_padding=1, pool_bytes=40_000), pad_id=9
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (
            0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        )
        actual += [
            (piece.doc_id, piece.start, ids[piece.offset :][: piece.length])
            for piece in sequence.pieces
        ]
    docs_with_eos = [
        (doc_id, [*token_ids, 2])
        for doc_id, token_ids in zip(doc_ids, encode_texts(texts))
    ]
    expected = [
        (doc_id, start, token_ids[start : start + 64])
        for doc_id, token_ids in docs_with_eos
        for start in range(0, len(token_ids), 64)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_splits_poorly_fitting_documents_to_reduce_padding(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyzabcdef")
    pieces = (
        pack(make_documents(spark, [text] * 64), capacity=64)
        .orderBy("doc_id", "start")
        .collect()
    )
    assert list(get_sequence_lengths(pieces, 64).values()) == [64] * 33
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == [*encode_texts([text])[0], 2] * 64
    )


def test_power_of_two_length_sequence_is_not_padded(spark):
    assert (
        collect_sorted(pack(make_documents(spark, [None] * 8)), "padded_length")
        == [(8,)] * 8
    )


def test_result_is_independent_of_partitioning(spark):
    docs_df = make_documents(
        spark, [generate_text(seed, seed % 7 * 5) for seed in range(200)]
    )
    single_partition_df, multi_partition_df = (
        pack(df, capacity=128, pool_bytes=20_000)
        for df in (docs_df.coalesce(1), docs_df.repartition(5))
    )
    assert collect_sorted(single_partition_df) == collect_sorted(multi_partition_df)


def test_karmarkar_karp_matches_textbook_partitions():
    # Greedy assignment to the least-loaded window would give 13 and 17.
    assert sorted(load for load, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in partition_balanced([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_until_all_items_fit():
    assert [
        len(pack_windows(lengths, 10)) for lengths in ([], [5] * 6, [6] * 100, [10])
    ] == [0, 3, 100, 1]
    lengths = [Random(seed).randrange(1, 101) for seed in range(500)]
    windows = pack_windows(lengths, 100)
    assert sorted(item for window in windows for item in window) == list(range(500))
    assert max(sum(lengths[item] for item in window) for window in windows) <= 100


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
@pytest.mark.parametrize("cache_bytes", [0, 5000, 10**7])
def test_caching_encoder_matches_reference_tokenizer(name, cache_bytes):
    encoder = CachingEncoder(
        tokenizer_path(name).read_text(encoding="utf-8"), cache_bytes
    )
    batches = [
        [""],
        EDGE_CASE_TEXTS[1:],
        [generate_text(1, 600), generate_text(2, 600)],
        [generate_text(3, 600), *EDGE_CASE_TEXTS[1:]],
    ]
    actual = [
        ids for texts in batches for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == encode_texts(
        sum(batches, []), name
    )
