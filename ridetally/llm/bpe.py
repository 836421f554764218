"""Byte-level BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

The top 100,000 words cover most word occurrences in a corpus. `compile_lexicon` precomputes their token
ids and stores them in a finite-state transducer; `encode` only runs BPE merges on lexicon misses.
"""

from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.arrays import from_binary, run_sums, to_binary
from ridetally.llm.broadcasts import broadcast
from ridetally.llm.byte_pairs import MAX_BATCH_WORD_BYTES, ByteLevelBPE
from ridetally.llm.texts import BatchFunc, map_texts, sanitize_text, with_batch_columns
from ridetally.llm.token_ids import TOKEN_DTYPE, concat_word_ids
from ridetally.llm.transducer import CELL_DTYPE, Transducer, compile_transducer
from ridetally.sources import folders


def compile_lexicon(
    documents: DataFrame,
    tokenizer: ByteLevelBPE,
    output_dir: str,
    max_words: int = 2**17,
    text_col: str = "text",
) -> str:
    """Write a lexicon of the `max_words` most frequent words to a shared directory and return its path.

    Words are counted across all texts, with ties broken by ascending byte order. Words that occur only
    once or exceed 64 bytes are excluded, and input with no words produces an empty lexicon. The
    lexicon's contents affect only the performance of `encode`, never its output.
    """
    spark = documents.sparkSession
    tokenizer_bc = broadcast(spark, tokenizer)

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, _ = tokenizer_bc.value.split(batch["text"])
        return pa.record_batch(pc.value_counts(words).flatten(), names=["word", "uses"])

    top_words_df = (
        map_texts(
            documents.select(sanitize_text(text_col).alias("text")),
            count_words,
            "word binary, uses bigint",
        )
        .filter(F.length("word") <= MAX_BATCH_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
        .orderBy(F.desc("uses"), "word")
        .limit(max_words)
    )
    words = top_words_df.toArrow()["word"].combine_chunks().cast(pa.binary())
    compiled_fst = compile_transducer(
        zip(words.to_pylist(), tokenizer.merge(words).to_pylist())
    )
    # Spark identifies distributed files by file name alone, so the name must be unique.
    path = f"{output_dir}/lexicon-{uuid4().hex}.fst"
    folders.write_bytes(spark, path, compiled_fst.tobytes())
    return path


def encode(
    documents: DataFrame,
    tokenizer: ByteLevelBPE,
    lexicon_path: str,
    text_col: str = "text",
) -> DataFrame:
    """Add an `ids` column of little-endian uint32 token ids, matching the output of `tokenizers`.

    The lexicon must have been compiled for this tokenizer. Spark distributes it to each executor, where
    it is memory-mapped. Keep the file while the application runs, since new executors also fetch it.

    Special tokens in the text are encoded as their ids, but none are added. Null or empty text yields
    no ids. Rows are encoded independently, with no truncation, deduplication or shuffle. An existing
    `ids` column is overwritten.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(folders.qualify_path(spark, lexicon_path))
    tokenizer_bc = broadcast(spark, tokenizer)
    file_name = Path(lexicon_path).name

    def create_encoder() -> BatchFunc:
        lexicon = Transducer(
            np.asarray(np.memmap(SparkFiles.get(file_name), CELL_DTYPE, "r"))
        )
        return lambda texts: [_encode_batch(tokenizer_bc.value, lexicon, texts)]

    return with_batch_columns(
        documents, sanitize_text(text_col), "ids binary", create_encoder
    )


def decode(
    encoded_df: DataFrame, tokenizer: ByteLevelBPE, ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` text column, preserving special tokens.

    Null ids decode to an empty string. Unknown ids and a truncated final id are skipped, and invalid UTF-8
    is replaced with U+FFFD. Rows are decoded independently. An existing `decoded` column is overwritten.
    """
    token_bytes_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer.spellings)
    ids = F.coalesce(F.col(ids_col), F.lit(b""))
    complete_ids = F.substring(
        ids, 1, F.length(ids) - F.length(ids) % TOKEN_DTYPE.itemsize
    )

    def decode_ids(batch: pa.Array) -> list[pa.Array]:
        return [_decode_batch(token_bytes_bc.value, batch)]

    return with_batch_columns(
        encoded_df, complete_ids, "decoded string", lambda: decode_ids
    )


def _encode_batch(
    tokenizer: ByteLevelBPE, lexicon: Transducer, texts: pa.Array
) -> pa.BinaryArray:
    words, words_per_text = tokenizer.split(texts)
    dict_encoded = words.dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(dict_encoded.dictionary)
    word_ids = pa.concat_arrays(
        [lexicon_ids, tokenizer.merge(dict_encoded.dictionary.filter(~in_lexicon))]
    )
    positions = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    return concat_word_ids(
        word_ids, positions[dict_encoded.indices.to_numpy()], words_per_text
    )


def _decode_batch(token_bytes: pa.BinaryArray, batch: pa.Array) -> pa.StringArray:
    ids, tokens_per_text = from_binary(batch, TOKEN_DTYPE)
    data, bytes_per_token = from_binary(
        token_bytes.take(pa.array(ids, mask=ids >= len(token_bytes)))
    )
    text_bytes = to_binary(data, run_sums(bytes_per_token, tokens_per_text))
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )
