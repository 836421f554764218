"""Queries that run each operator on the full corpus tables in a data directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.llm import bpe, embedding_dedup, jaccard, warc
from ridetally.llm.byte_pairs import ByteLevelBPE
from ridetally.llm.chat import build_chat_examples
from ridetally.llm.katz import KatzModel
from ridetally.llm.packing import pack_documents
from ridetally.llm.quality import evaluate_quality
from ridetally.llm.subword_bag import SubwordBagModel
from ridetally.llm.tables import read_table, tokenizer_path
from ridetally.llm.token_ids import TOKEN_DTYPE
from ridetally.llm.toxicity import score_toxicity, train_toxicity_model
from ridetally.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from ridetally.sources.workspace import materialize, new_folder, scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# End-of-document token id, appended to each packed document.
END_ID = 2
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, one of five deterministic folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = ByteLevelBPE(tokenizer_path(BYTE_TOKENIZER))
    lexicon = bpe.compile_lexicon(documents, tokenizer, new_folder(spark, "lexicon"))
    return bpe.decode(bpe.encode(documents, tokenizer, lexicon), tokenizer).select(
        "doc_id",
        (F.length("ids") / TOKEN_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with fold 1 held out."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1)
    with scratch_folder(spark, "katz") as model_dir:
        model = KatzModel.fit(documents.filter(~is_held_out), model_dir)
        scores = model.score(documents)
    scores = scores.withColumns(
        {
            "held_out": is_held_out,
            "train_tokens": F.lit(model.vocabulary.tokens).cast("bigint"),
        }
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordBagModel:
    """Train the toxicity model with the labels in fold 0 held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(0))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", in_fold(0).alias("held_out"), "score", "predicted")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to normalised WARC archives and read them back, resolving revisits to their original payloads."""
    with scratch_folder(spark, "warc") as normalised_dir:
        with scratch_folder(spark, "whole-file-warc") as raw_dir:
            warc.write_archives(read_table(spark, data_dir, "pages"), raw_dir)
            warc.normalise_archives(spark, raw_dir, normalised_dir)
        headers = F.col("headers")
        digests = warc.fetch_records(
            warc.read_index(spark, normalised_dir), normalised_dir
        ).select(
            headers["page-id"].cast("bigint").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
        records = materialize(digests, "records")
    responses = records.filter(F.col("record_type") == "response").select(
        "response_id",
        F.col("page_id").alias("response_page"),
        "payload_bytes",
        "payload_digest",
    )
    resolved = records.select("page_id", "record_type", "response_id").join(
        responses.distinct(), "response_id", "left"
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response_page"))
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked training example per participant in each conversation."""
    return build_chat_examples(
        read_table(spark, data_dir, "conversations"), tokenizer_path(BYTE_TOKENIZER)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    evaluated_pages = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return evaluated_pages.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression metrics, and whether it passes the quality filter."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label, using a cosine similarity threshold of 0.98.

    Returns each vector's links, its connected component, and whether it is kept.
    """
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (4-word shingles, Jaccard threshold 0.85)."""
    return jaccard.find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )
