"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages
except the last only filter rows, preserving the input schema and values, including nulls. Every stage
processes text without truncation, treats null text as empty, and returns no rows for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.llm.jaccard import drop_near_duplicates
from ridetally.llm.packing import pack_documents
from ridetally.llm.quality import evaluate_quality
from ridetally.llm.queries import END_ID, WORD_TOKENIZER, toxicity_model
from ridetally.llm.tables import read_table, tokenizer_path
from ridetally.llm.toxicity import score_toxicity
from ridetally.sources.folders import raise_if_exists
from ridetally.sources.workspace import materialize, tidy_run


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    A score of exactly 0.5 counts as toxic. Rows are scored on their text alone, so non-toxic duplicates are kept.
    """
    scored_df = score_toxicity(_wrap_rows(docs), toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("predicted") == 0).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible.

    Empty text is too short, and text exactly at a threshold is kept. Rows are evaluated on their text alone.
    """
    return evaluate_quality(_wrap_rows(docs)).filter("kept").select("row.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by Jaccard similarity >= 0.8 on 5-word shingles.

    The smallest id is kept, and identical rows are deduplicated. Rows with no words or no id never match.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each with its position in a 4,096-token sequence and a checksum.

    Every row is packed, including duplicates, and empty text yields only the end token. Other columns are dropped.
    """
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the text and nest all input columns in a `row` struct, so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    raise_if_exists(spark, options.output)
    with tidy_run(spark):
        run(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
