"""Read the corpus tables, stored as `NAME.parquet` in a data directory, and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder` (default: TOKENIZER_DIR). Only the driver needs the file."""
    if folder := folder or os.environ.get("TOKENIZER_DIR"):
        return Path(folder, name)
    raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
