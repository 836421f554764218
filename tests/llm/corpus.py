"""Test corpora and helpers. All texts, addresses and conversations in this directory are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ridetally.llm.tables import SCHEMAS
from ridetally.sql import build_sql
from tests.comparison import assert_same_table

TEXT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba be do fi ga ke la mi no pu ra se ti vo wa ze".split()
_LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  TWO\tthree\n\nfour\n",
    "One  TWO\tthree\n\nfour\n",
    "  blanks at both ends   ",
    "it's they'RE we'll ''s 'd'd !'s 12'345 \x7f x\x7fy",
    "Ça ΣΊΣΥΦΟΣ İstanbul é ́ 日本語　文  x  y \x85z \x1c\x00 ½ ٣ ՘ 🚲🚲",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>\n<|endoftext| <|startoftext|>",
    "a" * 3000 + " " * 500 + "1" * 200,
    "same line\nsame line\n \n \nsame line\r\n#*$%&|<> a b c d e f a b c d e f",
]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return table(spark, TEXT_SCHEMA, rows)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def write_corpus(spark: SparkSession, data_dir: Path, **rows: list[tuple]) -> str:
    """Write the corpus tables to `data_dir` and return its path. Tables not given in `rows` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(spark, schema, rows.get(name, [])).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def load_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    return [
        word.decode()
        for word in (text or "")
        .translate(_LOWER_CASE if lower else {})
        .encode()
        .split()
    ]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        assert_same_table(
            df.toArrow(), connection.sql(build_sql(query_name)).to_arrow_table()
        )
