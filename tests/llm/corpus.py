"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from subledger.llm.tables import SCHEMAS
from tests.tables import get_query_plan

SYLLABLES = {
    "en": ["th", "er", "ing", "an", "sh", "ou", "st", "wh", "ly", "ea"],
    "fr": ["eau", "é", "que", "oi", "ment", "è", "le", "aux", "ç", "tre"],
    "de": ["sch", "ung", "ü", "ein", "keit", "ß", "ver", "ä", "zu", "pf"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\f\v",
    "a",
    "  two  spaces ",
    "line\r\nbreaks\n\n",
    "nul\x00byte",
    "no break space",
    "İSTANBUL ΣΟΦΟΣ é",
    "漢字かな 😀👩‍👩‍👧",
    "12,345.60 it's <s> <|endoftext|>",
    "x" * 5000,
    "ha " * 3000,
    ".a ~ b.c,,d 1.e é. f.\u0301 g's, h'.s <|endoftext|>.",
]


def generate_text(num_words: int, seed: int = 0, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def write_corpus(spark: SparkSession, output_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        operator in get_query_plan(df)
        for operator in ("EvalPython", "MapInArrow", "InPandas")
    )
