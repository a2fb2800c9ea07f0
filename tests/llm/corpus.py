"""Helpers for building small synthetic edge-case tables and comparing query results with DuckDB."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests import compare

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
# Column names the operators use themselves, added to input tables to expose name collisions.
CONFLICTING_COLUMNS = (
    "_salt band block cell count depth features fingerprint group held_out host ids keep_id key kept label length name "
    "node path pool position rank row score shard size term text_hash tie total value verdict word wrapper"
).split()

SYLLABLES = {
    "en": "the ing wh ough st ea ly and".split(),
    "de": "sch ung ei keit ü ß der pf".split(),
    "ru": "ст ов ни я ще го ра ы".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    rows = [
        (doc_id, generate_text(doc_id, 20 + 7 * doc_id, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 15)
    ]
    duplicate_text = generate_text(100, 600)
    long_text = generate_text(101, 40_000)
    rows += [
        (100, duplicate_text, "en"),
        (101, duplicate_text, "en"),
        (101, duplicate_text, "en"),
        (102, duplicate_text.replace(" ", " \t\n", 3), None),
        (103, duplicate_text.replace(" ", "\x0b\x0c\r", 3), "en"),
        (104, duplicate_text + " and", "en"),
        (105, duplicate_text.upper(), "en"),
        (106, long_text, "en"),
        (107, long_text[:-1] + "?", "en"),
        (108, None, "en"),
        (109, "", None),
        (110, " \n ", "de"),
        (111, "12 345 !!! 🚀", "en"),
        (112, "the\xa0ing \x00 ▁ 漢字 <|endoftext|> </s>  x", "en"),
        (-113, "a" * 5000, None),
        (114, generate_text(102, 50), "en"),
        (114, generate_text(103, 50), "en"),
        *[(115, generate_text(104, 50), "en")] * 2,
        (None, generate_text(104, 50), "en"),
        (None, generate_text(105, 50, "de"), "de"),
        (None, None, None),
    ]
    return [
        (doc_id, text, lang, lang and f"src-{lang}", len(text) if text else None)
        for doc_id, text, lang in rows
    ]


def write_table(data_dir: Path, table_name: str, rows: list[tuple]) -> str:
    """Write a Parquet table with ``CONFLICTING_COLUMNS`` appended as string columns, and return its directory."""
    schema = ", ".join(
        [SCHEMAS[table_name], *(f"`{column}` STRING" for column in CONFLICTING_COLUMNS)]
    )
    pq.write_table(
        compare.create_arrow_table(
            [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
        ),
        data_dir / f"{table_name}.parquet",
    )
    return str(data_dir)


def create_text_dataframe(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return compare.create_dataframe(
        spark, enumerate(texts), "doc_id BIGINT, text STRING"
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, table_name: str) -> None:
    compare.assert_matches_sql(df, sql, data_dir, tables=[table_name])
