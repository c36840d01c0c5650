"""Synthetic test documents built from random syllables, plus edge cases for every operator."""

import random

import duckdb
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

SYLLABLES = "th an er on re in ed nd ha at en es or ti st ou ing ly ble tion".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n ",
    "one",
    "It's  two,\r\n\n  three 345 <|endoftext|>x <|startoftext|> <|ENDOFTEXT|>  ",
    "ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} ẞ 日本語の文章 \N{GRINNING FACE} \x00\x1c\x85\xa0 ½",
    "a" * 5_000 + " " + "xyzzy" * 800 + "." * 777,
]


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count: int, seed: object) -> str:
    return " ".join(words(count, seed)) + "."


def replace_words(text: str, count: int, seed: object) -> str:
    """Return the text with `count` randomly chosen words replaced."""
    tokens = text.split(" ")
    rng = random.Random(str(seed))
    for i in rng.sample(range(len(tokens)), count):
        tokens[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark, texts, ids=None, sources=None) -> DataFrame:
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def run_sql(sql: str, **tables: DataFrame) -> list[dict]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]
