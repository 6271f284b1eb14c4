"""Small test corpora. All words, documents and labels are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.tables import CORPUS_TABLES
from matinee.sources.tables import create_small_table

SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstvz" for vowel in "aeiou"]
LONG_DOC_WORDS = 120_000


def generate_words(count: int, seed: object) -> list[str]:
    choices = random.Random(str(seed)).choices
    return ["".join(choices(SYLLABLES, k=3)) for _ in range(count)]


def generate_prose(n_words: int, seed: object) -> str:
    return " ".join(generate_words(n_words, seed))


# Null, empty, whitespace-only, very long and non-Latin text, plus a duplicate row and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_prose(LONG_DOC_WORDS, "long")),
    (5, "Élan カ 🎬 \0 Жара"),
    (6, generate_prose(30, "twice")),
    (6, generate_prose(30, "twice")),
    (None, generate_prose(30, "nameless")),
]


def create_texts_table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus a column with a dot in its name, a map column and an all-null column."""
    extra_columns = {
        **dict.fromkeys([*names, "dotted.name"], F.lit("mine")),
        "nothing": F.lit(None).cast("string"),
    }
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_corpus_sql(tables_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in CORPUS_TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{Path(tables_dir, f'{name}.parquet')}'"
            )
        return pa.table(conn.sql(query))
