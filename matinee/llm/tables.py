"""Input tables for the corpus jobs. Each is stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from matinee.schemas import conform_to_schema

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table and validate its schema, failing if a declared column is missing or has a different type."""
    return conform_to_schema(
        spark.read.parquet(f"{tables_dir}/{name}.parquet"), CORPUS_TABLES[name]
    )
