"""Joins that tolerate skewed keys."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.limits import BLOCK_BYTES
from matinee.sources.scratch import materialize

# In a broadcast table, the bitmap word for 64 rows takes about 128 bytes including its key.
BITMAP_BYTES_PER_ROW = 2


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a derived ``lookup_df`` of unknown size.

    The lookup table is materialized first, so Spark knows its actual size and broadcasts it only if it is under the
    broadcast threshold. Otherwise both sides are plain shuffles, the only plan shape in which adaptive query execution
    splits a skewed partition; it cannot do so directly above an aggregate or a window.
    """
    return df.join(materialize(lookup_df), on, how)


def semi_join_users(df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the users in ``log_df``. Ids are deduplicated first, as Spark cannot split a hot key there."""
    return df.join(log_df.select("user_id").distinct(), "user_id", "left_semi")


def left_join_prefiltered(df: DataFrame, key: str, *tables: DataFrame) -> DataFrame:
    """Left-join a materialized ``df`` to ``tables`` that may be far larger.

    A left join can only broadcast its right side. Prefiltering each table with a semi join lets Spark broadcast the
    join keys instead, if there are few enough, so the full table is scanned but not shuffled.
    """
    keys_df = df.select(key)
    for table in tables:
        df = df.join(table.join(keys_df, key, "left_semi"), key, "left")
    return df


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, keep: bool
) -> DataFrame:
    """Keep or drop the rows of a file-backed ``df`` whose ``key`` is in ``keys_df``, without shuffling the wide rows.

    Only the keys are joined, producing a bitmap of row positions in the source files, which is then broadcast.
    Falls back to a regular semi or anti join if ``df`` is not read directly from files or the bitmap is too large.
    """
    keys_df = keys_df.select(key)
    how = "left_semi" if keep else "left_anti"
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.join(keys_df, key, how)
    if not BLOCK_BYTES.allows(df.sparkSession, df.count() * BITMAP_BYTES_PER_ROW):
        return df.join(keys_df, key, how)
    indexed_df = df.select(
        "*",
        F.unhex(F.md5(metadata["file_path"])).alias("file"),
        metadata["row_index"].alias("position"),
    )
    indexed_df = indexed_df.withColumns(
        {
            "word": F.expr("position div 64"),
            "bit": F.expr("shiftleft(1L, int(position % 64))"),
        }
    )
    bitmap_df = (
        indexed_df.join(keys_df, key, "left_semi")
        .groupBy("file", "word")
        .agg(F.bit_or("bit").alias("marks"))
    )
    joined_df = indexed_df.join(
        F.broadcast(materialize(bitmap_df)), ["file", "word"], "left"
    )
    return joined_df.where(F.expr("(zeroifnull(marks) & bit) <> 0") == keep).select(
        df.columns
    )
