"""Library-wide ranking rule: compare scores at nine decimal places and break ties by ascending id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_SCALE = 1e9
DEFAULT_TOP_K = 10


def quantize_score(score: Column) -> Column:
    """Scale and round a score to whole billionths, so that floating-point summation order cannot affect ranks."""
    return F.rint(score * SCORE_SCALE)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    return quantize_score(score) > round(threshold * SCORE_SCALE)


def round_for_display(score_col: str, decimals: int) -> Column:
    """Round a score for display. Casting to nine decimals first keeps floating-point error out of halfway cases."""
    return F.bround(F.col(score_col).cast("decimal(18, 9)"), decimals)


def order_by_score_desc(
    score_col: str = "score", tie_break_col: str = "movie_id"
) -> list[Column]:
    """Return ascending sort keys that put the highest score first."""
    return [-quantize_score(F.col(score_col)), F.col(tie_break_col)]


def order_by_count_desc(
    count_col: str, tie_break_col: str = "movie_id"
) -> list[Column]:
    """Return ascending sort keys that put the highest integer count first."""
    return [-F.col(count_col), F.col(tie_break_col)]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | Column
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Spark also applies a constant ``k`` pre-shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k_overall(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Only those ``k`` rows are collected into a single task."""
    sort_keys = [key.alias(f"key_{position}") for position, key in enumerate(order)]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct("*").alias("row")))
    )
    ranked_df = (
        df.orderBy(*order)
        .limit(k)
        .agg(sorted_rows.alias("entries"))
        .select(F.posexplode("entries.row"))
    )
    return ranked_df.select((F.col("pos") + 1).alias("rank"), "col.*")
