"""Summary statistics and chart data for a set of current ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ordering import order_by_count_desc, top_k_overall
from matinee.operators.cores import count_ratings
from matinee.operators.ratings import RATING_KEY, explode_by_kind

N_BINS = 30

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14

# Hard-coded English names keep the output independent of the system locale.
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTHS = "January February March April May June July August September October November December".split()


def sparsity_pct(count_col: str = "n_ratings") -> Column:
    """Return the percentage of empty cells in the ``n_users`` by ``n_movies`` matrix, or null if it has no cells."""
    return 100 * (
        1
        - F.try_divide(
            F.col(count_col), F.col("n_users").cast("double") * F.col("n_movies")
        )
    )


def activity(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and per movie."""
    return (
        explode_by_kind(ratings)
        .groupBy("kind", "id")
        .agg(F.count("*").alias("n_ratings"))
    )


def summarise_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with counts, rating mean, median and standard deviation, sparsity, and min/max activity."""
    activity_aggs = []
    for kind in ("user", "movie"):
        n_ratings = F.when(F.col("kind") == kind, F.col("n_ratings"))
        metrics = {
            f"n_{kind}s": F.count(n_ratings),
            f"min_per_{kind}": F.min(n_ratings),
            f"max_per_{kind}": F.max(n_ratings),
        }
        activity_aggs += [metric.alias(name) for name, metric in metrics.items()]
    # The exact median is cheap: it keeps one counter per distinct value, and there are only five.
    rating_stats = ratings.agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.median("rating").alias("median_rating"),
        F.stddev_samp("rating").alias("std_rating"),
    )
    summary = rating_stats.withColumn(
        "ids", activity(ratings).agg(F.struct(*activity_aggs)).scalar()
    ).select("*", "ids.*")
    return summary.select(
        *(
            "n_ratings",
            "n_users",
            "n_movies",
            "mean_rating",
            "median_rating",
            "std_rating",
        ),
        sparsity_pct().alias("sparsity_pct"),
        *("min_per_user", "max_per_user", "min_per_movie", "max_per_movie"),
    )


def approx_profile(rows: DataFrame) -> DataFrame:
    """Profile valid rows per year and overall, with approximate distinct counts. The input may contain duplicates.

    The data is scanned once, and only sketches are shuffled.
    """
    sketch_inputs = {
        "n_users": F.col("user_id"),
        "n_movies": F.col("movie_id"),
        "n_pairs": F.xxhash64(*RATING_KEY),
    }
    yearly = rows.groupBy(F.year("rated_on").alias("year")).agg(
        F.count("*").alias("n_rows"),
        F.sum("rating").alias("rating_sum"),
        *(
            F.hll_sketch_agg(value, SKETCH_PRECISION).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    periods = yearly.withColumn(
        "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    )
    profile = periods.groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("rating_sum") / F.sum("n_rows")).alias("mean_rating"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
    return profile.withColumn("sparsity_pct", sparsity_pct("n_pairs"))


def star_histogram(ratings: DataFrame) -> DataFrame:
    counts = count_ratings(ratings, "rating")
    return counts.withColumn(
        "share", F.col("n_ratings") / counts.agg(F.sum("n_ratings")).scalar()
    )


def _histogram(values: DataFrame, n_bins: int) -> DataFrame:
    """Count ``x`` values as ``n_ids`` in equal-width bins, including empty bins. Empty input returns no rows."""
    value_counts = values.groupBy("x").agg(F.count("*").alias("n_ids"))
    # Derive the range from the same aggregate as the bins, so Spark runs the upstream plan only once.
    x = F.when(F.col("n_ids") > 0, F.col("x"))
    margin = F.when(F.min(x) == F.max(x), 0.5).otherwise(0.0)
    bounds = value_counts.agg(F.array(F.min(x) - margin, F.max(x) + margin)).scalar()
    low, width = bounds[0], bounds[1] - bounds[0]
    bin_index = F.least(
        F.floor(F.round(n_bins * (F.col("x") - low) / width, 9)), F.lit(n_bins - 1)
    )
    all_bins = values.sparkSession.range(n_bins, numPartitions=1).selectExpr(
        "id AS bin", "0L AS n_ids"
    )
    bins = (
        value_counts.select(bin_index.alias("bin"), "n_ids")
        .union(all_bins)
        .groupBy("bin")
        .sum("n_ids")
    )
    return bins.where(low.isNotNull()).select(
        F.col("bin").cast("int"),
        (low + F.col("bin") * width / n_bins).alias("lower_edge"),
        (low + (F.col("bin") + 1) * width / n_bins).alias("upper_edge"),
        F.col("sum(n_ids)").alias("n_ids"),
    )


def activity_histograms(ratings: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Return histograms of ratings per user and per movie, with equal-width bins on a log scale."""

    def build_histogram(kind: str) -> DataFrame:
        log_counts = count_ratings(ratings, f"{kind}_id").select(
            F.log10("n_ratings").alias("x")
        )
        edges = {edge: F.pow(10.0, edge) for edge in ("lower_edge", "upper_edge")}
        return (
            _histogram(log_counts, n_bins)
            .withColumns(edges)
            .select(F.lit(kind).alias("kind"), "*")
        )

    return build_histogram("user").union(build_histogram("movie"))


def movie_mean_histogram(ratings: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    means = ratings.groupBy("movie_id").agg(F.avg("rating").alias("x"))
    return _histogram(means, n_bins).withColumnRenamed("n_ids", "n_movies")


def most_rated(ratings: DataFrame, movies: DataFrame, n_movies: int = 20) -> DataFrame:
    top_movies = top_k_overall(
        count_ratings(ratings, "movie_id"), order_by_count_desc("n_ratings"), n_movies
    )
    return top_movies.join(movies, "movie_id", "left").select(
        "rank", "movie_id", "n_ratings", "title", "release_year"
    )


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean rating per calendar month."""
    by_month = ratings.groupBy(F.trunc("rated_on", "month").alias("month_start"))
    return by_month.agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def weekday_month_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per weekday and month of the year, zero-filling so that all 84 combinations are present."""
    grouped = ratings.groupBy(
        (F.weekday("rated_on") + 1).alias("weekday_no"),
        F.month("rated_on").alias("month_no"),
    )
    cells = ratings.sparkSession.range(
        len(WEEKDAYS) * len(MONTHS), numPartitions=1
    ).selectExpr(
        f"int(id div {len(MONTHS)} + 1) AS weekday_no",
        f"int(id % {len(MONTHS)} + 1) AS month_no",
    )
    return cells.join(grouped.count(), ["weekday_no", "month_no"], "left").select(
        "weekday_no",
        "month_no",
        F.element_at(F.lit(WEEKDAYS), F.col("weekday_no")).alias("weekday_name"),
        F.element_at(F.lit(MONTHS), F.col("month_no")).alias("month_name"),
        F.coalesce("count", F.lit(0)).alias("n_ratings"),
    )


def smallest_ids(df: DataFrame, key: str, n_ids: int) -> DataFrame:
    return df.select(key).distinct().orderBy(key).limit(n_ids)


def heatmap_cells(row_ids: DataFrame, column_ids: DataFrame) -> DataFrame:
    """Return the Cartesian product of two small single-column tables that hold a heatmap's axis labels."""
    (column_name,) = column_ids.columns
    return row_ids.withColumn(
        column_name, F.explode(column_ids.agg(F.collect_list(column_name)).scalar())
    )


def sample_rating_matrix(ratings: DataFrame, size: int = 50) -> DataFrame:
    """Return the rating matrix cells for the ``size`` smallest user and movie ids, with 0 for missing ratings."""
    users = smallest_ids(ratings, "user_id", size)
    movies = smallest_ids(ratings, "movie_id", size)
    cells = heatmap_cells(users, movies).join(
        ratings.join(users, "user_id", "left_semi"), RATING_KEY, "left"
    )
    return cells.select(*RATING_KEY, F.coalesce("rating", F.lit(0)).alias("rating"))
