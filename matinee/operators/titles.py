"""Movie catalogue operations: title lookup by id, title search, and upserts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.ordering import DEFAULT_TOP_K, top_k_per_group
from matinee.operators.joins import join_lookup

UNKNOWN_YEAR = 0
NGRAM_LENGTH = 3


def display_year() -> Column:
    return F.coalesce("release_year", F.lit(UNKNOWN_YEAR)).alias("release_year")


def _display_title(title_col: str, id_col: str) -> Column:
    return F.coalesce(title_col, F.concat(F.lit("Movie "), F.col(id_col))).alias(
        title_col
    )


def with_display_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Append ``title`` and ``release_year`` for display, with placeholders for movies missing from the catalogue."""
    return df.join(movies, "movie_id", "left").select(
        *df.columns, _display_title("title", "movie_id"), display_year()
    )


def with_display_title_for(
    df: DataFrame, movies: DataFrame, id_col: str, title_col: str
) -> DataFrame:
    """Append the display title of the movie in ``id_col`` as ``title_col``. It is null where the id is null."""
    titles = movies.select(
        F.col("movie_id").alias(id_col), F.col("title").alias(title_col)
    )
    return df.join(titles, id_col, "left").select(
        *df.columns, _display_title(title_col, id_col)
    )


def join_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Append the stored ``title`` and ``release_year``. Both are null for movies missing from the catalogue."""
    return ratings.join(movies, "movie_id", "left").select(
        *ratings.columns, "title", "release_year"
    )


def list_catalogue(movies: DataFrame) -> DataFrame:
    n_movies = movies.agg(F.count("*")).scalar()
    return movies.select(
        "movie_id", "title", display_year(), n_movies.alias("n_movies")
    )


def match_titles(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Match each ``title_text`` to a full title, ignoring case. Duplicate titles resolve to the largest movie id."""
    by_title = movies.where(F.col("title") != "").groupBy(
        F.lower("title").alias("text")
    )
    matches = by_title.agg(
        F.count("*").alias("n_matches"),
        F.max("movie_id").alias("movie_id"),
        F.max_by("title", "movie_id").alias("title"),
    )
    status = (
        F.when(F.isnotnull("movie_id"), "found")
        .when(F.col("text") != "", "not_found")
        .otherwise("missing")
    )
    return join_lookup(
        requests.withColumn("text", F.lower("title_text")), matches, "text", "left"
    ).select(
        *requests.columns,
        status.alias("status"),
        F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
        "movie_id",
        "title",
    )


def _ngrams(text: Column, length: int) -> Column:
    """Return all character n-grams of the given ``length``. A shorter text is returned as a single n-gram."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.substring(text, start, length))


def _match_title_substrings(queries: DataFrame, movies: DataFrame) -> DataFrame:
    """Pair each lower-case query ``text`` with every movie whose title contains it.

    A matching title contains every n-gram of the query, so an equi-join on the query's rarest n-gram finds all
    matches without a cross join.
    """
    titles = movies.withColumn("folded", F.lower("title"))
    ngrams = F.concat(
        *(_ngrams(F.col("folded"), length) for length in range(1, NGRAM_LENGTH + 1))
    )
    postings = titles.select(
        "movie_id", F.explode(F.array_distinct(ngrams)).alias("gram")
    )
    probes = (
        queries.where(
            F.length("text") <= titles.agg(F.max(F.length("folded"))).scalar()
        )
        .withColumn(
            "gram", F.explode(F.array_distinct(_ngrams(F.col("text"), NGRAM_LENGTH)))
        )
        .join(postings.groupBy("gram").count(), "gram", "left")
        .groupBy("text")
        .agg(
            F.min_by("gram", F.struct(F.coalesce("count", F.lit(0)), "gram")).alias(
                "gram"
            )
        )
    )
    candidates = probes.join(postings, "gram").join(titles, "movie_id")
    return candidates.where(F.contains("folded", "text")).select(
        "text", "movie_id", "title", display_year()
    )


def search(requests: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the first ``k`` movies by id whose title contains each request's ``title_text``, ignoring case.

    Query texts are deduplicated, so each is searched only once.
    """
    queries = requests.where(F.col("title_text") != "").select(
        "request_id", F.lower("title_text").alias("text")
    )
    matches = _match_title_substrings(queries.select("text").distinct(), movies)
    with_counts = matches.withColumn(
        "n_matches", F.count("*").over(Window.partitionBy("text"))
    )
    results = join_lookup(
        queries, top_k_per_group(with_counts, ["text"], [F.col("movie_id")], k), "text"
    )
    return results.select(
        "request_id", "rank", "movie_id", "title", "release_year", "n_matches"
    )


def merge_catalogue(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming movies. ``outcome`` records whether each movie was inserted, updated or unchanged."""
    attributes = F.struct("release_year", "title")
    joined = stored.select("movie_id", attributes.alias("old")).join(
        incoming.select("movie_id", attributes.alias("new")), "movie_id", "full"
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("new") != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    return joined.withColumn("kept", F.coalesce("new", "old")).select(
        "movie_id", "kept.*", outcome.alias("outcome")
    )
