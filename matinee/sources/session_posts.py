"""Request bodies such as ``{"ratings": {"412": 5, "77": 2.5}}``, posted by visitors without an account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.stars import is_valid_rating
from matinee.functions.text import parse_decimal, parse_id

STATUS_OK = "ok"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_single_json_object(body: Column) -> Column:
    """Check whether ``body`` is exactly one well-formed JSON object.

    Spark's parser ignores anything after the first value, so the body is wrapped in an array that ends with its own
    hash as a sentinel. The parser reaches the sentinel as the second element only if there is no trailing content.
    """
    sentinel = F.md5(body)
    values = F.from_json(
        F.format_string('[%s,"%s"]', body, sentinel),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        body.rlike(r"\A\s*\{") & (F.size(values) == 2) & (F.get(values, 1) == sentinel),
        F.lit(False),
    )


def _parse_sorted_entries(body: Column) -> Column:
    """Parse the ``ratings`` object into entries sorted by movie, then position. Null if there is no such object."""
    raw_entries = F.map_entries(
        F.from_json(body, "ratings map<string,string>")["ratings"]
    )
    entries = F.transform(
        raw_entries,
        lambda entry, position: F.struct(
            parse_id(entry["key"]).alias("movie_id"),
            position.alias("position"),
            parse_decimal(entry["value"]).alias("stars"),
        ),
    )
    # Parsed as a map, a duplicate "ratings" key would resolve to its last object value rather than its last value.
    # Parsed as a string, a string value with a leading brace would be mistaken for an object, so mask such braces.
    masked_body = F.regexp_replace(body, r'"(\{|\\u007[bB])', '"(')
    last_is_object = F.from_json(masked_body, "ratings string")["ratings"].startswith(
        "{"
    )
    return F.when(last_is_object, F.sort_array(entries))


def _keep_last_per_movie(entries: Column) -> Column:
    return F.filter(
        entries,
        lambda entry, position: F.coalesce(
            F.get(entries, position + 1)["movie_id"] != entry["movie_id"], F.lit(True)
        ),
    )


def _is_invalid_entry(entry: Column) -> Column:
    return (
        entry["movie_id"].isNull()
        | entry["stars"].isNull()
        | ~is_valid_rating(entry["stars"])
    )


def parse_posts(posts_df: DataFrame) -> DataFrame:
    """Return one row per distinct post with its ``status``, plus its ``movie_ids`` and ``stars`` if it is ``ok``."""
    body = F.col("body")
    status = (
        F.when(~_is_single_json_object(body), "bad_json")
        .when(F.isnull("entries") | (F.size("entries") == 0), "no_ratings")
        .when(F.exists("entries", _is_invalid_entry), "bad_entry")
        .otherwise(STATUS_OK)
    )
    valid_entries = F.when(F.col("status") == STATUS_OK, F.col("entries")).otherwise(
        F.array()
    )
    return (
        posts_df.select("post_id", "body")
        .distinct()
        .withColumn("entries", _parse_sorted_entries(body))
        .withColumn("entries", _keep_last_per_movie(F.col("entries")))
        .withColumn("status", status)
        .select(
            "post_id",
            "body",
            "status",
            valid_entries["movie_id"].alias("movie_ids"),
            valid_entries["stars"].alias("stars"),
        )
    )


def get_rejected_posts(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("status") != STATUS_OK).select(
        "post_id", "body", "status"
    )


def extract_session_ratings(parsed_df: DataFrame) -> DataFrame:
    """Explode valid posts into session ratings, treating each post as a separate session."""
    entries = F.inline(F.arrays_zip("movie_ids", "stars")).alias("movie_id", "rating")
    return parsed_df.select(F.col("post_id").alias("session_id"), entries)
