"""Input table schemas and the schema validation applied on every read."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RATINGS = "user_id bigint, movie_id bigint, rating int, rated_on date"
MOVIES = "movie_id bigint, release_year int, title string"
TITLED_RATINGS = f"{RATINGS}, title string, release_year int"
ID_INDEX = "kind string, id bigint, idx bigint"

INPUT_TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_lines": "file_name string, line_no bigint, line_text string",
    "title_lines": "line_no bigint, line_bytes binary",
    "rating_feed": f"event_id bigint, {RATINGS}, sent_at timestamp_ntz",
    "session_ratings": "session_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "session_posts": "post_id bigint, posted_at timestamp_ntz, body string",
    "recommend_requests": "request_id bigint, requested_at timestamp_ntz, user_id bigint, model_type string, k int",
    "pair_requests": "request_id bigint, requested_at timestamp_ntz, user_id bigint, movie_id bigint",
    "title_requests": "request_id bigint, requested_at timestamp_ntz, title_text string, k int",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and select its columns in schema order, dropping any extra columns."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*expected_types)


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns in ``columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
