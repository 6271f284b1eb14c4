import pytest

from matinee.plans import ingest, ingest_sql
from matinee.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.settings import with_settings


def test_multipart_files_parse_like_single_file(spark, odd_dir):
    session = with_settings(
        spark, {"spark.sql.shuffle.partitions": 13, "spark.sql.adaptive.enabled": False}
    )
    assert_same_rows(
        ingest.parse_rating_files(session, odd_dir),
        run_sql(odd_dir, ingest_sql.PARSE_RATING_FILES),
    )
    assert_same_rows(
        ingest.parse_title_file(session, odd_dir),
        run_sql(odd_dir, ingest_sql.PARSE_TITLE_FILE),
    )
