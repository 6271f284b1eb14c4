"""Create Spark sessions with config overrides, leaving the shared test session unchanged."""

from pyspark.sql import SparkSession


def with_settings(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
