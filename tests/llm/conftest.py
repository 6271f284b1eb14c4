import pytest
from pyspark.sql import SparkSession
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def without_python(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the test if any step creates a Python UDF, including materialised intermediate steps."""
    monkeypatch.setattr(
        UserDefinedFunction,
        "__init__",
        lambda *_, **__: pytest.fail("a Python function was used"),
    )
