"""Test that a refresh avoids shuffling factor vectors where possible, since they are by far the widest columns."""

import numpy as np
import pytest
from matinee.operators.joins import filter_by_keys
from matinee.sources.scratch import materialize
from tests.settings import with_settings


@pytest.fixture(scope="module")
def shuffling(spark):
    return with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keep", [True, False])
def test_materialized_rows_are_filtered_without_shuffle(shuffling, keep):
    df = shuffling.range(600, numPartitions=3).selectExpr(
        "nullif(id div 2, 6) AS user_id", "id AS payload"
    )
    keys_df = shuffling.range(400).selectExpr("nullif(id div 2 * 3, 0) AS user_id")
    expected = sorted(
        df.join(keys_df, "user_id", "left_semi" if keep else "left_anti").collect(),
        key=str,
    )
    filtered_df = filter_by_keys(materialize(df), keys_df, "user_id", keep)
    assert "hashpartitioning" not in _get_executed_plan(filtered_df)
    assert sorted(filtered_df.collect(), key=str) == expected
    assert (
        sorted(filter_by_keys(df, keys_df, "user_id", keep).collect(), key=str)
        == expected
    )
