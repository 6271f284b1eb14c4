"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matinee.functions.arrays import top_k_indices
from matinee.limits import BLOCK_BYTES, SHARD_RATINGS
from matinee.operators.joins import join_lookup
from matinee.operators.partitioning import MERGE_FAN_IN
from matinee.plans import item_neighbourhood, item_neighbourhood_sql, profiling
from matinee.plans.inputs import read_current_ratings
from tests.comparing import assert_same_rows, run_sql
from tests.settings import with_settings


def _get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_validation_is_pushed_down_and_dedup_uses_partial_aggregation(spark, odd_dir):
    plan = _get_final_plan(
        read_current_ratings(
            with_settings(spark, {"spark.sql.maxMetadataStringLength": 999}), odd_dir
        )
    )
    assert "GreaterThanOrEqual(rating,1)" in plan and "IsNotNull(rated_on)" in plan
    assert (
        "partial_max" in plan
        and "SortAggregate" not in plan
        and plan.count("Exchange") == 1
    )


def test_top_n_per_group_is_limited_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        _get_final_plan(profiling.user_favourites(spark, odd_dir)),
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    numbers = with_settings(spark, skew_join_conf).range(60_000, numPartitions=6)
    skewed_df = numbers.withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    assert "skew=true" in _get_final_plan(
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key", "left")
    )


def test_model_over_size_limit_is_not_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: pytest.fail("something was broadcast"),
    )
    limit_below_norms_conf = {
        BLOCK_BYTES.setting: 1600,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    recommendations = item_neighbourhood.item_cf_catalogue_lists(
        with_settings(spark, limit_below_norms_conf), odd_dir
    )
    assert "Broadcast" not in _get_final_plan(recommendations)
    assert_same_rows(
        recommendations,
        run_sql(odd_dir, item_neighbourhood_sql.ITEM_CF_CATALOGUE_LISTS),
    )


def test_tree_merge_of_many_shards_matches_sql(spark, odd_dir):
    ratings_per_shard = read_current_ratings(spark, odd_dir).count() // (
        MERGE_FAN_IN + 2
    )
    pairs = item_neighbourhood.item_similarity(
        with_settings(spark, {SHARD_RATINGS.setting: ratings_per_shard}), odd_dir
    )
    assert_same_rows(pairs, run_sql(odd_dir, item_neighbourhood_sql.ITEM_SIMILARITY))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-300, 900), st.sampled_from([-1e-12, 0, 1e-12, 1e-9]))
    ),
    st.integers(0, 12),
)
def test_top_k_orders_by_rounded_score_then_index(scores_with_noise, k):
    scores = [hundredths / 100 + noise for hundredths, noise in scores_with_noise]
    expected = sorted(
        range(len(scores)), key=lambda index: (-round(scores[index], 9), index)
    )
    assert top_k_indices(np.array(scores), k).tolist() == expected[:k]
