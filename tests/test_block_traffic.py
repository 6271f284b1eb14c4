"""Tests for the shuffle volume of multi-block searches."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matinee.limits import SHARD_RATINGS
from matinee.models.matrix import RatingMatrix
from matinee.models.user_cf import UserModel
from matinee.operators.tiles import StreamingOptions, visit_blocks
from matinee.operators.user_similarity import (
    RATER_LISTS_SCHEMA,
    merge_neighbour_offsets,
)
from matinee.sources.outputs import Workspace
from tests.comparing import assert_same_rows
from tests.settings import with_settings


@pytest.fixture(scope="module")
def small_batches(spark):
    return with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2})


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n_visits", [100, 1000])
def test_block_replication_does_not_grow_with_probe_count(small_batches, n_visits):
    def count_rows(block, probe_batches):
        sizes = [batch.num_rows for batch in probe_batches]
        yield pa.record_batch(
            {
                "members": [block.num_rows],
                "visits": [sum(sizes)],
                "at_once": [max(sizes)],
            }
        )

    block_df, probe_df = (
        small_batches.range(n).withColumn("block", F.lit(7)) for n in (9, n_visits)
    )
    schema = "members long, visits long, at_once long"
    tiles = visit_blocks(
        block_df,
        probe_df,
        F.lit(1),
        5,
        count_rows,
        schema,
        StreamingOptions("id", max_waves=2),
    ).collect()
    assert len(tiles) == 2 * small_batches.sparkContext.defaultParallelism
    assert sum(tile.visits for tile in tiles) == n_visits
    assert {(tile.members, tile.at_once) for tile in tiles} == {(9, 2)}


def test_rater_lists_are_merged_without_explode(small_batches):
    rows = [
        (1, 3.0, [9, 4], [0.75, 0.25], [1.0, 8.0]),
        (1, 3.0, [], [], []),
        (1, 3.0, [5], [0.125], [8.0]),
        (1, 3.0, [3], [0.25 - 1e-12], [-1.0]),
        (2, None, [], [], []),
        (2, None, [], [], []),
        (3, 2.0, [1], [0.5], [2.0]),
    ]
    rater_lists = small_batches.createDataFrame(
        rows, f"user_id bigint, mean_rating double, {RATER_LISTS_SCHEMA}"
    )
    offsets = merge_neighbour_offsets(rater_lists, ["user_id", "mean_rating"], 2)
    assert sorted(offsets.collect()) == [
        (1, 3.0, 2, pytest.approx(0.5)),
        (2, None, 0, 0.0),
        (3, 2.0, 1, 2.0),
    ]
    assert "Generate" not in _get_executed_plan(offsets)


@pytest.fixture(scope="module")
def user_models(spark, tmp_path_factory):
    """Return the same model configured for single-block and for multi-block search."""
    ratings = spark.range(900).selectExpr(
        "id div 6 user_id", "id * id % 31 movie_id", "int(id % 5 + 1) rating"
    )
    path = str(tmp_path_factory.mktemp("audience"))
    matrix = RatingMatrix.build(
        ratings.dropDuplicates(["user_id", "movie_id"]), Workspace(spark, path)
    )
    single_block = UserModel.fit(matrix, 5).save()
    return single_block, UserModel.load(
        Workspace(with_settings(spark, {SHARD_RATINGS.setting: 500}), path)
    )


def test_exact_neighbours_are_merged_without_window_function(user_models):
    single_block, multi_block = (model.neighbours() for model in user_models)
    assert "Window" not in _get_executed_plan(multi_block)
    assert_same_rows(multi_block, single_block)


def _make_request_pairs(model):
    """Give every user three target movies: two with ratings and one without."""
    targets = F.expr(
        "transform(array(1L, 4L, 99L), movie -> named_struct('movie_id', movie))"
    )
    return model.matrix.users.withColumn("targets", targets)


def test_exact_predictions_do_not_shuffle_rater_profiles_or_neighbour_lists(
    user_models, monkeypatch
):
    monkeypatch.setattr(
        UserModel,
        "rater_index",
        property(lambda model: pytest.fail("the profiles were copied")),
    )
    single_block, multi_block = (
        model.predict_targets(_make_request_pairs(model)) for model in user_models
    )
    assert "neighbour_id" not in _get_executed_plan(multi_block)
    assert_same_rows(multi_block, single_block)
