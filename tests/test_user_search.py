"""Test that the exact user-based CF model returns the same rows with less work when users are split into blocks."""

import pytest
from pyspark.sql import functions as F

from matinee.limits import SHARD_RATINGS
from matinee.models.evaluation import user_model_holdout_lists
from matinee.models.user_cf import UserModel
from matinee.operators import rater_index, user_lists
from matinee.plans.inputs import train_matrix
from matinee.sources.outputs import Workspace
from tests.comparing import assert_same_rows
from tests.settings import with_settings

BLOCK_RATINGS = 2500


@pytest.fixture(scope="module")
def whole(spark, medium_dir, tmp_path_factory):
    return UserModel.fit(
        train_matrix(spark, medium_dir, str(tmp_path_factory.mktemp("odd name %20 é")))
    ).save()


@pytest.fixture(scope="module")
def in_blocks(spark, whole):
    session = with_settings(spark, {SHARD_RATINGS.setting: BLOCK_RATINGS})
    return UserModel.load(Workspace(session, whole.matrix.workspace.path))


def _record_visits(monkeypatch, module):
    """Spy on `module.visit_blocks` and return a list that collects the (members, visits) DataFrames of each call."""
    calls = []
    original_visit_blocks = module.visit_blocks
    monkeypatch.setattr(
        module,
        "visit_blocks",
        lambda *args: calls.append(args[:2]) or original_visit_blocks(*args),
    )
    return calls


def test_block_size_is_bounded_and_hot_movie_is_partitioned_by_norm(in_blocks):
    index = in_blocks.rater_index
    block_sizes_df = index.members.groupBy("block").agg(
        F.sum(F.size("movie_ids")).alias("n_ratings")
    )
    assert block_sizes_df.agg(F.max("n_ratings")).first()[0] < 1.5 * BLOCK_RATINGS
    hot_movie_id = in_blocks.matrix.movies.agg(
        F.max_by("movie_id", "n_ratings")
    ).first()[0]
    blocks = (
        index.directory.where(f"movie_id = {hot_movie_id} AND shelf >= 0")
        .orderBy("block")
        .collect()
    )
    min_squared_norms = [block.fewest_squares for block in blocks]
    assert len(blocks) > 5 and min_squared_norms == sorted(min_squared_norms)


def test_persisted_rater_index_is_reused_only_for_same_block_size(
    spark, in_blocks, monkeypatch
):
    index_files = in_blocks.rater_index.members.inputFiles()
    workspace = in_blocks.matrix.workspace
    monkeypatch.setattr(rater_index, "_in_bands", lambda *args: 1 / 0)
    assert sorted(UserModel.load(workspace).rater_index.members.inputFiles()) == sorted(
        index_files
    )
    large_block_workspace = Workspace(
        with_settings(spark, {SHARD_RATINGS.setting: 2 * BLOCK_RATINGS}), workspace.path
    )
    with pytest.raises(ZeroDivisionError):
        UserModel.load(large_block_workspace).neighbours()


def test_neighbour_search_prunes_blocks_without_changing_results(
    whole, in_blocks, monkeypatch
):
    calls = _record_visits(monkeypatch, rater_index)
    assert_same_rows(in_blocks.neighbours(), whole.neighbours())
    full_scan_visits = (
        whole.matrix.users.count() * whole.matrix.n_ratings / BLOCK_RATINGS
    )
    assert sum(visits_df.count() for _, visits_df in calls) < 0.6 * full_scan_visits


def test_prediction_scans_only_blocks_with_target_movie_raters_without_changing_results(
    whole, in_blocks, monkeypatch
):
    calls = _record_visits(monkeypatch, rater_index)
    assert_same_rows(in_blocks.predict_held_out(), whole.predict_held_out())
    for members_df, visits_df in calls:
        targets_df = visits_df.select("block", F.explode("targets.movie_id"))
        assert not targets_df.where("block >= 0").isEmpty()
        assert targets_df.subtract(
            members_df.select("block", F.explode("movie_ids"))
        ).isEmpty()


def test_holdout_lists_read_persisted_user_data_without_broadcast_or_shuffle(
    whole, in_blocks, monkeypatch
):
    expected = user_model_holdout_lists(whole, min_stars=5).toArrow()
    calls = _record_visits(monkeypatch, user_lists)
    sc = whole.table.sparkSession.sparkContext
    monkeypatch.setattr(
        sc, "broadcast", lambda value: pytest.fail("the audience was broadcast")
    )
    assert_same_rows(user_model_holdout_lists(in_blocks, min_stars=5), expected)
    user_data_files = {
        *in_blocks.table.inputFiles(),
        *in_blocks.audience_index.profiles.inputFiles(),
    }
    assert calls and not any(
        user_data_files & set(df.inputFiles())
        for input_dfs in calls
        for df in input_dfs
    )
    assert in_blocks.audience_index.base.path == whole.audience_index.base.path
