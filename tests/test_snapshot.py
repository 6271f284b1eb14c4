"""Tests that all request types are served from one consistent snapshot before, during and after a refresh."""

from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from matinee.models.matrix import RatingMatrix
from matinee.models.model_set import ModelSet
from matinee.models.snapshot import publish_snapshot
from matinee.models.user_cf import UserModel
from matinee.plans.inputs import full_matrix
from matinee.schemas import RATINGS
from matinee.sources import layers
from matinee.sources.rating_store import RatingStore
from matinee.sources.tables import create_small_table
from tests.brute_force import local
from tests.comparing import assert_same_rows


def test_snapshot_rejects_unsaved_models_and_mismatched_ratings(spark, odd_dir, served):
    models = ModelSet.load(served)
    with pytest.raises(ValueError, match="must be saved"):
        publish_snapshot(served, replace(models, user_cf=UserModel.fit(models.matrix)))
    with pytest.raises(ValueError, match="other ratings"):
        publish_snapshot(
            served, replace(models, matrix=full_matrix(spark, odd_dir, served.path))
        )
    assert served.output("snapshot").latest() is None


def test_incremental_update_adds_and_evicts_duplicate_profiles_like_full_refit(
    spark, workspace, monkeypatch
):
    def make_ratings(day, *rows):
        return create_small_table(
            spark, [(*row, date(2021, 1, day)) for row in rows], RATINGS
        )

    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    background_ratings = [
        (user, movie, 3) for user in range(100, 400) for movie in (user, user + 1)
    ]
    store = RatingStore(
        workspace,
        make_ratings(1, *((user, 7, 5) for user in (2, 3, 4, 5)), *background_ratings),
    )
    fit = partial(UserModel.fit, n_neighbours=1)
    model = fit(RatingMatrix.build(store.read(), workspace)).save()
    rows_written = []
    expected_users_by_event = {
        (2, 7, 1): [2, 3, 4],
        (1, 7, 5): [1, 2, 3],
        (1, 8, 2): [1, 2, 3, 4],
    }
    for day, (event, expected_users) in enumerate(expected_users_by_event.items(), 2):
        store.merge(make_ratings(day, event))
        model.updated(model.matrix.catch_up(store))
        model = UserModel.load(workspace)
        assert (
            sorted(local(model.table.where("user_id < 100")).user_id) == expected_users
        )
        assert_same_rows(model.table, fit(model.matrix).table)
        rows_written.append(
            pq.read_table(
                workspace.output(UserModel.OUTPUT).current().location()
            ).num_rows
        )
    assert rows_written == [2, 2, 304]
