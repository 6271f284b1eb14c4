"""Tests that settings propagate to every stage and to serving, and invalidate the saved outputs they affect."""

from dataclasses import replace

import numpy as np
import pytest

from matinee.models.item_cf import ItemModel
from matinee.models.matrix import RatingMatrix
from matinee.plans.inputs import ensure_workspace_models
from matinee.settings import Settings


def test_job_accepts_settings_and_options_without_workspace(odd_dir, shell, capsys):
    assert (
        shell(
            "job",
            "core_catalogue",
            "--tables",
            odd_dir,
            "--core-movies",
            "2",
            "--core-users",
            "all",
        )
        == 0
    )
    assert capsys.readouterr().out.count("\n|") == 1 + 2
    assert (
        shell(
            "job",
            "approx_similar_pairs",
            "--tables",
            odd_dir,
            "--option",
            "raters_per_movie=0",
        )
        == 0
    )
    assert capsys.readouterr().out.count("\n|") == 1


def test_saved_model_is_refitted_only_when_split_or_size_changes(
    spark, odd_dir, workspace
):
    versions = []
    small_model_settings = Settings(n_neighbours=5)
    for settings in (
        Settings(),
        Settings(alpha=0.1),
        small_model_settings,
        replace(small_model_settings, test_share=0.5),
    ):
        settings.store(workspace)
        ensure_workspace_models(spark, odd_dir, workspace.path, ItemModel)
        versions.append(workspace.output(ItemModel.OUTPUT).current().number)
    matrix = RatingMatrix.load(workspace)
    assert versions == [1, 1, 2, 3] and matrix.n_held_out == pytest.approx(
        matrix.n_ratings, rel=0.15
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"alpha": 1.5},
        {"test_share": 1},
        {"core_users": 0},
        {"n_factors": ()},
        {"regularisation": (0.005,)},
    ],
)
def test_invalid_settings_are_rejected(fault):
    with pytest.raises(ValueError):
        Settings(**fault)
