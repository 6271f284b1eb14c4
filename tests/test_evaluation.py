import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from matinee.models.evaluation import holdout_lists, hybrid_blend, sweep_blend_weights
from matinee.models.item_cf import ItemModel
from matinee.models.model_set import ModelSet
from matinee.operators.requests import pair_requests
from matinee.plans import evaluation_sql
from matinee.plans.inputs import ALL_MODELS, train_matrix, ensure_workspace_models
from matinee.plans.inputs_sql import (
    TRAIN_MODEL_CTES,
    PAIR_REQUESTS_CTE,
    item_predictions,
)
from matinee.sources.outputs import MissingOutputError, Workspace
from matinee.sources.tables import read_table
from tests.brute_force import (
    assert_same_lists,
    compute_factor_scores,
    local,
    mean_average_precision,
    rmse,
    get_top_ten,
)
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def models(trained):
    return ModelSet.load_complete(trained)


@pytest.fixture(scope="module")
def candidates(odd_dir, models):
    """Return item CF and factor model scores for every test user and every movie not in their training ratings."""
    rows = run_sql(odd_dir, evaluation_sql.ITEM_CF_CANDIDATE_SCORES).to_pandas()
    return rows.assign(
        item_score=rows.prediction,
        factor_score=compute_factor_scores(models.factors, rows).clip(1, 5),
    )


def _blend_scores(candidates, alpha):
    return candidates.assign(
        score=alpha * candidates.factor_score + (1 - alpha) * candidates.item_score
    )


def _expected_rmse_and_map(candidates, alpha, test_ratings):
    scored = _blend_scores(candidates, alpha)
    predicted = test_ratings.merge(scored, on=["user_id", "movie_id"])
    return pytest.approx(
        (
            rmse(predicted.score - predicted.rating),
            mean_average_precision(get_top_ten(scored), test_ratings),
        )
    )


def _read_json_document(output):
    (path,) = Path(output.current().location()).glob("part-*")
    return json.loads(path.read_text())


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_hybrid_recommendations_match_brute_force(
    trained, candidates, session, request
):
    models = ModelSet.load(Workspace(request.getfixturevalue(session), trained.path))
    recommendations = holdout_lists(models, [hybrid_blend()])
    assert_same_lists(
        recommendations,
        get_top_ten(_blend_scores(candidates, 0.5)),
        ("factor_score", "item_score", "score"),
    )


def test_models_from_different_splits_are_not_loaded_together(
    spark, trained, odd_dir, small_dir, workspace, caplog
):
    shutil.copytree(Path(trained.path, "models"), Path(workspace.path, "models"))
    ItemModel.fit(train_matrix(spark, odd_dir, workspace.path)).save()
    assert all(ModelSet.load(workspace).availability().values())

    ItemModel.fit(train_matrix(spark, small_dir, workspace.path)).save()
    assert ModelSet.load(workspace).factors is None and "another split" in caplog.text
    with pytest.raises(MissingOutputError, match="svd, user_cf"):
        ModelSet.load_complete(workspace)
    ensure_workspace_models(spark, small_dir, workspace.path, *ALL_MODELS)
    assert all(ModelSet.load(workspace).availability().values())


def test_blend_weight_sweep_matches_brute_force_and_flags_best_weight(
    models, candidates
):
    sweep = sorted(sweep_blend_weights(models).collect())
    test_ratings = local(models.matrix.held_out_ratings())
    assert [row.alpha_pct for row in sweep] == [0, 25, 50, 75, 100]
    for row in sweep:
        assert (row.rmse, row.map_at_10) == _expected_rmse_and_map(
            candidates, row.alpha_pct / 100, test_ratings
        )
    assert [row for row in sweep if row.is_best] == [
        max(sweep, key=lambda row: row.map_at_10)
    ]


def test_hybrid_predictions_blend_both_models_or_fall_back_to_available_one(
    spark, odd_dir, models
):
    requests = pair_requests(read_table(spark, odd_dir, "pair_requests"))
    reference = run_sql(
        odd_dir,
        f"WITH {TRAIN_MODEL_CTES}, {PAIR_REQUESTS_CTE} {item_predictions('asked')} ORDER BY 1",
    ).to_pandas()
    item_scores = reference.prediction
    factor_scores = compute_factor_scores(models.factors, reference).clip(1, 5)
    for model_set, expected in [
        (models, (item_scores + factor_scores) / 2),
        (replace(models, factors=None), item_scores),
        (replace(models, item_cf=None), factor_scores),
        (ModelSet(models.matrix), 3.5),
    ]:
        np.testing.assert_allclose(
            local(model_set.predict_hybrid(requests))
            .sort_values("request_id")
            .prediction,
            expected,
        )
