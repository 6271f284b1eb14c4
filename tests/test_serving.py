import csv
import json
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest

from matinee.models.factors import FactorModel
from matinee.models.model_set import ModelSet
from matinee.models.recommender import Recommender
from matinee.operators.titles import with_display_titles
from matinee.plans import sessions, sessions_sql
from matinee.plans.inputs import read_movies
from matinee.plans.inputs_sql import (
    TRAIN_MODEL_CTES,
    latest,
    profile_scores,
    unseen_pairs,
)
from matinee.sources.tables import read_table, create_small_table
from tests.brute_force import compute_factor_scores
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import LONELY_USER, UNKNOWN_USER

REQUESTS_SCHEMA = "user_id bigint, model string, k int"


@pytest.fixture(scope="module")
def title_of(spark, odd_dir):
    titles = {row.movie_id: row.title for row in read_movies(spark, odd_dir).collect()}
    return lambda movie_id: titles.get(movie_id, f"Movie {movie_id}")


def _format_label(entry):
    return f"{entry.title} ({entry.release_year}) [{round(Decimal(f'{entry.score:.9f}'), 2)}]"


def _expected_item_scores(odd_dir, count_condition, candidates, profiles):
    users_sql = (
        f"(SELECT user_id FROM rated GROUP BY ALL HAVING count(*) {count_condition})"
    )
    scores_sql = profile_scores(
        "user_id", unseen_pairs("user_id", users_sql, candidates, "rated"), profiles
    )
    return run_sql(
        odd_dir,
        f"WITH {TRAIN_MODEL_CTES} SELECT *, score AS item_score FROM ({scores_sql})",
    ).to_pandas()


@pytest.fixture(scope="module")
def model_tier(odd_dir, trained):
    """Return expected hybrid scores of all unseen catalogue movies for users with more than five ratings."""
    rows = _expected_item_scores(odd_dir, "> 5", "movies", "train")
    rows["factor_score"] = compute_factor_scores(FactorModel.load(trained), rows)
    return rows.assign(score=(rows.factor_score + rows.item_score) / 2)


def test_without_item_model_hybrid_falls_back_to_svd_and_sparse_users_to_popularity(
    spark, odd_dir, trained, model_tier
):
    models = ModelSet.load(trained)
    active_user = int(model_tier.user_id[0])
    requests = [
        (active_user, "hybrid", 5),
        (active_user, "svd", 5),
        (LONELY_USER, "svd", 5),
        (UNKNOWN_USER, "svd", 5),
    ]
    recommender = Recommender(
        ModelSet(models.matrix, models.factors), read_movies(spark, odd_dir)
    )
    rows = (
        recommender.lists(create_small_table(spark, requests, REQUESTS_SCHEMA))
        .orderBy("rank")
        .collect()
    )
    hybrid, svd, sparse, unknown = (
        [row.movie_id for row in rows if row[:3] == request] for request in requests
    )
    assert hybrid == svd and sparse == unknown and len(svd) == len(sparse) == 5


def test_session_explanations_mention_every_disliked_movie(spark, odd_dir, title_of):
    explanations = sessions.session_explanations(spark, odd_dir).toArrow()
    assert_same_rows(
        explanations.drop_columns("explanation"),
        run_sql(odd_dir, sessions_sql.SESSION_CITATIONS),
    )
    assert len(explanations["reason"].unique()) == 4
    for row in explanations.to_pylist():
        cited_ids = {
            row["movie_id"],
            row["first_movie_id"],
            row["second_movie_id"],
            *row["disliked_ids"],
        } - {None}
        assert all(f"'{title_of(movie)}'" in row["explanation"] for movie in cited_ids)


def test_each_valid_post_gets_one_json_response(spark, odd_dir, trained):
    recommendations = sorted(
        sessions.serve_session_posts(spark, odd_dir, trained.path).collect()
    )
    part_files = Path(trained.output("post_responses").current().location()).glob(
        "*.json"
    )
    responses = [
        json.loads(line)
        for path in part_files
        for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(response["post_id"] for response in responses) == sorted(
        {row.post_id for row in recommendations}
    )
    for response in responses:
        entries = [row for row in recommendations if row.post_id == response["post_id"]]
        assert [entry["movie_id"] for entry in response["recommendations"]] == [
            row.movie_id for row in entries
        ]
        assert f"'{entries[0].title}'" in response["explanation"]
