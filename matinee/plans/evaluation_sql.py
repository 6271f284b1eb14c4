"""Reference SQL for the evaluation results that do not depend on the factor model."""

from matinee.plans.factorisation_sql import damped_biases
from matinee.plans.inputs_sql import (
    ERROR_AGGREGATES,
    TRAIN_MODEL_CTES,
    item_predictions,
    rank_by,
    unseen_pairs,
    user_predictions,
)

_BASELINE_CTE = f"""
baseline AS (
    SELECT user_id, {rank_by("movie_count", "user_id")} AS rank, movie_id, movie_count AS n_train
    FROM ({unseen_pairs("user_id", "rated", "train", "train")}) JOIN movie_means USING (movie_id) QUALIFY rank <= 10)"""

_CANDIDATES_CTE = f"candidates AS ({unseen_pairs('user_id', 'test', 'rated', 'train')})"


def _top_ten(predictions: str) -> str:
    return f"""
    SELECT user_id, {rank_by("prediction", "user_id")} AS rank, movie_id, prediction AS score
    FROM ({predictions}) QUALIFY rank <= 10"""


def ranking_quality(recommendations: str, min_stars: float = 3.5) -> str:
    return f"""
    SELECT user_id, count(*) AS n_relevant, count(rank) AS hits,
           hits / 10 AS precision_at_10, hits / n_relevant AS recall_at_10,
           coalesce(sum(place / rank), 0) / least(10, n_relevant) AS ap_at_10,
           coalesce(sum(1 / log2(rank + 1)), 0) / sum(1 / log2(place + 1)) FILTER (place <= 10) AS ndcg_at_10
    FROM (
        SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank NULLS LAST) AS place
        FROM test LEFT JOIN {recommendations} USING (user_id, movie_id) WHERE rating >= {min_stars})
    GROUP BY user_id"""


def _comparison_row(
    label: str, test_predictions: str, candidates: str, min_stars: float
) -> str:
    return f"""
    SELECT '{label}' AS model, n_test, n_users, rmse, mae, map_at_10, precision_at_10, recall_at_10, ndcg_at_10
    FROM (SELECT {ERROR_AGGREGATES} FROM ({test_predictions})), (
        SELECT count(*) AS n_users, coalesce(avg(ap_at_10), 0) AS map_at_10,
               coalesce(avg(precision_at_10), 0) AS precision_at_10, coalesce(avg(recall_at_10), 0) AS recall_at_10,
               coalesce(avg(ndcg_at_10), 0) AS ndcg_at_10
        FROM ({ranking_quality(f"({_top_ten(candidates)})", min_stars)}))"""


def neighbourhood_comparison(
    model_ctes: str, size: int = 40, min_stars: float = 3.5
) -> str:
    """Build the query for the User-CF and Item-CF rows of the model comparison, excluding timings."""
    row_queries = (
        _comparison_row(
            label,
            predictions_sql("test", size),
            predictions_sql("candidates", size),
            min_stars,
        )
        for label, predictions_sql in {
            "User-CF": user_predictions,
            "Item-CF": item_predictions,
        }.items()
    )
    return f"WITH {model_ctes}, {_CANDIDATES_CTE} {' UNION ALL '.join(row_queries)}"


def _activity_band(count: str) -> str:
    return f"CASE WHEN {count} = 0 THEN '0' WHEN {count} <= 5 THEN '1-5' WHEN {count} <= 40 THEN '6-40' ELSE '41+' END"


def _similarity_sample(entity: str) -> str:
    sample_ids = f"(SELECT DISTINCT {entity}_id FROM rated ORDER BY 1 LIMIT 20)"
    return f"""
    SELECT '{entity}' AS kind, a AS id_a, b AS id_b, coalesce(sim, 0) AS similarity
    FROM {sample_ids} x(a) CROSS JOIN {sample_ids} y(b) LEFT JOIN {entity}_sim USING (a, b)"""


POPULARITY_BASELINE_LISTS = (
    f"WITH {TRAIN_MODEL_CTES}, {_BASELINE_CTE} SELECT * FROM baseline"
)

RANKING_METRICS_BY_USER = (
    f"WITH {TRAIN_MODEL_CTES}, {_BASELINE_CTE} {ranking_quality('baseline')}"
)

ITEM_CF_HOLDOUT_LISTS = f"WITH {TRAIN_MODEL_CTES}, {_CANDIDATES_CTE} {_top_ten(item_predictions('candidates'))}"

USER_CF_HOLDOUT_LISTS = f"WITH {TRAIN_MODEL_CTES}, {_CANDIDATES_CTE} {_top_ten(user_predictions('candidates'))}"

BIAS_TEST_PREDICTIONS = f"""
WITH {TRAIN_MODEL_CTES}, biases AS ({damped_biases("train")})
SELECT user_id, movie_id, rating, least(greatest(u.global_mean + u.bias + coalesce(m.bias, 0), 1), 5) AS prediction
FROM test JOIN biases u ON u.kind = 'user' AND u.id = user_id
LEFT JOIN biases m ON m.kind = 'movie' AND m.id = movie_id"""

ITEM_CF_CANDIDATE_SCORES = (
    f"WITH {TRAIN_MODEL_CTES}, {_CANDIDATES_CTE} {item_predictions('candidates')}"
)

USER_CF_HELD_OUT_PREDICTIONS = f"WITH {TRAIN_MODEL_CTES} {user_predictions('test')}"

ERROR_BY_ACTIVITY = f"""
WITH {TRAIN_MODEL_CTES}
SELECT {_activity_band("user_count")} AS user_band, {_activity_band("movie_count")} AS movie_band, {ERROR_AGGREGATES}
FROM ({item_predictions("test")}) JOIN user_means USING (user_id) JOIN movie_means USING (movie_id) GROUP BY ALL"""

NEIGHBOURHOOD_SIZE_SWEEP = f"WITH {TRAIN_MODEL_CTES} " + " UNION ALL ".join(
    f"SELECT {size} AS n_neighbours, {ERROR_AGGREGATES} FROM ({item_predictions('test', size)})"
    for size in (5, 10, 20, 40, 80)
)

SIMILARITY_CORNERS = f"WITH {TRAIN_MODEL_CTES} {_similarity_sample('user')} UNION ALL {_similarity_sample('movie')}"

FIT_NEIGHBOURHOOD_MODELS = f"""
WITH {TRAIN_MODEL_CTES}
SELECT 'user_cf' AS model, {ERROR_AGGREGATES} FROM ({user_predictions("test")})
UNION ALL SELECT 'item_cf', {ERROR_AGGREGATES} FROM ({item_predictions("test")})"""

NEIGHBOURHOOD_COMPARISON = neighbourhood_comparison(TRAIN_MODEL_CTES)
