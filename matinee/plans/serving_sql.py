"""SQL equivalents of the serving jobs, excluding results that depend on the matrix factorisation model."""

from matinee.plans.catalogue_sql import RESOLVE_TITLES
from matinee.plans.evaluation_sql import ranking_quality
from matinee.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    TRAIN_MODEL_CTES,
    PAIR_REQUESTS_CTE,
    DISPLAY_TITLE_COLUMNS,
    USER_PREFERENCE_CTES,
    best_matches,
    latest,
    popularity,
    profile_scores,
    rank_by,
    tier,
    unseen_pairs,
    user_predictions,
)

_ROUTED_REQUESTS = f"""
routed AS (
    SELECT DISTINCT request_id, user_id, coalesce(lower(model_type), 'hybrid') AS model, coalesce(k, 10) AS k,
           coalesce(n, 0) AS n_ratings, n IS NOT NULL AS is_known,
           if(user_id IS NULL, 'invalid', {tier("n")}) AS tier
    FROM recommend_requests LEFT JOIN (SELECT user_id, count(*) AS n FROM rated GROUP BY ALL) USING (user_id))"""


def _build_responses_sql(scores_sql: str) -> str:
    return f"""
SELECT request_id, {rank_by("score", "request_id")} AS rank, user_id, tier, movie_id, score, {DISPLAY_TITLE_COLUMNS}
FROM ({scores_sql}) LEFT JOIN movies USING (movie_id) QUALIFY rank <= k"""


_SCORES_WITHOUT_OTHER_MODELS = f"""
SELECT routed.*, movie_id, score FROM routed, ({popularity("rated")}) WHERE tier = 'popular'
UNION ALL
SELECT routed.*, movie_id, score
FROM routed JOIN ({profile_scores("user_id", unseen_pairs("user_id", "routed", "rated", "rated"), "rated")}) USING (user_id)
WHERE tier = 'sparse'
UNION ALL
SELECT routed.*, movie_id, CASE WHEN model IN ('item_cf', 'hybrid') THEN score WHEN model = 'svd' THEN 3.5 ELSE 3.0 END
FROM routed JOIN ({profile_scores("user_id", unseen_pairs("user_id", "routed", "movies", "rated"), "train")}) USING (user_id)
WHERE tier = 'model'"""

_USER_CF_SCORES = f"SELECT *, prediction AS score FROM wanting JOIN ({user_predictions('candidates')}) USING (user_id)"

REQUEST_TIERS = f"WITH {CURRENT_RATINGS_CTE}, {_ROUTED_REQUESTS} SELECT * FROM routed"


def build_item_cf_responses_sql(model_ctes: str) -> str:
    """Build the query for recommendation responses when only the item-based CF model is available.

    Here and in the next three builders, ``model_ctes`` defines the current ratings, training ratings and fitted models.
    """
    return f"WITH {model_ctes}, {_ROUTED_REQUESTS} {_build_responses_sql(_SCORES_WITHOUT_OTHER_MODELS)}"


def build_user_cf_responses_sql(model_ctes: str) -> str:
    return f"""
WITH {model_ctes}, {_ROUTED_REQUESTS},
wanting AS (SELECT * FROM routed WHERE tier = 'model' AND model = 'user_cf'),
candidates AS ({unseen_pairs("user_id", "wanting", "movies", "rated")})
{_build_responses_sql(_USER_CF_SCORES)}"""


def build_similar_titles_sql(model_ctes: str) -> str:
    return f"""
WITH {model_ctes},
entries AS (
    SELECT DISTINCT request_id, coalesce(k, 10) AS k, a AS target_id, b AS movie_id, sim
    FROM title_requests JOIN ({RESOLVE_TITLES}) found USING (request_id) JOIN movie_sim ON a = found.movie_id)
SELECT request_id, {rank_by("sim", "request_id")} AS rank, target_id, movie_id, sim AS similarity, {DISPLAY_TITLE_COLUMNS}
FROM entries LEFT JOIN movies USING (movie_id) QUALIFY rank <= k"""


def build_citations_sql(model_ctes: str) -> str:
    return f"""
WITH {model_ctes}, {PAIR_REQUESTS_CTE}, {USER_PREFERENCE_CTES}
SELECT asked.*,
       CASE WHEN favourite_id IS NULL THEN 'unknown_user' WHEN movie_mean IS NULL THEN 'unknown_movie'
            WHEN second_match IS NOT NULL THEN 'two_matches' WHEN first_match IS NOT NULL THEN 'one_match'
            ELSE 'top_rated' END AS reason,
       if(reason = 'top_rated', favourite_id, first_match) AS first_movie_id, second_match AS second_movie_id
FROM asked LEFT JOIN favourite USING (user_id) LEFT JOIN movie_means USING (movie_id)
LEFT JOIN ({best_matches("request_id", "asked", "liked", "user_id", 0.05)}) USING (request_id)"""


SERVE_WITH_MISSING_MODELS = build_item_cf_responses_sql(TRAIN_MODEL_CTES)

USER_CF_RESPONSES = build_user_cf_responses_sql(TRAIN_MODEL_CTES)

SERVE_SIMILAR_TITLES = build_similar_titles_sql(TRAIN_MODEL_CTES)

EXPLANATION_CITATIONS = build_citations_sql(TRAIN_MODEL_CTES)

EXPLANATION_RESPONSE_FACTS = f"""
SELECT request_id, if(reason IS NULL, 'error', 'success') AS status, user_id, movie_id,
       coalesce(title, 'Movie ' || movie_id) AS movie_title, reason, first_movie_id, second_movie_id
FROM (SELECT DISTINCT request_id FROM pair_requests)
LEFT JOIN ({EXPLANATION_CITATIONS}) USING (request_id) LEFT JOIN movies USING (movie_id)"""

_LIST_COLUMNS = {
    "movie_ids": "movie_id",
    "titles": "title",
    "years": "release_year",
    "similarity_scores": "round_even(round(similarity * 1e9) / 1e5, 0) / 1e4",
}

SIMILAR_RESPONSE_FACTS = f"""
WITH lists AS (
    SELECT request_id, {", ".join(f"list({value} ORDER BY rank) AS {name}" for name, value in _LIST_COLUMNS.items())}
    FROM ({SERVE_SIMILAR_TITLES}) GROUP BY request_id)
SELECT request_id, CASE found.status WHEN 'missing' THEN 400 WHEN 'not_found' THEN 404 ELSE 200 END AS code,
       if(code = 200, 'success', 'error') AS status, if(code = 200, typed, NULL) AS target_title,
       found.movie_id AS target_id, if(code = 200, coalesce(len(lists.movie_ids), 0), NULL)::INT AS n_listed,
       {", ".join(f"if(code = 200, coalesce({name}, []), NULL) AS {name}" for name in _LIST_COLUMNS)}
FROM (SELECT DISTINCT request_id, title_text AS typed FROM title_requests)
JOIN ({RESOLVE_TITLES}) found USING (request_id) LEFT JOIN lists USING (request_id)"""


def _build_backtest_sql(strategy: str, scores_sql: str) -> str:
    top_k_sql = f"(SELECT user_id, movie_id, {rank_by('score', 'user_id')} AS rank FROM ({scores_sql}) QUALIFY rank <= 10)"
    return f"""
    SELECT tier, '{strategy}' AS strategy, count(*) AS n_users, sum(n_relevant)::BIGINT AS n_relevant,
           sum(hits)::BIGINT AS hits, avg(precision_at_10) AS precision_at_10, avg(recall_at_10) AS recall_at_10,
           avg(ap_at_10) AS map_at_10, avg(ndcg_at_10) AS ndcg_at_10
    FROM (WITH test AS (SELECT * FROM later) {ranking_quality(top_k_sql)}) JOIN tiers USING (user_id) GROUP BY tier"""


_POPULAR_SCORES = f"FROM ({unseen_pairs('user_id', 'later', 'rated', 'rated')}) JOIN ({popularity('rated')}) USING (movie_id)"

_FALLBACK_SCORES = f"""
SELECT user_id, movie_id, score FROM ({_POPULAR_SCORES}) ANTI JOIN rated USING (user_id)
UNION ALL
FROM ({profile_scores("user_id", unseen_pairs("user_id", "later", "rated", "rated"), "rated")})
SEMI JOIN rated USING (user_id)"""

BACKTEST_WITHOUT_HYBRID = f"""
WITH {TRAIN_MODEL_CTES},
later AS (SELECT * FROM ({latest("rating_feed")}) ANTI JOIN rated USING (user_id, movie_id)),
tiers AS (
    SELECT user_id, {tier("count(rating)")} AS tier
    FROM (SELECT DISTINCT user_id FROM later) LEFT JOIN rated USING (user_id) GROUP BY user_id)
{_build_backtest_sql("baseline", _POPULAR_SCORES)} UNION ALL {_build_backtest_sql("served", _FALLBACK_SCORES)} HAVING tier <> 'model'"""
