"""SQL equivalents of the user-based collaborative filtering jobs."""

from matinee.plans.inputs_sql import (
    FULL_MODEL_CTES,
    PAIR_REQUESTS_CTE,
    rank_by,
    unseen_pairs,
    user_predictions,
)

USER_NEIGHBOURS = f"""
WITH {FULL_MODEL_CTES}
SELECT a AS user_id, {rank_by("sim", "a", "b")} AS rank, b AS neighbour_id, sim AS similarity, support
FROM user_sim QUALIFY rank <= 40"""

USER_CF_PREDICTIONS = (
    f"WITH {FULL_MODEL_CTES}, {PAIR_REQUESTS_CTE} {user_predictions('asked')}"
)

USER_CF_LISTS = f"""
WITH {FULL_MODEL_CTES},
served AS (SELECT user_id FROM recommend_requests SEMI JOIN rated USING (user_id) WHERE lower(model_type) = 'user_cf'),
candidates AS ({unseen_pairs("user_id", "served", "rated", "rated")})
SELECT user_id, {rank_by("prediction", "user_id")} AS rank, movie_id, prediction AS score
FROM ({user_predictions("candidates")}) QUALIFY rank <= 10"""
