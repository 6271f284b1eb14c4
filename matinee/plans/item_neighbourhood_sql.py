"""SQL equivalents of the item-based collaborative filtering jobs."""

from matinee.plans.inputs_sql import (
    FULL_MODEL_CTES,
    PAIR_REQUESTS_CTE,
    DISPLAY_TITLE_COLUMNS,
    USER_PREFERENCE_CTES,
    best_matches,
    item_predictions,
    profile_scores,
    rank_by,
    unseen_pairs,
)

_LISTS_CTE = f"""
lists AS (
    SELECT user_id, {rank_by("score", "user_id")} AS rank, movie_id, score
    FROM ({profile_scores("user_id", unseen_pairs("user_id", "rated", "movies", "rated"), "rated")}) QUALIFY rank <= 10)"""

ITEM_SIMILARITY = f"""
WITH {FULL_MODEL_CTES} SELECT a AS movie_a, b AS movie_b, sim AS similarity, support FROM movie_sim WHERE a < b"""

SIMILAR_MOVIES = f"""
WITH {FULL_MODEL_CTES}
SELECT a AS target_id, {rank_by("sim", "a")} AS rank, movie_id, sim AS similarity, {DISPLAY_TITLE_COLUMNS}
FROM (SELECT a, b AS movie_id, sim FROM movie_sim) LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10"""

ITEM_CF_PREDICTIONS = (
    f"WITH {FULL_MODEL_CTES}, {PAIR_REQUESTS_CTE} {item_predictions('asked')}"
)

ITEM_CF_CATALOGUE_LISTS = f"""
WITH {FULL_MODEL_CTES}, {_LISTS_CTE} SELECT lists.*, {DISPLAY_TITLE_COLUMNS} FROM lists LEFT JOIN movies USING (movie_id)"""

EXPLAINED_LISTS = f"""
WITH {FULL_MODEL_CTES}, {_LISTS_CTE}, {USER_PREFERENCE_CTES}
SELECT lists.*,
       CASE WHEN second_match IS NOT NULL THEN 'two_matches' WHEN first_match IS NOT NULL THEN 'one_match'
            ELSE 'top_rated' END AS reason,
       coalesce(first_match, favourite_id) AS first_movie_id, second_match AS second_movie_id
FROM lists JOIN favourite USING (user_id)
LEFT JOIN ({best_matches("user_id, rank", "lists", "liked", "user_id", 0.05)}) USING (user_id, rank)"""

PRUNED_ITEM_CF_LISTS = f"""
WITH {FULL_MODEL_CTES},
links AS (SELECT * FROM movie_sim QUALIFY {rank_by("sim", "a", "b")} <= 40),
reached AS (
    SELECT user_id, b AS movie_id, sum(sim * rating) / sum(sim) AS score, count(*) AS n_links
    FROM rated JOIN links ON a = rated.movie_id GROUP BY user_id, b)
SELECT user_id, {rank_by("score", "user_id")} AS rank, movie_id, score, n_links
FROM reached ANTI JOIN rated USING (user_id, movie_id) QUALIFY rank <= 10"""

LIST_POPULARITY_BIAS = f"""
WITH {FULL_MODEL_CTES}, {_LISTS_CTE},
counts AS (
    SELECT movie_id, coalesce(movie_count, 0) AS n_ratings, count(rank) AS n_lists, avg(rank) AS mean_rank
    FROM movies LEFT JOIN movie_means USING (movie_id) LEFT JOIN lists USING (movie_id) GROUP BY ALL)
SELECT *, n_ratings / nullif(sum(n_ratings) OVER (), 0) AS rating_share,
       n_lists / nullif(sum(n_lists) OVER (), 0) AS list_share
FROM counts"""
