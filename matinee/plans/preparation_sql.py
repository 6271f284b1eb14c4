"""SQL equivalents of the data preparation jobs."""

from matinee.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    TRAIN_MODEL_CTES,
    SPLIT_CTES,
    latest,
)


def dense_core(ratings_table: str) -> str:
    return f"""
core_users AS (SELECT user_id FROM {ratings_table} GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 5000),
core_movies AS (SELECT movie_id, count(*) AS n_ratings FROM {ratings_table} GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 2000),
core AS (SELECT * FROM {ratings_table} SEMI JOIN core_users USING (user_id) SEMI JOIN core_movies USING (movie_id))"""


ID_INDEX_CTES = """
user_index AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM rated GROUP BY user_id),
movie_index AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS movie_idx FROM rated GROUP BY movie_id)"""

DENSE_CORE_RATINGS = (
    f"WITH {CURRENT_RATINGS_CTE}, {dense_core('rated')} SELECT * FROM core"
)

CORE_CATALOGUE = f"""
WITH {CURRENT_RATINGS_CTE}, {dense_core("rated")}
SELECT movie_id, title, release_year, n_ratings, count(rating) AS n_core_ratings
FROM movies JOIN core_movies USING (movie_id) LEFT JOIN core USING (movie_id) GROUP BY ALL"""

DENSE_ID_INDEX = f"""
WITH {CURRENT_RATINGS_CTE}, {ID_INDEX_CTES}
SELECT 'user' AS kind, user_id AS id, user_idx AS idx FROM user_index UNION ALL SELECT 'movie', * FROM movie_index"""

INDEX_FEED_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}, {ID_INDEX_CTES}
SELECT user_id, movie_id, user_idx, movie_idx, rating
FROM ({latest("rating_feed")}) JOIN user_index USING (user_id) JOIN movie_index USING (movie_id)"""

SPLIT_RATINGS = f"WITH {CURRENT_RATINGS_CTE}, {SPLIT_CTES} SELECT * FROM halves"

SAMPLE_RATINGS = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM rated ORDER BY md5('42:' || user_id || ':' || movie_id) LIMIT 20000"

SAMPLE_EVALUATION_USERS = f"""
WITH {CURRENT_RATINGS_CTE}, {SPLIT_CTES}
SELECT user_id, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       count(*) FILTER (split = 'test' AND rating >= 3.5) AS n_relevant
FROM halves GROUP BY user_id HAVING n_test > 0 ORDER BY md5('42:' || user_id) LIMIT 200"""

TRAIN_MEANS = f"""
WITH {TRAIN_MODEL_CTES}
SELECT *, (SELECT avg(rating) FROM train) AS global_mean FROM (
    SELECT 'user' AS kind, user_id AS id, user_count AS n_train, user_mean AS mean_rating FROM user_means
    UNION ALL SELECT 'movie', movie_id, movie_count, movie_mean FROM movie_means)"""
