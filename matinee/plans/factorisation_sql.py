"""Reference SQL for the bias baseline job. The iterative models have no closed form."""

from matinee.plans.inputs_sql import CURRENT_RATINGS_CTE


def damped_biases(source: str) -> str:
    return f"""
WITH centred AS (SELECT *, avg(rating) OVER () AS global_mean FROM {source}),
biased AS (
    SELECT *, sum(rating - global_mean) OVER movie / (count(*) OVER movie + 10) AS movie_bias
    FROM centred WINDOW movie AS (PARTITION BY movie_id))
SELECT 'user' AS kind, user_id AS id, count(*) AS n_ratings, global_mean,
       sum(rating - global_mean - movie_bias) / (count(*) + 10) AS bias
FROM biased GROUP BY user_id, global_mean
UNION ALL SELECT 'movie', movie_id, count(*), global_mean, max(movie_bias) FROM biased GROUP BY movie_id, global_mean"""


BIAS_BASELINE = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM ({damped_biases('rated')})"
