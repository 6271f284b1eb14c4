"""Reference SQL for the expected contents of each stream's table once all of its input has been processed."""

from matinee.plans.ingest_sql import RATING_LINES_CTES
from matinee.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    ERROR_AGGREGATES,
    FULL_MODEL_CTES,
    DISPLAY_TITLE_COLUMNS,
    VALID_RATING_PREDICATE,
    item_predictions,
    latest,
    popularity,
    rank_by,
    tier,
)
from matinee.plans.sessions_sql import SESSION_LISTS

_EVENTS = (
    f"arrived AS (SELECT DISTINCT * FROM rating_feed WHERE {VALID_RATING_PREDICATE})"
)

STREAM_RATING_FILES = f"""
WITH {RATING_LINES_CTES}
SELECT movie_id, count(*) AS n_lines, sum(rating)::BIGINT AS rating_sum, min(rated_on) AS first_rated_on,
       max(rated_on) AS last_rated_on, count(DISTINCT file_name) AS n_files
FROM accepted GROUP BY ALL"""

STREAM_CURRENT_RATINGS = latest("rating_feed")

STREAM_POPULAR_MOVIES = f"""
WITH fed AS ({STREAM_CURRENT_RATINGS})
SELECT {rank_by("score")} AS rank, movie_id, score, n_ratings, {DISPLAY_TITLE_COLUMNS}
FROM ({popularity("fed")}) LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10"""

STREAM_MONTHLY_TREND = f"""
WITH {_EVENTS}
SELECT date_trunc('month', rated_on)::DATE AS month_start, count(*) AS n_events, avg(rating) AS mean_rating
FROM arrived GROUP BY ALL"""

STREAM_USER_TIERS = f"""
WITH {CURRENT_RATINGS_CTE}, {_EVENTS},
counts AS (
    SELECT user_id, count(DISTINCT movie_id) FILTER (event_id IS NULL) AS n_before, count(DISTINCT movie_id) AS n_after
    FROM (SELECT * FROM rated UNION ALL BY NAME SELECT * FROM arrived) GROUP BY user_id HAVING count(event_id) > 0)
SELECT *, {tier("n_before")} AS tier_before, {tier("n_after")} AS tier_after FROM counts"""

STREAM_PREDICTION_ERROR = f"""
WITH {FULL_MODEL_CTES}, {_EVENTS}
SELECT sent_on, n_test AS n_events, n_fallbacks, rmse, mae FROM (
    SELECT sent_at::DATE AS sent_on, count(*) FILTER (basis <> 'neighbours') AS n_fallbacks, {ERROR_AGGREGATES}
    FROM ({item_predictions("arrived")}) GROUP BY ALL)"""

STREAM_SESSION_RECOMMENDATIONS = SESSION_LISTS
