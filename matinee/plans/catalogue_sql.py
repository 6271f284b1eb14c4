"""Reference SQL for the catalogue jobs."""

from matinee.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    DISPLAY_TITLE_COLUMNS,
    popularity,
    rank_by,
)

CATALOGUE_LISTING = f"SELECT movie_id, {DISPLAY_TITLE_COLUMNS}, count(*) OVER () AS n_movies FROM movies"

TITLE_SEARCH = f"""
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY movie_id))::INT AS rank, movie_id,
       {DISPLAY_TITLE_COLUMNS}, count(*) OVER (PARTITION BY request_id) AS n_matches
FROM (SELECT DISTINCT request_id, title_text FROM title_requests WHERE title_text <> '')
JOIN movies ON contains(lower(title), lower(title_text)) QUALIFY rank <= 10"""

RESOLVE_TITLES = """
SELECT request_id,
       CASE WHEN coalesce(title_text, '') = '' THEN 'missing' WHEN count(movie_id) > 0 THEN 'found'
            ELSE 'not_found' END AS status,
       count(movie_id) AS n_matches, max(movie_id) AS movie_id, arg_max(title, movie_id) AS title
FROM (SELECT DISTINCT request_id, title_text FROM title_requests)
LEFT JOIN movies ON lower(title) = lower(nullif(title_text, '')) GROUP BY request_id, title_text"""

POPULAR_MOVIES = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT {rank_by("score")} AS rank, movie_id, score, n_ratings, mean_rating, {DISPLAY_TITLE_COLUMNS}
FROM ({popularity("rated")}) LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10"""
