"""SQL equivalents of the profiling jobs."""

from matinee.plans.inputs_sql import CURRENT_RATINGS_CTE, DISPLAY_TITLE_COLUMNS, rank_by

_ACTIVITY = """
activity AS (
    SELECT 'user' AS kind, user_id AS id, count(*) AS n_ratings FROM rated GROUP BY user_id
    UNION ALL SELECT 'movie', movie_id, count(*) FROM rated GROUP BY movie_id)"""

_BINS = """
bounds AS (
    SELECT kind, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM points GROUP BY kind),
placed AS (
    SELECT kind, x, least(floor(round(30 * (x - lo) / (hi - lo), 9)), 29) AS bin FROM points JOIN bounds USING (kind)),
bins AS (
    SELECT kind, bin, lo + bin * (hi - lo) / 30 AS low, lo + (bin + 1) * (hi - lo) / 30 AS high, count(x) AS n
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM bounds) LEFT JOIN placed USING (kind, bin) GROUP BY ALL)"""

EXPLORE_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}, {_ACTIVITY}
SELECT * FROM
    (SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
            avg(rating) AS mean_rating, median(rating::DOUBLE) AS median_rating, stddev_samp(rating) AS std_rating,
            100 * (1 - n_ratings / nullif(n_users * n_movies, 0)) AS sparsity_pct FROM rated),
    (SELECT min(n_ratings) AS min_per_user, max(n_ratings) AS max_per_user FROM activity WHERE kind = 'user'),
    (SELECT min(n_ratings) AS min_per_movie, max(n_ratings) AS max_per_movie FROM activity WHERE kind = 'movie')"""

ACTIVITY_COUNTS = f"WITH {CURRENT_RATINGS_CTE}, {_ACTIVITY} SELECT * FROM activity"

RATING_HISTOGRAM = f"""
WITH {CURRENT_RATINGS_CTE} SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share FROM rated GROUP BY 1"""

ACTIVITY_HISTOGRAMS = f"""
WITH {CURRENT_RATINGS_CTE}, {_ACTIVITY}, points AS (SELECT kind, log10(n_ratings) AS x FROM activity), {_BINS}
SELECT kind, bin, 10 ^ low AS lower_edge, 10 ^ high AS upper_edge, n AS n_ids FROM bins"""

MOVIE_MEAN_HISTOGRAM = f"""
WITH {CURRENT_RATINGS_CTE}, points AS (SELECT 'movie' AS kind, avg(rating) AS x FROM rated GROUP BY movie_id), {_BINS}
SELECT bin, low AS lower_edge, high AS upper_edge, n AS n_movies FROM bins"""

MOST_RATED_MOVIES = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT {rank_by("n_ratings")} AS rank, movie_id, n_ratings, title, release_year
FROM (SELECT movie_id, count(*) AS n_ratings FROM rated GROUP BY ALL) LEFT JOIN movies USING (movie_id)
QUALIFY rank <= 20"""

MONTHLY_RATING_TREND = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT date_trunc('month', rated_on)::DATE AS month_start, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM rated GROUP BY ALL"""

WEEKDAY_MONTH_ACTIVITY = f"""
WITH {CURRENT_RATINGS_CTE},
cells AS (
    SELECT DISTINCT isodow(d)::INT AS weekday_no, month(d)::INT AS month_no,
           dayname(d) AS weekday_name, monthname(d) AS month_name
    FROM range(DATE '2001-01-01', DATE '2002-01-01', INTERVAL 1 DAY) days(d))
SELECT cells.*, count(rating) AS n_ratings
FROM cells LEFT JOIN rated ON isodow(rated_on) = weekday_no AND month(rated_on) = month_no GROUP BY ALL"""

SPARSITY_CORNER = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, movie_id, coalesce(rating, 0) AS rating
FROM (SELECT DISTINCT user_id FROM rated ORDER BY 1 LIMIT 50)
CROSS JOIN (SELECT DISTINCT movie_id FROM rated ORDER BY 1 LIMIT 50)
LEFT JOIN rated USING (user_id, movie_id)"""

USER_FAVOURITES = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, {rank_by("rating", "user_id")} AS rank, movie_id, rating, {DISPLAY_TITLE_COLUMNS}
FROM rated LEFT JOIN movies USING (movie_id) QUALIFY rank <= 5"""

DASHBOARD_STATS = f"""
SELECT n_users, n_movies, n_ratings, coalesce(round(sparsity_pct, 2), 0) AS sparsity_pct,
       false AS has_svd, false AS has_user_cf, true AS has_item_cf, false AS has_hybrid
FROM ({EXPLORE_RATINGS})"""
