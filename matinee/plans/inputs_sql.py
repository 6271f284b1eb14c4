"""Shared common table expressions (DuckDB dialect) used to build the reference SQL for the jobs.

They favour clarity and correctness over performance, and share no code with the Spark jobs. Models are defined on a
table called ``fitted``, which holds either all current ratings or the training set.
"""

VALID_RATING_PREDICATE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5"
DISPLAY_TITLE_COLUMNS = "coalesce(title, 'Movie ' || movie_id) AS title, coalesce(release_year, 0) AS release_year"
ERROR_AGGREGATES = "count(*) AS n_test, sqrt(avg((prediction - rating) ^ 2)) AS rmse, avg(abs(prediction - rating)) AS mae"


def latest(source: str) -> str:
    return f"""
    SELECT user_id, movie_id, rating, rated_on FROM {source} WHERE {VALID_RATING_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_on DESC, rating DESC) = 1"""


def rank_by(score: str, partition_by: str = "", tie_break: str = "movie_id") -> str:
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"(row_number() OVER ({partition_clause}ORDER BY round({score}, 9) DESC, {tie_break}))::INT"


def tier(n_ratings: str) -> str:
    return f"CASE WHEN {n_ratings} > 5 THEN 'model' WHEN {n_ratings} > 0 THEN 'sparse' ELSE 'popular' END"


def cosine_similarities(source: str, key: str, join_key: str) -> str:
    return f"""
    WITH normed AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY {key})) AS norm FROM {source})
    SELECT x.{key} AS a, y.{key} AS b, sum(x.rating * y.rating) / max(x.norm * y.norm) AS sim, count(*) AS support
    FROM normed x JOIN normed y ON x.{join_key} = y.{join_key} AND x.{key} <> y.{key} GROUP BY ALL"""


def popularity(source: str) -> str:
    return f"""
    SELECT movie_id, (v * r + c * m) / (v + c) AS score, v AS n_ratings, r AS mean_rating
    FROM (
        SELECT movie_id, count(*) AS v, avg(rating) AS r, avg(count(*)) OVER () AS c,
               (SELECT avg(rating) FROM {source}) AS m
        FROM {source} GROUP BY movie_id)"""


def unseen_pairs(key: str, key_source: str, candidates: str, seen: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * FROM (SELECT DISTINCT {key} FROM {key_source}), (SELECT DISTINCT movie_id FROM {candidates})
    ) ANTI JOIN {seen} USING ({key}, movie_id)"""


def profile_scores(key: str, pairs: str, profiles: str) -> str:
    """Build a query that scores each pair as the mean of all its profile's ratings, weighted by movie similarity."""
    return f"""
    SELECT {key}, movie_id, coalesce(score, 3.0) AS score
    FROM ({pairs}) LEFT JOIN (
        SELECT {key}, b AS movie_id, sum(sim * rating) / sum(sim) AS score
        FROM {profiles} p JOIN movie_sim ON a = p.movie_id GROUP BY {key}, b
    ) USING ({key}, movie_id)"""


def _predictions(
    pairs: str, neighbours: str, prediction_expr: str, size: int = 40
) -> str:
    return f"""
    SELECT p.*,
           CASE WHEN user_mean IS NULL THEN 'unknown_user' WHEN movie_mean IS NULL THEN 'unknown_movie'
                WHEN n IS NULL THEN 'no_neighbours' ELSE 'neighbours' END AS basis,
           coalesce(n, 0)::INT AS n_neighbours,
           coalesce({prediction_expr}, user_mean, (SELECT avg(rating) FROM fitted), 3.5) AS prediction
    FROM {pairs} p
    LEFT JOIN (
        SELECT user_id, movie_id, count(*) AS n, sum(sim * vote) / sum(sim) AS weighted FROM (
            SELECT * FROM ({neighbours}) QUALIFY {rank_by("sim", "user_id, movie_id", "b")} <= {size}
        ) GROUP BY ALL
    ) USING (user_id, movie_id)
    LEFT JOIN user_means USING (user_id) LEFT JOIN movie_means USING (movie_id)"""


def item_predictions(pairs: str, size: int = 40) -> str:
    neighbours = f"""
    SELECT p.*, b, sim, r.rating AS vote FROM (SELECT DISTINCT user_id, movie_id FROM {pairs}) p
    JOIN fitted r ON r.user_id = p.user_id JOIN movie_sim ON a = p.movie_id AND b = r.movie_id"""
    return _predictions(
        pairs, neighbours, "weighted, (user_mean + movie_mean) / 2", size
    )


def user_predictions(pairs: str, size: int = 40) -> str:
    neighbours = f"""
    SELECT p.*, b, sim, r.rating - m.user_mean AS vote FROM (SELECT DISTINCT user_id, movie_id FROM {pairs}) p
    JOIN fitted r ON r.movie_id = p.movie_id JOIN user_sim ON a = p.user_id AND b = r.user_id
    JOIN user_means m ON m.user_id = r.user_id"""
    clipped_expr = "CASE WHEN weighted IS NOT NULL THEN least(greatest(user_mean + weighted, 1), 5) END"
    return _predictions(pairs, neighbours, clipped_expr, size)


def best_matches(
    key: str, targets: str, liked: str, join_key: str, threshold: float
) -> str:
    """Build a query for the two liked movies most similar to each target movie."""
    return f"""
    SELECT {key}, max(b) FILTER (place = 1) AS first_match, max(b) FILTER (place = 2) AS second_match
    FROM (
        SELECT *, {rank_by("sim", key, "b")} AS place FROM (
            SELECT s.*, b, sim FROM {targets} s JOIN {liked} l ON l.{join_key} = s.{join_key}
            JOIN movie_sim ON a = s.movie_id AND b = l.movie_id WHERE round(sim, 9) > {threshold}))
    GROUP BY ALL"""


def split(one_in: int) -> str:
    return f"""
halves AS (
    SELECT *, if(
        row_number() OVER (PARTITION BY user_id ORDER BY md5(user_id || ':' || movie_id || ':42'))
            <= round_even(count(*) OVER (PARTITION BY user_id) / {one_in}, 0), 'test', 'train') AS split
    FROM rated),
train AS (SELECT * FROM halves WHERE split = 'train'),
test AS (SELECT * FROM halves WHERE split = 'test')"""


CURRENT_RATINGS_CTE = f"rated AS ({latest('ratings')})"

SPLIT_CTES = split(one_in=5)

MODEL_CTES = f"""
user_means AS (SELECT user_id, avg(rating) AS user_mean, count(*) AS user_count FROM fitted GROUP BY ALL),
movie_means AS (
    SELECT movie_id, coalesce(avg(rating), 3.0) AS movie_mean, count(rating) AS movie_count
    FROM (SELECT DISTINCT movie_id FROM rated) LEFT JOIN fitted USING (movie_id) GROUP BY ALL),
movie_sim AS ({cosine_similarities("fitted", "movie_id", "user_id")}),
user_sim AS ({cosine_similarities("fitted", "user_id", "movie_id")})"""

FULL_MODEL_CTES = (
    f"{CURRENT_RATINGS_CTE}, fitted AS (SELECT * FROM rated), {MODEL_CTES}"
)
SPLIT_AND_FIT_CTES = f"{SPLIT_CTES}, fitted AS (SELECT * FROM train), {MODEL_CTES}"
TRAIN_MODEL_CTES = f"{CURRENT_RATINGS_CTE}, {SPLIT_AND_FIT_CTES}"

PAIR_REQUESTS_CTE = """
asked AS (
    SELECT DISTINCT request_id, user_id, movie_id FROM pair_requests
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""

USER_PREFERENCE_CTES = """
liked AS (SELECT * FROM rated QUALIFY rating >= 4 OR max(rating) OVER (PARTITION BY user_id) < 4),
favourite AS (SELECT user_id, first(movie_id ORDER BY rating DESC, movie_id) AS favourite_id FROM rated GROUP BY ALL)"""
