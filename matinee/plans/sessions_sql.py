"""SQL equivalents of the session jobs, excluding the explanation text."""

from matinee.plans.inputs_sql import (
    FULL_MODEL_CTES,
    TRAIN_MODEL_CTES,
    DISPLAY_TITLE_COLUMNS,
    best_matches,
    popularity,
    profile_scores,
    rank_by,
    unseen_pairs,
)

_SESSIONS = """
given AS (
    SELECT * FROM session_ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)
    QUALIFY row_number() OVER (PARTITION BY session_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1)"""

_LISTS = f"""
lists AS (
    SELECT session_id, {rank_by("score", "session_id")} AS rank, movie_id, score
    FROM ({profile_scores("session_id", unseen_pairs("session_id", "given", "rated", "given"), "given")})
    QUALIFY rank <= 10)"""

_POSTS = r"""
documents AS (SELECT DISTINCT post_id, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc FROM session_posts),
members AS (
    SELECT post_id, json_keys(doc, '$.ratings') AS names, json_extract_string(doc, '$.ratings.*') AS texts
    FROM documents WHERE json_type(doc, '$.ratings') = 'OBJECT'),
entries AS (
    SELECT post_id, CASE WHEN regexp_full_match(names[i], '[0-9]+') THEN try_cast(names[i] AS BIGINT) END AS movie_id,
           CASE WHEN regexp_full_match(texts[i], '[0-9]+(\.[0-9]+)?') THEN texts[i]::DOUBLE END AS rating
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM members)
    QUALIFY row_number() OVER (PARTITION BY post_id, movie_id ORDER BY i DESC) = 1),
posts AS (
    SELECT post_id,
           CASE WHEN json_type(doc) <> 'OBJECT' THEN 'bad_json' WHEN count(entries.post_id) = 0 THEN 'no_ratings'
                WHEN count(movie_id) FILTER (rating BETWEEN 1 AND 5) < count(*) THEN 'bad_entry'
                ELSE 'ok' END AS status,
           if(status = 'ok', list(movie_id ORDER BY movie_id), []) AS movie_ids,
           if(status = 'ok', list(rating ORDER BY movie_id), []) AS stars
    FROM documents LEFT JOIN entries USING (post_id) GROUP BY post_id, doc)"""

SESSION_LISTS = f"WITH {FULL_MODEL_CTES}, {_SESSIONS}, {_LISTS} SELECT * FROM lists"

SESSION_RECOMMENDATIONS = f"SELECT l.*, {DISPLAY_TITLE_COLUMNS} FROM ({SESSION_LISTS}) l LEFT JOIN movies USING (movie_id)"

SESSION_CITATIONS = f"""
WITH {FULL_MODEL_CTES}, {_SESSIONS}, {_LISTS},
firsts AS (SELECT session_id, movie_id FROM lists WHERE rank = 1),
likes AS (SELECT * FROM given WHERE rating >= 3),
dislikes AS (SELECT session_id, list(movie_id ORDER BY movie_id) AS ids FROM given WHERE rating < 3 GROUP BY ALL)
SELECT firsts.*,
       CASE WHEN session_id NOT IN (SELECT session_id FROM likes) THEN 'dislikes_only'
            WHEN second_match IS NOT NULL THEN 'two_matches' WHEN first_match IS NOT NULL THEN 'one_match'
            ELSE 'general' END AS reason,
       first_match AS first_movie_id, second_match AS second_movie_id, coalesce(ids, []) AS disliked_ids
FROM firsts LEFT JOIN dislikes USING (session_id)
LEFT JOIN ({best_matches("session_id", "firsts", "likes", "session_id", 0.02)}) USING (session_id)"""

DISLIKE_FILTERED_LISTS = f"""
WITH {FULL_MODEL_CTES}, {_SESSIONS},
dislikes AS (SELECT * FROM given WHERE rating <= 2),
barred AS (
    SELECT session_id, movie_id FROM given
    UNION SELECT session_id, b FROM dislikes JOIN movie_sim ON a = movie_id WHERE round(sim, 9) > 0.2)
SELECT session_id, {rank_by("score", "session_id")} AS rank, movie_id, score
FROM ({unseen_pairs("session_id", "dislikes", "rated", "barred")}) JOIN ({popularity("rated")}) USING (movie_id)
QUALIFY rank <= 10"""

VALIDATE_SESSION_POSTS = f"WITH {_POSTS} SELECT * FROM posts"

SERVE_SESSION_POSTS = f"""
WITH {TRAIN_MODEL_CTES}, {_POSTS},
given AS (SELECT post_id AS session_id, unnest(movie_ids) AS movie_id, unnest(stars) AS rating FROM posts), {_LISTS}
SELECT session_id AS post_id, rank, movie_id, score, {DISPLAY_TITLE_COLUMNS} FROM lists LEFT JOIN movies USING (movie_id)"""
