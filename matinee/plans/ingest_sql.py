"""Reference SQL for the ingest jobs."""

from matinee.plans.inputs_sql import CURRENT_RATINGS_CTE, VALID_RATING_PREDICATE, latest

_WHITESPACE_CHARS = "' ' || chr(9) || chr(13)"


def _id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS BIGINT) END"


RATING_LINES_CTES = f"""
trimmed AS (SELECT file_name, line_no, trim(line_text, {_WHITESPACE_CHARS}) AS body FROM rating_lines),
under_headers AS (
    SELECT *, string_split(body, ',') AS fields,
           last_value(CASE WHEN body LIKE '%:' THEN body[:-2] END IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY line_no) AS heading
    FROM trimmed),
judged AS (
    SELECT file_name, line_no, {_id("fields[1]")} AS user_id, {_id("heading")} AS movie_id,
           try_cast(fields[2] AS INT) AS rating, try_cast(fields[3] AS DATE) AS rated_on,
           CASE WHEN body = '' THEN 'blank'
                WHEN body LIKE '%:' THEN if(movie_id IS NULL, 'bad_header', 'header')
                WHEN movie_id IS NULL THEN 'no_movie'
                WHEN len(fields) <> 3 THEN 'field_count'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN NOT regexp_full_match(fields[2], '[1-5]') THEN 'bad_rating'
                WHEN length(fields[3]) <> 10 OR rated_on::VARCHAR IS DISTINCT FROM fields[3] THEN 'bad_date'
                ELSE 'accepted' END AS outcome
    FROM under_headers),
accepted AS (SELECT file_name, user_id, movie_id, rating, rated_on FROM judged WHERE outcome = 'accepted')"""

TITLE_LINES_CTES = f"""
decoded AS (
    SELECT line_no, string_split(array_to_string(
        [chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex(line_bytes), '..')], ''), ',') AS pieces
    FROM title_lines),
title_fields AS (
    SELECT line_no, len(pieces) AS n, trim(pieces[1], {_WHITESPACE_CHARS}) AS id, trim(pieces[2], {_WHITESPACE_CHARS}) AS middle,
           trim(array_to_string(pieces[3:], ','), {_WHITESPACE_CHARS}) AS rest
    FROM decoded),
delivered AS (
    SELECT {_id("id")} AS movie_id,
           CASE WHEN n > 2 AND regexp_full_match(middle, '[0-9]{{4}}') THEN middle::INT END AS release_year,
           if(n > 2, rest, middle) AS title
    FROM title_fields WHERE n > 1 AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)"""

MERGED_RATINGS_CTE = f"merged AS ({latest('(SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed)')})"

PARSE_RATING_FILES = f"WITH {RATING_LINES_CTES} SELECT * FROM accepted"

AUDIT_RATING_FILES = f"""
WITH {RATING_LINES_CTES}
SELECT file_name, outcome, count(*) AS n_lines, min(line_no) AS first_line_no FROM judged GROUP BY ALL"""

PARSE_TITLE_FILE = f"WITH {TITLE_LINES_CTES} SELECT * FROM delivered"

CURRENT_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT * FROM rated
JOIN (SELECT user_id, movie_id, count(*) AS n_rows FROM ratings WHERE {VALID_RATING_PREDICATE} GROUP BY ALL) USING (user_id, movie_id)"""

RATINGS_WITH_TITLES = f"WITH {CURRENT_RATINGS_CTE} SELECT rated.*, title, release_year FROM rated LEFT JOIN movies USING (movie_id)"

MERGE_RATING_FEED = f"""
WITH {CURRENT_RATINGS_CTE}, {MERGED_RATINGS_CTE}
SELECT m.*, CASE WHEN r.rating IS NULL THEN 'inserted'
                 WHEN m.rating <> r.rating OR m.rated_on <> r.rated_on THEN 'updated' ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN rated r USING (user_id, movie_id)"""

MERGE_TITLE_FILE = f"""
WITH {TITLE_LINES_CTES}
SELECT d.*, CASE WHEN m.title IS NULL THEN 'inserted'
                 WHEN d.title <> m.title OR d.release_year IS DISTINCT FROM m.release_year THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM delivered d LEFT JOIN movies m USING (movie_id)
UNION ALL SELECT movie_id, release_year, title, 'unchanged' FROM movies ANTI JOIN delivered USING (movie_id)"""
