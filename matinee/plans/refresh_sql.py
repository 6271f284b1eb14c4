"""SQL equivalents of the refresh jobs, excluding results that depend on the matrix factorisation model."""

from matinee.plans.ingest_sql import MERGED_RATINGS_CTE
from matinee.plans.inputs_sql import (
    MODEL_CTES,
    FULL_MODEL_CTES,
    VALID_RATING_PREDICATE,
    cosine_similarities,
    profile_scores,
    unseen_pairs,
)
from matinee.plans.serving_sql import (
    build_citations_sql,
    build_item_cf_responses_sql,
    build_user_cf_responses_sql,
    build_similar_titles_sql,
)

ON_MERGED = f"{MERGED_RATINGS_CTE}, rated AS (FROM merged), train AS (FROM merged), fitted AS (FROM merged), {MODEL_CTES}"

UPDATE_ITEM_SIMILARITY = f"""
WITH {FULL_MODEL_CTES}, {MERGED_RATINGS_CTE}
SELECT a AS movie_a, b AS movie_b, fresh.sim AS similarity, fresh.support, movie_sim.sim AS old_similarity
FROM ({cosine_similarities("merged", "movie_id", "user_id")}) fresh LEFT JOIN movie_sim USING (a, b) WHERE a < b"""


def _build_tier_scores_sql(tier: str, count_condition: str, candidates: str) -> str:
    users_sql = (
        f"(SELECT user_id FROM rated GROUP BY ALL HAVING count(*) {count_condition})"
    )
    scores_sql = profile_scores(
        "user_id", unseen_pairs("user_id", users_sql, candidates, "rated"), "rated"
    )
    return f"SELECT user_id, '{tier}' AS tier, movie_id, score AS item_score FROM ({scores_sql})"


MERGED_ITEM_SCORES = f"""
WITH {ON_MERGED}
{_build_tier_scores_sql("sparse", "<= 5", "rated")} UNION ALL {_build_tier_scores_sql("model", "> 5", "movies")}"""

_USES_ITEM_CF = (
    "coalesce(lower(model_type), 'hybrid') NOT IN ('svd', 'hybrid', 'user_cf')"
)

REFRESHED_ANSWERS_WITHOUT_FACTORS = f"""
SELECT kind, request_id, rank, user_id, target_id, movie_id, score, tier, reason, first_movie_id, second_movie_id FROM (
    SELECT 'list' AS kind, * FROM ({build_item_cf_responses_sql(ON_MERGED)})
    WHERE tier <> 'model' OR request_id IN (SELECT request_id FROM recommend_requests WHERE {_USES_ITEM_CF})
    UNION ALL BY NAME SELECT 'list' AS kind, * FROM ({build_user_cf_responses_sql(ON_MERGED)})
    UNION ALL BY NAME SELECT 'explanation' AS kind, 1 AS rank, * FROM ({build_citations_sql(ON_MERGED)})
    UNION ALL BY NAME SELECT 'similar' AS kind, similarity AS score, * FROM ({build_similar_titles_sql(ON_MERGED)}))"""

EXPIRE_RATING_VERSIONS = f"""
WITH feed AS (SELECT *, date_trunc('month', sent_at)::DATE AS month_start FROM rating_feed),
versions AS (
    SELECT month_start, (row_number() OVER (ORDER BY month_start NULLS FIRST) - 1)::INT AS version,
           version = 0 OR version >= count(*) OVER () - 2 AS kept
    FROM (SELECT month_start FROM feed UNION SELECT NULL)),
events AS (
    SELECT user_id, movie_id, rating, rated_on, coalesce(version, 0) AS since
    FROM (FROM ratings UNION ALL BY NAME FROM feed) LEFT JOIN versions USING (month_start) WHERE {VALID_RATING_PREDICATE}),
states AS (
    SELECT version, user_id, movie_id, max({{'day': rated_on, 'stars': rating}}) AS latest,
           lag(latest) OVER (PARTITION BY user_id, movie_id ORDER BY version) AS earlier
    FROM versions JOIN events ON since <= version GROUP BY version, user_id, movie_id)
SELECT version, month_start,
       if(version > 0, count(latest) - count(earlier), NULL) AS n_inserted,
       if(version > 0, count(*) FILTER (latest <> earlier), NULL) AS n_updated, kept,
       if(kept, count(latest), NULL) AS n_ratings, if(kept, count(DISTINCT user_id), NULL) AS n_users,
       if(kept, coalesce(sum(latest.stars), 0), NULL)::BIGINT AS rating_sum
FROM versions LEFT JOIN states USING (version) GROUP BY version, month_start, kept"""
