"""Reference SQL for the end-to-end jobs, which start from the raw input files."""

from matinee.plans.evaluation_sql import neighbourhood_comparison
from matinee.plans.ingest_sql import RATING_LINES_CTES, TITLE_LINES_CTES
from matinee.plans.inputs_sql import (
    MODEL_CTES,
    SPLIT_CTES,
    SPLIT_AND_FIT_CTES,
    latest,
    split,
)
from matinee.plans.preparation_sql import ID_INDEX_CTES, dense_core

PROCESSED_CTES = f"""
{RATING_LINES_CTES}, {TITLE_LINES_CTES}, newest AS ({latest("accepted")}), {dense_core("newest")},
rated AS (SELECT core.*, title, release_year FROM core LEFT JOIN delivered USING (movie_id)),
processed_movies AS (SELECT * FROM delivered SEMI JOIN core_movies USING (movie_id))"""

PREPARE_DATASET = f"""
WITH {PROCESSED_CTES}, {SPLIT_CTES}, {ID_INDEX_CTES}
SELECT user_id, movie_id, rating, rated_on, title, release_year, user_idx, movie_idx, split
FROM halves JOIN user_index USING (user_id) JOIN movie_index USING (movie_id)"""

VERIFY_OUTPUTS = f"""
WITH {PROCESSED_CTES}, {SPLIT_CTES},
sizes AS (
    SELECT 'processed_ratings' AS deliverable, count(*) AS n_rows FROM rated
    UNION ALL SELECT 'processed_movies', count(*) FROM processed_movies
    UNION ALL SELECT 'train', count(*) FROM train
    UNION ALL SELECT 'test', count(*) FROM test
    UNION ALL SELECT 'id_index', count(DISTINCT user_id) + count(DISTINCT movie_id) FROM rated
    UNION ALL SELECT unnest(
        ['chart_tables', 'factor_model', 'user_cf_model', 'item_cf_model', 'metrics', 'sample_recommendations']), NULL)
SELECT deliverable, n_rows IS NOT NULL AS present, n_rows, false AS passed FROM sizes"""

NEIGHBOURHOOD_COMPARISON = neighbourhood_comparison(
    f"{PROCESSED_CTES}, {SPLIT_AND_FIT_CTES}"
)

WHOLE_DELIVERY_COMPARISON = neighbourhood_comparison(
    f"{RATING_LINES_CTES}, rated AS ({latest('accepted')}), {split(one_in=4)}, fitted AS (SELECT * FROM train), {MODEL_CTES}",
    size=20,
    min_stars=4.5,
)
