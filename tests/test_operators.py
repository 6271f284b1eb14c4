from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from matinee.operators import cores, metrics, split, statistics, titles
from matinee.operators.ratings import invalid_ratings
from matinee.plans import ingest, preparation, profiling
from matinee.plans.inputs import read_current_ratings
from matinee.plans.inputs_sql import VALID_RATING_PREDICATE
from matinee.schemas import MOVIES, RATINGS
from matinee.sources.tables import read_table, create_small_table
from tests.comparing import assert_same_rows, run_sql

DAY = date(2021, 1, 1)


def _make_ratings(spark, pairs):
    return create_small_table(
        spark, [(user, movie, 3, DAY) for user, movie in pairs], RATINGS
    )


def _brute_force_k_core(rows, min_degree):
    user_counts = Counter(row[0] for row in rows)
    movie_counts = Counter(row[1] for row in rows)
    remaining = [
        row
        for row in rows
        if min(user_counts[row[0]], movie_counts[row[1]]) >= min_degree
    ]
    return (
        sorted(rows)
        if len(remaining) == len(rows)
        else _brute_force_k_core(remaining, min_degree)
    )


def test_every_row_is_either_counted_or_quarantined(spark, odd_dir, workspace):
    n_valid = (
        ingest.current_ratings(spark, odd_dir, workspace.path)
        .agg(F.sum("n_rows"))
        .first()[0]
    )
    reasons = Counter(
        row.reason
        for row in workspace.quarantine("ratings").read("reason string").collect()
    )
    missing = {
        "missing_user": 1,
        "missing_movie": 1,
        "missing_rating": 1,
        "missing_date": 1,
    }
    assert reasons == {**missing, "rating_out_of_range": 2}
    assert n_valid + reasons.total() == read_table(spark, odd_dir, "ratings").count()


def test_invalid_ratings_reports_first_rejection_reason(spark):
    assert (
        invalid_ratings(create_small_table(spark, [(1, None, 9, None)], RATINGS))
        .first()
        .reason
        == "missing_movie"
    )


@pytest.mark.parametrize("merge", [ingest.merge_rating_feed, ingest.merge_title_file])
def test_merge_is_idempotent(spark, odd_dir, workspace, merge):
    first = merge(spark, odd_dir, workspace.path)
    second = merge(spark, odd_dir, workspace.path)
    assert {row.outcome for row in first.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(second, first.withColumn("outcome", F.lit("unchanged")))


@pytest.mark.parametrize(
    "share, expected",
    [(0.2, {3: 1, 7: 1, 8: 2, 10: 2}), (1.0, {2: 1, 3: 2, 7: 6, 8: 7, 10: 9})],
)
def test_split_holds_out_share_per_user_and_keeps_a_train_rating(
    spark, share, expected
):
    ratings = _make_ratings(
        spark, [(size, movie) for size in (1, 2, 3, 7, 8, 10) for movie in range(size)]
    )
    assert (
        Counter(
            row.user_id
            for row in split.held_out_rows(split.assign_split(ratings, share)).collect()
        )
        == expected
    )


def test_held_out_user_without_train_ratings_raises(spark):
    with pytest.raises(split.SplitError, match="user 2"):
        split.require_trained_users(
            _make_ratings(spark, [(1, 1)]), _make_ratings(spark, [(1, 2), (2, 2)])
        )


@pytest.mark.parametrize("size_guess", [2500, 10**6])
def test_sample_is_independent_of_size_estimate(spark, odd_dir, size_guess):
    ratings = read_current_ratings(spark, odd_dir)
    keys = ["user_id", "movie_id"]
    assert_same_rows(
        split.sample_rows(ratings, keys, 50, size_guess),
        split.sample_rows(ratings, keys, 50),
    )


def test_dense_core_ranks_users_and_movies_independently(spark):
    ratings = _make_ratings(
        spark,
        [
            (1, 10),
            (1, 11),
            (1, 12),
            (2, 10),
            (2, 13),
            (3, 10),
            (3, 14),
            (4, 14),
            (5, 14),
        ],
    )
    core = cores.dense_core(ratings, n_users=2, n_movies=2)
    assert sorted(core.movies.collect()) == [(10, 3), (14, 3)]
    assert sorted(row[:2] for row in core.ratings.collect()) == [(1, 10), (2, 10)]


def test_k_core_prunes_until_convergence(spark):
    square = [(user, movie) for user in (0, 1) for movie in (0, 1)]
    chain = [(user, movie) for user in range(2, 7) for movie in (user - 1, user)]
    assert (
        sorted(
            row[:2]
            for row in cores.compute_k_core(
                _make_ratings(spark, square + chain), 2
            ).collect()
        )
        == square
    )
    assert cores.compute_k_core(_make_ratings(spark, square), 3).isEmpty()


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_stable_core_matches_brute_force(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    expected = _brute_force_k_core(read_current_ratings(spark, tables_dir).collect(), 6)
    assert (
        expected
        and sorted(preparation.stable_core(spark, tables_dir).collect()) == expected
    )


def test_histogram_puts_identical_values_in_middle_bin(spark):
    bins = sorted(
        statistics.movie_mean_histogram(
            _make_ratings(spark, [(1, 1), (1, 2)])
        ).collect()
    )
    assert (bins[0].lower_edge, bins[-1].upper_edge) == (2.5, 3.5)
    assert [(row.bin, row.n_movies) for row in bins if row.n_movies] == [(15, 2)]


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "unrated_dir"])
def test_approx_profile_is_close_to_exact_profile(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT unnest([year(rated_on)::VARCHAR, 'all']) AS period, * FROM ratings WHERE {VALID_RATING_PREDICATE}"""
    rows_by_period = dict(
        list(run_sql(tables_dir, query).to_pandas().groupby("period"))
    )
    profile = profiling.approx_dataset_profile(spark, tables_dir).collect()
    assert sorted(row.period for row in profile) == sorted(rows_by_period)
    for row in profile:
        rows = rows_by_period[row.period]
        exact = (
            rows.user_id.nunique(),
            rows.movie_id.nunique(),
            len(rows.drop_duplicates(["user_id", "movie_id"])),
        )
        assert (row.n_rows, row.mean_rating) == (
            len(rows),
            pytest.approx(rows.rating.mean()),
        )
        assert (row.n_users, row.n_movies, row.n_pairs) == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_search_requires_full_substring_match(spark):
    movies = create_small_table(
        spark, [(1, None, "abcd bcde"), (2, None, "xABCDEx")], MOVIES
    )
    requests = create_small_table(
        spark, [(1, "abcde")], "request_id bigint, title_text string"
    )
    assert titles.search(requests, movies).collect() == [(1, 1, 2, "xABCDEx", 0, 1)]


def test_ranking_metrics_match_hand_computed_values(spark):
    entries = [(user, rank, 10 + rank) for user in (1, 2) for rank in range(1, 7)]
    recommendations = create_small_table(
        spark, entries, "user_id int, rank int, movie_id int"
    )
    relevant = create_small_table(
        spark, [(1, 11), (1, 13), (1, 16), (3, 11)], "user_id int, movie_id int"
    )
    with_hits, without_list = sorted(
        metrics.ranking_quality_by_user(recommendations, relevant, k=5).collect()
    )
    assert tuple(with_hits) == pytest.approx(
        (1, 3, 2, 0.4, 0.666667, 0.555556, 0.703918), abs=1e-6
    )
    assert without_list == (3, 1, 0, 0, 0, 0, 0)
