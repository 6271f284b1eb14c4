"""Test that a refresh writes only a delta to the audience index and gives the same search results as a full rebuild."""

from datetime import date
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.limits import SHARD_RATINGS
from matinee.models.matrix import RatingMatrix, all_rated_ids
from matinee.models.snapshot import expire_versions
from matinee.models.user_cf import AUDIENCE_INDEX, SEARCH_INDEXES, UserModel
from matinee.operators import audience_index
from matinee.plans.inputs import open_rating_store
from matinee.schemas import RATINGS
from matinee.sources.expiry import KEPT, REMOVED, UNDERLYING
from matinee.sources.outputs import Workspace
from matinee.sources.rating_store import RatingStore
from matinee.sources.tables import read_table, create_small_table
from tests.comparing import assert_same_rows
from tests.settings import with_settings

USER_IDS = st.sets(st.integers(-5, 40))
BATCH_SIZES = st.integers(1, 7)


def _lists(model):
    users = model.matrix.users.withColumn("seen_ids", all_rated_ids())
    return model.recommend(users, ["user_id"], model.matrix.movies)


def _read_all_users(index):
    return [user for block in index.reader() for user in block.to_pylist()]


@settings(deadline=None, database=None)
@given(USER_IDS, USER_IDS, BATCH_SIZES, BATCH_SIZES)
def test_merging_sorted_runs_matches_dict_update(
    old_ids, new_ids, old_batch_size, new_batch_size
):
    old, new = (
        {user_id: {"user_id": user_id, "run": run} for user_id in sorted(ids)}
        for run, ids in enumerate([old_ids, new_ids])
    )
    base, changes = (
        (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(rows.values(), size)
        )
        for rows, size in [(old, old_batch_size), (new, new_batch_size)]
    )
    merged = list(audience_index.overlaid(base, changes))
    assert [row for batch in merged for row in batch.to_pylist()] == [
        row for _, row in sorted((old | new).items())
    ]
    assert all(batch.num_rows <= old_batch_size + new_batch_size for batch in merged)


@pytest.mark.parametrize(
    "block_ratings", [300, SHARD_RATINGS.default], ids=["read in place", "broadcast"]
)
def test_incremental_update_matches_full_refit(
    spark, odd_dir, tmp_path, monkeypatch, block_ratings
):
    monkeypatch.setattr(audience_index, "MAX_CHANGED_SHARE", 10)
    workspace = Workspace(
        session := with_settings(spark, {SHARD_RATINGS.setting: block_ratings}),
        str(tmp_path),
    )
    store = open_rating_store(workspace, odd_dir)
    feed = read_table(session, odd_dir, "rating_feed")
    model = UserModel.fit(RatingMatrix.build(store.read(), workspace), 3).save()
    base = model.audience_index.base
    original_contents = {
        path: path.read_bytes() for path in Path(base.location()).glob("*.parquet")
    }

    # Corrupt the base files to verify that the update never reads them, then restore them.
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    for batch_id in range(2):
        store.merge(feed.where(f"pmod(event_id, 2) = {batch_id}"))
        model = model.updated(model.matrix.catch_up(store))
    for path, content in original_contents.items():
        path.write_bytes(content)

    versions = expire_versions(workspace, 1, [f"{SEARCH_INDEXES}/{AUDIENCE_INDEX}"])
    assert [version.fate for version in versions] == [KEPT, REMOVED, UNDERLYING]
    index = model.audience_index
    refitted = UserModel.fit(RatingMatrix.build(store.read()), 3)
    assert index.base.name == base.name and _read_all_users(index) == _read_all_users(
        refitted.audience_index
    )
    assert_same_rows(
        index.movies.drop("best_deviation"),
        refitted.audience_index.movies.drop("best_deviation"),
    )
    assert_same_rows(_lists(model), _lists(refitted))


def test_evicted_user_is_removed_and_large_delta_triggers_compaction(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace(
        session := with_settings(spark, {SHARD_RATINGS.setting: 1}), str(tmp_path)
    )

    def make_ratings(*pairs):
        return create_small_table(
            session,
            [(user_id, movie_id, 4, date(2030, 1, 1)) for user_id, movie_id in pairs],
            RATINGS,
        )

    def merge_and_refresh(model, *pairs):
        store.merge(make_ratings(*pairs))
        updated = model.updated(model.matrix.catch_up(store))
        return updated, [
            user["user_id"] for user in _read_all_users(updated.audience_index)
        ]

    store = RatingStore(workspace, make_ratings((5, 1), (6, 1), (9, 2)))
    model = UserModel.fit(RatingMatrix.build(store.read(), workspace), 1).save()
    assert model.audience_index.changes is None
    model, user_ids = merge_and_refresh(model, (4, 1))
    assert (
        user_ids == [4, 5, 9]
        and model.audience_index.changes
        and model.audience_index.n_ratings == 3
    )
    monkeypatch.setattr(audience_index, "MAX_CHANGED_SHARE", 0)
    model, user_ids = merge_and_refresh(model, (4, 2))
    assert user_ids == [4, 5, 6, 9] and model.audience_index.changes is None
