"""Tests for bucket pruning during feed merges and for the expiry of old versions, which keeps storage bounded."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from matinee.limits import BUCKET_BYTES
from matinee.models.matrix import RatingMatrix
from matinee.models.snapshot import ALL_RATINGS, expire_versions
from matinee.models.user_cf import UserModel
from matinee.plans.inputs import open_rating_store
from matinee.schemas import RATINGS
from matinee.sources import layers
from matinee.sources.expiry import KEPT, RECLAIMABLE, REMOVED, UNDERLYING
from matinee.sources.files import FileSystem
from matinee.sources.outputs import MissingOutputError, Workspace
from matinee.sources.rating_store import OUTPUT, RatingStore, get_ratings_table
from matinee.sources.tables import read_table, create_small_table
from tests.comparing import assert_same_rows, run_sql
from tests.settings import with_settings
from tests.test_refresh import MERGED_RATINGS


def _make_event(spark, day, user_id=1):
    return create_small_table(
        spark, [(user_id, 7, day % 5 + 1, date(2030, 1, day))], RATINGS
    )


def _files(folder):
    return {
        path: path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    }


def _run_expiry(workspace, n_retained):
    return [
        version.fate
        for version in reversed(expire_versions(workspace, n_retained, [OUTPUT]))
    ]


@pytest.fixture
def store(spark, odd_dir, workspace, monkeypatch):
    """Return a store with six versions: two base snapshots, each followed by two delta layers."""
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    store = open_rating_store(workspace, odd_dir)
    for day in range(1, 6):
        store.merge(_make_event(spark, day))
    return store


def test_small_merge_reads_only_buckets_of_affected_users(spark, odd_dir, tmp_path):
    workspace = Workspace(
        session := with_settings(spark, {BUCKET_BYTES.setting: 2000}), str(tmp_path)
    )
    store = open_rating_store(workspace, odd_dir)
    matrix = RatingMatrix.build(store.read(), workspace)
    event = _make_event(session, 1, store.read().first().user_id)
    required_files = {
        *store.ratings_of(event).inputFiles(),
        *matrix.profiles_of(event).inputFiles(),
    }
    pruned_files = {
        *store.read().inputFiles(),
        *matrix.users.inputFiles(),
    } - required_files
    original_contents = {
        path: path.read_bytes()
        for path in (Path(uri.removeprefix("file:")) for uri in pruned_files)
    }
    assert len(required_files) == 2 and len(original_contents) > 8

    # Corrupt the pruned files to verify that they are never read, then restore them.
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    assert store.merge(event).count() == 1
    updated = matrix.catch_up(store).matrix
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_same_rows(updated.users, RatingMatrix.build(store.read()).users)


def test_bucketed_store_merges_and_compacts_like_unbucketed_store(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 1)
    session = with_settings(spark, {BUCKET_BYTES.setting: 2000})
    store = open_rating_store(Workspace(session, str(tmp_path)), odd_dir)
    feed = read_table(session, odd_dir, "rating_feed")
    for batch_id in range(4):
        store.merge(feed.where(f"pmod(event_id, 3) = {batch_id}"))
    assert_same_rows(store.read(), run_sql(odd_dir, MERGED_RATINGS))


def test_expiry_retains_latest_and_pinned_versions_and_deletes_unreferenced_ones(
    spark, workspace, store
):
    store.hold("audit", 2)
    expected = {version: store.read(version).toArrow() for version in (2, 6)}
    expiring = store.readable()[5]
    assert _run_expiry(workspace, 1) == [
        UNDERLYING,
        KEPT,
        REMOVED,
        UNDERLYING,
        UNDERLYING,
        KEPT,
    ]
    for version in (1, 3, 4, 5):
        with pytest.raises(MissingOutputError, match="expired"):
            store.read(version)
    with pytest.raises(MissingOutputError, match="expired"):
        get_ratings_table(workspace).read(expiring)
    for version, rows in expected.items():
        assert_same_rows(store.read(version), rows)

    files = _files(workspace.path)
    assert REMOVED not in _run_expiry(workspace, 1) and _files(workspace.path) == files
    store.release("audit")
    assert store.merge(_make_event(spark, 6)).count() == 1
    assert (
        _run_expiry(workspace, 1) == [REMOVED] * 5 + [KEPT]
        and store.read().count() == expected[6].num_rows
    )


def test_interrupted_expiry_preserves_retained_versions_and_completes_on_retry(
    workspace, store, monkeypatch
):
    expected = store.read(5).toArrow()
    original_delete = FileSystem.delete
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            FileSystem, "delete", lambda fs, path: original_delete(fs, path) or 1 / 0
        )
        expire_versions(workspace, 2)
    assert list(store.readable()) == [6, 5]
    assert _run_expiry(workspace, 2) == [REMOVED] * 3 + [UNDERLYING, KEPT, KEPT]
    assert_same_rows(store.read(5), expected)


def test_directories_from_another_run_are_expired_but_not_deleted(
    spark, workspace, store, tmp_path, shell, capsys
):
    copy = Workspace(spark, shutil.copytree(workspace.path, str(tmp_path / "copy")))
    files = _files(copy.path)
    assert shell("expire", "--output", copy.path, "--keep", "3") == 0
    reclaimable = [
        Path(line).parent.name
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(RECLAIMABLE)
    ]
    assert (
        reclaimable == [OUTPUT] * 3 + ["rating_feed"] * 2
        and files.items() <= _files(copy.path).items()
    )
    assert list(RatingStore(copy, store.read()).readable()) == [6, 5, 4]


def test_expiry_retains_ratings_version_referenced_by_published_model(
    spark, odd_dir, workspace
):
    store = open_rating_store(workspace, odd_dir)
    model = UserModel.fit(
        RatingMatrix.build(store.read(), workspace.child(ALL_RATINGS))
    ).save()
    for day in range(1, 4):
        store.merge(_make_event(spark, day))
        model = model.updated(model.matrix.catch_up(store)) if day == 1 else model
    expire_versions(workspace, 1, [OUTPUT])
    assert list(store.readable()) == [4, 2]


def test_storage_stays_bounded_across_repeated_merges(
    spark, odd_dir, workspace, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    store = open_rating_store(workspace, odd_dir)
    total_sizes = []
    for day in range(1, 21):
        store.merge(_make_event(spark, day))
        expire_versions(workspace, 2)
        file_sizes = _files(workspace.output(OUTPUT).path)
        total_sizes.append(
            sum(size for path, size in file_sizes.items() if path.suffix == ".parquet")
        )
    assert (
        max(total_sizes[12:]) <= 1.05 * max(total_sizes[:12])
        and len(workspace.output(OUTPUT).folders()) <= 5
    )
