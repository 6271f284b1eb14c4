"""Test that loading audience index blocks avoids unnecessary copying and hashing, since every scan reloads them."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions import arrays
from matinee.operators import audience_index


def test_block_without_deleted_users_is_loaded_zero_copy(monkeypatch):
    rows = {
        "user_id": [1, 2],
        "movie_ids": [[4, 5], [5]],
        "stars": [[1, 3], [4]],
        "mean_rating": [2.0, 4.0],
    }
    stored = pa.record_batch(rows, audience_index.ARROW_PROFILES)
    monkeypatch.setattr(audience_index, "_batches", lambda uris: iter([stored]))
    (block,) = audience_index._blocks([[]], max_ratings=10)
    assert block.to_pydict() == rows
    assert np.shares_memory(
        np.asarray(block["movie_ids"].chunk(0).values),
        np.asarray(stored["movie_ids"].values),
    )


@pytest.mark.parametrize(
    "lowest",
    [np.int64(-(2**63)), np.int64(2**63 - 8), np.uint64(2**64 - 8), np.int32(-3)],
)
def test_dense_ids_are_encoded_without_hashing(monkeypatch, lowest):
    monkeypatch.setattr(
        arrays.pc, "dictionary_encode", lambda ids: pytest.fail("the ids were hashed")
    )
    ids = np.array([7, 0, 3, 7] * 3, lowest.dtype) + lowest
    for actual, expected in zip(
        arrays.encode(ids), np.unique(ids, return_inverse=True)
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("ids", [[], [2**63 - 1, -(2**63), 0, 0]])
def test_encoding_empty_or_sparse_ids_matches_numpy_unique(ids):
    ids = np.array(ids, np.int64)
    for actual, expected in zip(
        arrays.encode(ids), np.unique(ids, return_inverse=True)
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)
