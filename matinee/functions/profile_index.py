"""In-memory index over one task's rating profiles, with lookup by user and by movie."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import (
    chunk_by_length,
    encode,
    argsort_by_group,
    list_lengths,
    flatten_list_values,
    expand_ranges,
    spans,
)

# Ratings are processed in chunks of this size to bound the memory used by temporary arrays.
RATINGS_PER_STEP = 1 << 17


def iter_profile_chunks(
    profiles: pa.Table | Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in profiles.to_batches() if isinstance(profiles, pa.Table) else profiles:
        yield from (
            batch[span]
            for span in chunk_by_length(list_lengths(batch["stars"]), RATINGS_PER_STEP)
        )


def _pack_profiles(profiles: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the distinct movie ids, each rating's movie index and stars in compact dtypes, and the profile lengths."""
    movie_ids, movie_indices = encode(flatten_list_values(profiles["movie_ids"]))
    stars = flatten_list_values(profiles["stars"]).astype(np.uint8)
    return (
        movie_ids,
        movie_indices.astype(np.min_scalar_type(len(movie_ids))),
        stars,
        list_lengths(profiles["movie_ids"]),
    )


def _pack_profile_batches(
    profiles: pa.Table | Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, ...]:
    """Apply ``_pack_profiles`` to all batches and merge the results. Each batch is released once it is packed."""
    empty_arrays = [
        np.empty(0, dtype) for dtype in (np.int64, np.uint8, np.uint8, np.int64)
    ]
    chunk_movie_ids, chunk_columns, stars, lengths = zip(
        empty_arrays, *map(_pack_profiles, iter_profile_chunks(profiles))
    )
    movie_ids = np.unique(np.concatenate(chunk_movie_ids))
    columns = np.empty(sum(map(len, chunk_columns)), np.min_scalar_type(len(movie_ids)))
    for local_ids, local_columns, span in zip(
        chunk_movie_ids,
        chunk_columns,
        spans(np.array([len(chunk) for chunk in chunk_columns])),
    ):
        columns[span] = np.searchsorted(movie_ids, local_ids)[local_columns]
    return movie_ids, columns, np.concatenate(stars), np.concatenate(lengths)


class ProfileIndex:
    """Sparse rating matrix. Users are indexed by row in ``profiles``, movies (columns) by position in ``movie_ids``."""

    def __init__(
        self, profiles: pa.Table | Iterable[pa.RecordBatch], user_dtype: type = np.intp
    ):
        self.movie_ids, self.columns, self.stars, self.lengths = _pack_profile_batches(
            profiles
        )
        self.starts = np.cumsum(self.lengths) - self.lengths

        user_chunks = chunk_by_length(self.lengths, RATINGS_PER_STEP)
        self.n_raters = np.zeros(len(self.movie_ids), np.int64)
        entry_chunks = spans(
            np.array([self.lengths[users].sum() for users in user_chunks], np.int64)
        )
        for entries in entry_chunks:
            self.n_raters += np.bincount(
                self.columns[entries], minlength=len(self.movie_ids)
            )

        raters = np.empty(len(self.stars), user_dtype)
        rater_stars = np.empty_like(self.stars)
        write_offsets = self.n_raters.cumsum() - self.n_raters
        for users, entries in zip(user_chunks, entry_chunks):
            counts = np.bincount(self.columns[entries], minlength=len(self.movie_ids))
            positions = expand_ranges(write_offsets, counts)
            movie_order = argsort_by_group(self.columns[entries], len(counts))
            raters[positions] = np.arange(users.start, users.stop).repeat(
                self.lengths[users]
            )[movie_order]
            rater_stars[positions] = self.stars[entries][movie_order]
            write_offsets += counts
        self.all_raters = raters
        self.all_rater_stars = rater_stars
        self.raters = [raters[span] for span in spans(self.n_raters)]
        self.rater_stars = [rater_stars[span] for span in spans(self.n_raters)]

    def entries_of(self, users: np.ndarray) -> np.ndarray:
        """Return the indices of the given users' ratings in ``columns`` and ``stars``."""
        return expand_ranges(self.starts[users], self.lengths[users])
