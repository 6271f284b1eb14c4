"""Minimizers (Roberts et al., 2004), used as keys to match identical word windows.

A window's minimizer is the smallest hash among its n-grams of half the window length, so the minimizer changes about
every fourth window.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from matinee.functions.arrays import expand_ranges
from matinee.llm.shingles import MINHASH_MULTIPLIERS, mixed

# Runs of windows are split at every multiple of this position. Must be a power of two.
MAX_RUN_LENGTH = 256

_PADDING = b" " * 7


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer: text index, start position, window count and minimizer."""

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    marks: np.ndarray


class TokenizedTexts:
    """A batch of texts, concatenated and split into words on ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([_PADDING, *texts, _PADDING])
        codes = np.frombuffer(self._data, np.uint8)
        is_space = (codes == ord(" ")) | (codes - ord("\t") <= ord("\r") - ord("\t"))
        self._starts, self._stops = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        self.firsts = np.searchsorted(
            self._starts, np.cumsum([len(_PADDING), *(len(text) + 1 for text in texts)])
        )

    def _run_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, using only each word's size and its first and last eight bytes."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        sizes = self._stops - self._starts
        unused_bits = (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)
        prefixes = uint64_view[self._starts] << unused_bits
        suffixes = uint64_view[self._stops - 8] >> unused_bits
        hashes = mixed(
            prefixes + suffixes * MINHASH_MULTIPLIERS[0] + sizes.view(np.uint64)
        )
        if length > 1:
            prefix_sums = np.zeros_like(hashes)
            np.cumsum(hashes[:-1] * (hashes[1:] >> 7 | 1), out=prefix_sums[1:])
            hashes = prefix_sums[length - 1 :] - prefix_sums[: 1 - length]
        return hashes.view(np.int64)

    def mark_runs(self, length: int) -> MinimizerRuns:
        """Return the minimizer runs of all windows of ``length`` words that do not cross a text boundary."""
        ngram_hashes = self._run_hashes((length + 1) // 2)
        n_windows = max(len(self._starts) - length + 1, 0)
        minimizers = reduce(
            np.minimum,
            (
                ngram_hashes[shift : shift + n_windows]
                for shift in range(length // 2 + 1)
            ),
        )
        window_counts = np.maximum(np.diff(self.firsts) - length + 1, 0)
        windows = expand_ranges(self.firsts[:-1], window_counts)
        minimizers = minimizers[windows]
        positions = windows - self.firsts[:-1].repeat(window_counts)
        run_starts = np.flatnonzero(
            (positions & MAX_RUN_LENGTH - 1 == 0)
            | (minimizers != np.roll(minimizers, 1))
        )
        text_indices = np.flatnonzero(window_counts)[
            np.cumsum(positions[run_starts] == 0) - 1
        ]
        return MinimizerRuns(
            text_indices,
            positions[run_starts],
            np.diff(run_starts, append=len(minimizers)),
            minimizers[run_starts],
        )

    def passages(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> list[bytes]:
        """Return the ``n_words`` words starting at each word index, joined by single spaces."""
        bounds = zip(
            self._starts[start_indices].tolist(),
            self._stops[start_indices + n_words - 1].tolist(),
        )
        return [b" ".join(self._data[start:stop].split()) for start, stop in bounds]
