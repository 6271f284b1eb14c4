"""Find words at edit distance one using a bit-sliced index, with one bitset of words per position and letter."""

from collections.abc import Sequence

import numpy as np

from matinee.functions.arrays import expand_ranges

LIMB_BITS = 64
ONE = np.uint64(1)

# Padding code for positions past the end of a word.
BLANK = 0


def _low_bits_mask(counts: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with the lowest ``counts`` bits set."""
    counts = counts.clip(0, LIMB_BITS).astype(np.uint64)
    return np.where(
        counts == LIMB_BITS, ~np.uint64(0), (ONE << counts % LIMB_BITS) - ONE
    )


class PositionIndex:
    """Index of words with ``length`` or ``length + 1`` letters.

    Bit w of ``bits[i, c]`` is set if word w has letter c at position i.
    """

    def __init__(self, words: Sequence[str], length: int):
        self.length = length
        self.is_long = np.fromiter(map(len, words), np.intp) > length
        alphabet, codes = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
            return_inverse=True,
        )
        self.letters = np.full(
            (len(words), length + 3), BLANK, np.min_scalar_type(len(alphabet))
        )
        self.letters[np.arange(length + 3) < length + self.is_long[:, None]] = codes + 1

        limbs, bit_offsets = np.divmod(np.arange(len(words))[:, None], LIMB_BITS)
        self.bits = np.zeros(
            (length + 3, len(alphabet) + 1, -(-len(words) // LIMB_BITS)), np.uint64
        )
        np.bitwise_or.at(
            self.bits,
            (np.arange(length + 3), self.letters, limbs),
            ONE << bit_offsets.astype(np.uint64),
        )

    def one_edit_away(
        self,
        word_ids: np.ndarray,
        limbs: np.ndarray,
        matching: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """For each query word and limb, return a bitmask of the candidates in ``matching`` at edit distance one.

        A candidate counts only if its first mismatch is before the position in ``limits``. During the scan,
        ``matching`` holds the candidates with no mismatch so far. After its first mismatch, a candidate is tracked in
        three alignments: unshifted (substitution), shifted right (insertion) and shifted left (deletion). Padding is
        compared like any other letter, so word ends need no special handling.
        """
        substituted, inserted, deleted = np.zeros((3, len(word_ids)), np.uint64)
        for position in range(self.length + 2):
            flat_indices = (
                self.letters[word_ids, position].astype(np.intp) * self.bits.shape[2]
                + limbs
            )
            prev_bits, curr_bits, next_bits = (
                self.bits[position + shift].take(flat_indices) for shift in (-1, 0, 1)
            )
            mismatched = (matching & ~curr_bits) * (position < limits)
            substituted = substituted & curr_bits | mismatched
            inserted = (inserted | mismatched) & next_bits
            deleted = deleted & prev_bits | mismatched
            matching = matching & curr_bits
        return substituted | inserted | deleted

    def near_words(
        self, starts: np.ndarray, stops: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each word, return the number of one-edit matches in ``[start, stop)`` and the index of the first match.

        Two words of ``length + 1`` letters are never compared. Both results are computed directly from the bitsets,
        without enumerating pairs.
        """
        n_limbs = (stops - 1) // LIMB_BITS - starts // LIMB_BITS + 1
        word_ids = np.arange(len(starts)).repeat(n_limbs)
        limbs = expand_ranges(starts // LIMB_BITS, n_limbs)
        mask = _low_bits_mask(stops[word_ids] - limbs * LIMB_BITS) & ~_low_bits_mask(
            starts[word_ids] - limbs * LIMB_BITS
        )
        mask = np.where(
            self.is_long[word_ids], mask & self.bits[self.length, BLANK, limbs], mask
        )
        matches = self.one_edit_away(word_ids, limbs, mask, limits[word_ids])
        first_match = np.where(
            matches > 0,
            limbs * LIMB_BITS + np.bitwise_count(~matches & matches - ONE),
            len(starts),
        )
        offsets = n_limbs.cumsum() - n_limbs
        return np.add.reduceat(
            np.bitwise_count(matches).astype(np.int64), offsets
        ), np.minimum.reduceat(first_match, offsets)
