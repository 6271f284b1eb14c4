"""Word shingle sets as 64-bit hashes, with MinHash signatures and exact intersection sizes."""

import numpy as np
import xxhash

SHINGLE_WORDS = 5
N_MINHASHES = 128
SHINGLES_PER_STEP = 2048


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 generator's output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


MINHASH_MULTIPLIERS = mixed(np.arange(N_MINHASHES, dtype=np.uint64)) | 1


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's ``width``-word shingles.

    A text with fewer words yields a single shingle, or none if it has no words. Words are split on ASCII whitespace,
    and only A-Z are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    shingles = np.sort(
        np.correlate(hashes, MINHASH_MULTIPLIERS[: min(width, len(words))])
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the low 16 bits of the minimum hash under each of ``N_MINHASHES`` permutations."""
    values = (shingles >> 32).astype(np.uint32)
    multipliers = MINHASH_MULTIPLIERS.astype(np.uint32)[:, None]
    min_hashes = np.full(N_MINHASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), SHINGLES_PER_STEP):
        np.minimum(
            min_hashes,
            (multipliers * values[start : start + SHINGLES_PER_STEP]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.astype(np.uint16)


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    It is computed as an incidence matrix product, restricted to elements that appear in more than one set.
    """
    sizes = list(map(len, sets))
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.append(False, elements[1:] == elements[:-1])[: len(elements)]
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_STEP):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_STEP]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps
