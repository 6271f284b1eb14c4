"""Similarity digests based on statistically improbable features, following Roussev (2010).

Each 32-byte window is ranked by how rarely its entropy occurs in the corpus. Every run of 32 consecutive windows votes
for its rarest window, and windows with enough votes become the text's features. Selection depends only on nearby bytes,
so a passage yields the same features at any offset. The features are inserted into a sequence of small Bloom filters,
and digest similarity is measured by how far the filters' bit overlap exceeds the overlap expected by chance.

Each filter is stored with its *anchors*, the smallest hashes of its features. Anchors identify which filters of two
digests cover the same passage, so comparison time scales with the sum of the digest lengths rather than their product.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matinee.llm.columns import apply_text_udf, utf8

WINDOW = 32
RUN = 32
MIN_VOTES = 8
WINDOWS_PER_STEP = 1 << 14
POSITION_BITS = 15

# Entropy is measured in 1/1024 bit per byte. Windows below LEAST_ENTROPY are treated as padding.
ENTROPY_UNIT = 1024
MOST_ENTROPY = (WINDOW.bit_length() - 1) * ENTROPY_UNIT
LEAST_ENTROPY = ENTROPY_UNIT
N_ENTROPIES = MOST_ENTROPY + 1

FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
ANCHORS_PER_FILTER = 16
BIT_SHIFTS = np.arange(0, 55, 11, dtype=np.uint64)
LINK = np.dtype(
    [("bits", "<u8", FILTER_BITS // 64), ("anchors", "<u4", ANCHORS_PER_FILTER)]
)

# Decrease in a window's entropy from adding a byte that it already contains 0, 1, 2, ... times.
_COUNTS = np.arange(WINDOW + 1)
ENTROPY_LOSS = np.diff(
    np.rint(_COUNTS * np.log2(_COUNTS.clip(1)) * ENTROPY_UNIT / WINDOW)
).astype(np.int32)

COMPARED = "struct<fingerprint: binary, others: array<struct<fingerprint: binary, likeness: double>>>"


def window_entropies(data: bytes) -> np.ndarray:
    """Compute the Shannon entropy of each sliding window, updating it incrementally as bytes enter and leave."""
    padded = np.full(len(data) + 2 * WINDOW - 2, -1, np.int16)
    padded[WINDOW - 1 : 1 - WINDOW] = np.frombuffer(data, np.uint8)
    shifted = as_strided(padded, (2 * WINDOW - 1, len(data)), padded.strides * 2)
    matches = (shifted == shifted[WINDOW - 1]).view(np.uint8)
    losses = ENTROPY_LOSS.take(matches[: WINDOW - 1].sum(axis=0, dtype=np.uint8))
    losses[WINDOW:] -= ENTROPY_LOSS.take(
        matches[WINDOW:, :-WINDOW].sum(axis=0, dtype=np.uint8)
    )
    return MOST_ENTROPY - losses.cumsum(dtype=np.int32)[WINDOW - 1 :]


def update_entropy_counts(text: bytes, counts: np.ndarray) -> None:
    """Add the text's window entropies to the ``counts`` histogram in place."""
    for start in range(0, len(text) - WINDOW + 1, WINDOWS_PER_STEP):
        np.add.at(
            counts,
            window_entropies(text[start : start + WINDOWS_PER_STEP + WINDOW - 1]),
            1,
        )


def entropy_counts(documents: DataFrame) -> DataFrame:
    """Count windows (``n_windows``) per ``entropy`` across all texts, without truncation.

    Duplicate rows are each counted; null texts and texts shorter than a window are skipped. Each task emits one row per
    entropy value, of which there are about five thousand. Other columns are ignored.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_ENTROPIES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                update_entropy_counts(text.as_py(), counts)
        yield pa.record_batch(
            {"entropy": np.flatnonzero(counts), "n_windows": counts[counts > 0]}
        )

    partial_counts = documents.select(utf8("text").alias("text")).mapInArrow(
        count_partition, "entropy bigint, n_windows bigint"
    )
    return partial_counts.groupBy("entropy").agg(F.sum("n_windows").alias("n_windows"))


@dataclass(frozen=True)
class EntropyRanking:
    """Rank of each entropy value, with 0 the rarest. Fingerprints are comparable only if built with the same ranking.

    Ties in frequency go to the higher entropy. Padding always ranks last, regardless of its frequency.
    """

    ranks: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        entropies = np.arange(N_ENTROPIES)
        ranks = np.lexsort((-entropies, counts)).argsort()
        return cls(
            np.where(entropies < LEAST_ENTROPY, N_ENTROPIES, ranks).astype(np.int32)
        )

    @classmethod
    def of(cls, counts_df: DataFrame) -> Self:
        """Build a ranking from ``entropy_counts`` output. Save that table to fingerprint later batches consistently."""
        counts = np.zeros(N_ENTROPIES, np.int64)
        for entropy, n_windows in (
            counts_df.groupBy("entropy").sum("n_windows").collect()
        ):
            counts[entropy] = n_windows
        return cls.from_counts(counts)


def _select_feature_windows(ranks: np.ndarray) -> np.ndarray:
    """Return the indices of windows that are the rarest in at least ``MIN_VOTES`` runs. Ties go to the leftmost."""
    rolling_min = np.full(
        len(ranks) + 2 * RUN - 2, N_ENTROPIES + 1 << POSITION_BITS, np.int32
    )
    rolling_min[RUN - 1 : 1 - RUN] = ranks << POSITION_BITS | np.arange(
        len(ranks), dtype=np.int32
    )
    for exponent in range(RUN.bit_length() - 1):
        rolling_min = np.minimum(
            rolling_min[: -(1 << exponent)], rolling_min[1 << exponent :]
        )
    selected = np.flatnonzero(
        np.bincount(rolling_min & (1 << POSITION_BITS) - 1) >= MIN_VOTES
    )
    return selected[ranks[selected] < N_ENTROPIES]


def feature_positions(text: bytes, rarity: EntropyRanking) -> Iterator[int]:
    """Yield each feature's start offset. Long texts are read in chunks that overlap so the result is unaffected."""
    for start in range(0, len(text) - WINDOW + 1, WINDOWS_PER_STEP):
        offset = max(start - RUN, 0)
        stop = start + WINDOWS_PER_STEP
        positions = offset + _select_feature_windows(
            rarity.ranks.take(window_entropies(text[offset : stop + RUN + WINDOW]))
        )
        yield from positions[(positions >= start) & (positions < stop)].tolist()


def digest(text: bytes, rarity: EntropyRanking) -> bytes:
    """Encode a text's distinct features as Bloom filters. If it has none, use the whole text as the only feature."""
    features = dict.fromkeys(
        [text[start : start + WINDOW] for start in feature_positions(text, rarity)]
        or [text]
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, features), np.uint64, len(features)
    )
    records = np.empty(-(-len(hashes) // FEATURES_PER_FILTER), LINK)
    filters = np.zeros((len(records), FILTER_BITS), bool)
    filters[
        np.arange(len(hashes))[:, None] // FEATURES_PER_FILTER,
        hashes[:, None] >> BIT_SHIFTS & FILTER_BITS - 1,
    ] = 1
    records["bits"] = np.packbits(filters, axis=1).view("<u8")
    for anchors, start in zip(
        records["anchors"], range(0, len(hashes), FEATURES_PER_FILTER)
    ):
        sorted_hashes = np.sort(hashes[start : start + FEATURES_PER_FILTER])
        anchors[:] = (
            sorted_hashes.take(np.arange(ANCHORS_PER_FILTER), mode="clip") >> 32
        )
    return records.tobytes()


def digest_similarity(left: bytes, right: bytes) -> float:
    """Return the mean best-match score of both digests' filters, weighted by their number of set bits.

    Each filter is scored against filters of the other digest that share an anchor with it, and only overlap beyond
    chance counts. Two full filters share an anchor 98% of the time if a quarter of their features match, and almost
    always if half do.
    """
    if left == right:
        return 1.0
    left_filters = np.frombuffer(left, LINK)
    right_filters = np.frombuffer(right, LINK)
    shared_anchors, *anchor_indices = np.intersect1d(
        left_filters["anchors"], right_filters["anchors"], return_indices=True
    )
    if not len(shared_anchors):
        return 0.0
    left_idx, right_idx = (indices // ANCHORS_PER_FILTER for indices in anchor_indices)
    left_counts, right_counts = (
        np.bitwise_count(side["bits"]).sum(axis=1, dtype=float)
        for side in (left_filters, right_filters)
    )
    expected_overlap = left_counts[left_idx] * right_counts[right_idx] / FILTER_BITS
    excess_overlap = (
        np.bitwise_count(
            left_filters["bits"][left_idx] & right_filters["bits"][right_idx]
        ).sum(axis=1)
        - expected_overlap
    )
    excess_overlap[excess_overlap <= 2 + 3 * np.sqrt(expected_overlap)] = 0
    bit_counts = np.concatenate([left_counts, right_counts])
    pair_idx = np.stack([left_idx, right_idx + len(left_filters)])
    best_scores = np.zeros(len(bit_counts))
    np.maximum.at(
        best_scores,
        pair_idx,
        excess_overlap / (bit_counts[pair_idx] - expected_overlap),
    )
    return float((best_scores * bit_counts).sum() / bit_counts.sum())


def _apply_pairwise_udf(
    func_factory: Callable[[], Callable], kind: str, left_col: Column, right_col: Column
) -> Column:
    arrow_type = to_arrow_type(result_type := DataType.fromDDL(kind))

    def compute(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        func = func_factory()
        for columns in batches:
            yield pa.array(
                [func(left.as_py(), right.as_py()) for left, right in zip(*columns)],
                arrow_type,
            )

    return F.arrow_udf(compute, result_type).asNondeterministic()(left_col, right_col)


def with_fingerprints(
    documents: DataFrame, rarity: EntropyRanking | None = None
) -> DataFrame:
    """Add a deterministic binary ``fingerprint`` of ``text``, using 320 bytes per roughly 3 KB of input.

    If ``rarity`` is omitted, it is first computed from these documents. Null text is treated as empty. Texts that are
    shorter than a window or all padding match only exact duplicates, and long texts are not truncated. Returns one row
    per input row, without a shuffle. Other columns are preserved; an existing ``fingerprint`` column is overwritten.
    """
    rarity = rarity or EntropyRanking.of(entropy_counts(documents))
    return documents.withColumn(
        "fingerprint", apply_text_udf(partial(digest, rarity=rarity), "text", "binary")
    )


def likeness(left: str | Column, right: str | Column) -> Column:
    """Return the symmetric similarity of two stored fingerprints, from 0 to 1, or null if either is missing.

    Both must use the same ``EntropyRanking``. Long fingerprints are compared in full, in time and memory that scale
    with the sum of their lengths.
    """
    return _apply_pairwise_udf(
        lambda: lambda *pair: digest_similarity(*pair) if all(pair) else None,
        "double",
        left,
        right,
    )


def compared(
    text: str | Column, *others: str | Column, rarity: EntropyRanking
) -> Column:
    """Return a struct of the text's ``fingerprint`` and the ``fingerprint`` and ``likeness`` of each of ``others``.

    Null text is treated as empty, and long texts are compared in full, as in ``likeness``. Digests are cached, so a
    text repeated in adjacent rows is fingerprinted only once.
    """
    cache_size = 2 * (len(others) + 1)

    def make_comparator() -> Callable[[bytes, list[bytes]], tuple]:
        cached_digest = lru_cache(cache_size)(partial(digest, rarity=rarity))

        def compare(base_text: bytes, other_texts: list[bytes]) -> tuple:
            base_digest = cached_digest(base_text)
            return base_digest, [
                (other, digest_similarity(base_digest, other))
                for other in map(cached_digest, other_texts)
            ]

        return compare

    return _apply_pairwise_udf(
        make_comparator, COMPARED, utf8(text), F.array(*map(utf8, others))
    )
