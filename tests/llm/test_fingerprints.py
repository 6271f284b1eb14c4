import math
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from matinee.llm import fingerprints, jobs
from matinee.llm.fingerprints import (
    ENTROPY_UNIT,
    LEAST_ENTROPY,
    MIN_VOTES,
    N_ENTROPIES,
    RUN,
    WINDOW,
    EntropyRanking,
    compared,
    digest,
    digest_similarity,
    entropy_counts,
    feature_positions,
    likeness,
    window_entropies,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_executed_plan,
    generate_prose,
    create_texts_table,
    with_conflicting_columns,
)

MIXED_CONTENT = f"{generate_prose(150, 1)}{'=' * 200}{'ab ' * 50}Élan カ 🎬 {generate_prose(150, 2)}".encode()


def _count_entropies(texts):
    entropies = [
        window_entropies(data)
        for text in texts
        if len(data := (text or "").encode()) >= WINDOW
    ]
    return np.bincount(np.concatenate(entropies), minlength=N_ENTROPIES)


PROSE_COUNTS = _count_entropies([generate_prose(20_000, "corpus")])
PROSE_RARITY = EntropyRanking.from_counts(PROSE_COUNTS)


def _digest_similarity(text_a, text_b):
    return digest_similarity(
        digest(text_a.encode(), PROSE_RARITY), digest(text_b.encode(), PROSE_RARITY)
    )


def test_rolling_entropies_match_per_window_computation():
    windows = (
        Counter(MIXED_CONTENT[start : start + WINDOW]).values()
        for start in range(len(MIXED_CONTENT) - WINDOW + 1)
    )
    expected = [
        -sum(count / WINDOW * math.log2(count / WINDOW) for count in counts)
        for counts in windows
    ]
    np.testing.assert_allclose(
        window_entropies(MIXED_CONTENT) / ENTROPY_UNIT, expected, atol=0.005
    )


@pytest.mark.parametrize("step", [100, 1 << 14])
def test_feature_positions_match_brute_force_voting(step, monkeypatch):
    monkeypatch.setattr(fingerprints, "WINDOWS_PER_STEP", step)
    entropies = window_entropies(MIXED_CONTENT).tolist()
    votes = Counter()
    rarity = {
        pos: (-PROSE_COUNTS[entropy], entropy)
        for pos, entropy in enumerate(entropies)
        if entropy >= LEAST_ENTROPY
    }
    for start in range(1 - RUN, len(entropies)):
        if candidates := [pos for pos in range(start, start + RUN) if pos in rarity]:
            votes[max(candidates, key=rarity.get)] += 1
    expected = sorted(pos for pos, count in votes.items() if count >= MIN_VOTES)
    assert list(feature_positions(MIXED_CONTENT, PROSE_RARITY)) == expected


def test_entropy_counts_include_all_windows_of_all_rows(cramped_spark):
    documents = with_conflicting_columns(
        create_texts_table(cramped_spark, EDGE_CASE_ROWS), "entropy", "n_windows"
    ).repartition(3)
    expected = _count_entropies(text for _, text in EDGE_CASE_ROWS)
    assert dict(entropy_counts(documents).collect()) == {
        entropy: n for entropy, n in enumerate(expected.tolist()) if n
    }


def test_long_text_similarity_avoids_all_pairs_filter_comparison(monkeypatch):
    chapters = [generate_prose(30_000, seed) for seed in range(8)]
    comparison_sizes = []
    bitwise_count = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda filters: comparison_sizes.append(filters.size) or bitwise_count(filters),
    )
    assert (
        0.5 < _digest_similarity(" ".join(chapters), " ".join(reversed(chapters))) < 1
    )
    assert max(comparison_sizes) <= fingerprints.ANCHORS_PER_FILTER * min(
        comparison_sizes
    )


@pytest.mark.parametrize("n_shared, least_found", [(32, 0.98), (64, 0.999)])
def test_anchors_find_filters_with_common_features(n_shared, least_found):
    hashes = np.random.default_rng(3).random((5000, 2 * 128 - n_shared))
    max_anchors = [
        np.sort(filter_hashes)[:, fingerprints.ANCHORS_PER_FILTER - 1]
        for filter_hashes in (hashes[:, :128], hashes[:, -128:])
    ]
    assert (
        np.mean(hashes[:, 128 - n_shared : 128].min(axis=1) <= np.minimum(*max_anchors))
        >= least_found
    )


@pytest.mark.parametrize("n_words", [100, 1000, 20_000])
def test_similarity_is_proportional_to_overlap(n_words):
    text = generate_prose(n_words, "own")
    other = generate_prose(n_words, "other")
    offsets = [len(text) * quarters // 4 for quarters in range(5)]
    scores = [
        _digest_similarity(text, text[:offset] + other[offset:]) for offset in offsets
    ]
    np.testing.assert_allclose(scores, [0, 0.25, 0.5, 0.75, 1], atol=0.12)
    assert (
        scores[0] < 0.01
        and scores[-1] == 1
        and _digest_similarity(text, text + other)
        == _digest_similarity(text + other, text)
    )


def test_shared_passage_is_detected_regardless_of_offset():
    passage = generate_prose(150, "passage")
    assert (
        _digest_similarity(
            f"{passage} {generate_prose(50, 1)}", f"{generate_prose(47, 2)}, {passage}"
        )
        > 0.6
    )


def test_texts_without_features_match_only_exact_duplicates():
    texts = ["", "short", "shorter", "=" * 500, "-" * 500]
    assert [
        [_digest_similarity(text_a, text_b) for text_b in texts] for text_a in texts
    ] == np.eye(5).tolist()


def test_handles_edge_case_rows_and_conflicting_columns(cramped_spark):
    documents = with_conflicting_columns(
        create_texts_table(cramped_spark, EDGE_CASE_ROWS), "fingerprint", "others"
    )
    fingerprinted = with_fingerprints(documents)
    probe = EDGE_CASE_ROWS[-2][1]
    ranking = EntropyRanking.from_counts(
        _count_entropies(text for _, text in EDGE_CASE_ROWS)
    )
    similarity_columns = {
        "to_probe": likeness("fingerprint", F.lit(digest(probe.encode(), ranking))),
        "to_nothing": likeness("fingerprint", F.lit(None).cast("binary")),
        "compared": compared("text", F.lit(probe), "nothing", rarity=ranking),
    }
    rows = fingerprinted.withColumns(similarity_columns).collect()
    assert (
        fingerprinted.columns == documents.columns
        and "Exchange" not in get_executed_plan(fingerprinted)
    )
    assert [row.to_probe for row in rows] == [0, 0, 0, 0, 0, 1, 1, 0]
    for row in rows:
        assert (
            row.fingerprint
            == row.compared.fingerprint
            == digest((row.text or "").encode(), ranking)
        )
        assert [other.likeness for other in row.compared.others] == [
            row.to_probe,
            not row.text,
        ]
        assert row.to_nothing is None


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(create_texts_table(spark, [])).collect() == []


def test_similarity_matches_set_based_bloom_filter_reference():
    def build_filters(text):
        features = dict.fromkeys(
            text[start : start + WINDOW]
            for start in feature_positions(text, PROSE_RARITY)
        )
        batches = batched(map(xxhash.xxh3_64_intdigest, features), 128)
        return [
            (
                {h >> 11 * i & 2047 for h in batch for i in range(5)},
                set(sorted(batch)[:16]),
            )
            for batch in batches
        ]

    def score_overlap(bits, other_bits):
        chance_overlap = len(bits) * len(other_bits) / 2048
        excess = len(bits & other_bits) - chance_overlap
        return (
            len(bits) * excess / (len(bits) - chance_overlap)
            if excess > 2 + 3 * math.sqrt(chance_overlap)
            else 0
        )

    texts = (
        generate_prose(2000, 1),
        f"{generate_prose(700, 2)} {generate_prose(1200, 1)}",
    )
    left, right = (build_filters(text.encode()) for text in texts)
    comparisons = [
        (*query, candidates)
        for queries, candidates in [(left, right), (right, left)]
        for query in queries
    ]
    anchored_scores = (
        max(
            score_overlap(bits, other_bits) * bool(anchors & other_anchors)
            for other_bits, other_anchors in candidates
        )
        for bits, anchors, candidates in comparisons
    )
    all_pairs_scores = (
        max(score_overlap(bits, other_bits) for other_bits, _ in candidates)
        for bits, _, candidates in comparisons
    )
    n_bits = sum(len(bits) for bits, _ in left + right)
    assert (
        0.2 < _digest_similarity(*texts) == pytest.approx(sum(anchored_scores) / n_bits)
    )
    assert _digest_similarity(*texts) == pytest.approx(sum(all_pairs_scores) / n_bits)


def test_job_fingerprints_every_document(spark, small_dir):
    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ranking = EntropyRanking.from_counts(
        _count_entropies(row["text"] for row in documents)
    )
    expected = {
        row["doc_id"]: digest(row["text"].encode(), ranking) for row in documents
    }
    assert dict(jobs.document_fingerprints(spark, small_dir).collect()) == expected
