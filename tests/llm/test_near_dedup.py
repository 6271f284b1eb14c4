import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import jobs, jobs_sql, near_dedup
from matinee.llm.chosen_path import LEVELS_PER_PASS, ChosenPathForest
from matinee.llm.components import EDGE_SCHEMA, connected_components
from matinee.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from matinee.llm.shingles import intersection_sizes, minhash_signature, shingle_set
from matinee.sources.tables import create_small_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_words,
    generate_prose,
    run_corpus_sql,
    create_texts_table,
    with_conflicting_columns,
)


def _shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def _connected_components(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def _assert_matches_brute_force(groups, rows, threshold_percent):
    shingle_sets = [(doc_id, _shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    component_ids = _connected_components([doc_id for doc_id, _ in rows], edges)
    expected = Counter(
        (doc_id, len(shingles), component_ids[doc_id], doc_id == component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )
    assert Counter(map(tuple, groups.collect())) == expected


def _apply_random_edits(words, n_edits, rng):
    edit_positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_report_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, jobs_sql.NEAR_DUPLICATE_REPORT)
    assert_same_rows(jobs.near_duplicate_report(spark, medium_dir), expected)


def test_handles_dense_clusters_chains_and_shared_passages_with_small_blocks(
    cramped_spark,
):
    rng = random.Random(4)
    base_words = generate_words(150, "crowd")
    chain_words = generate_words(600, "chain")
    cluster = [
        _apply_random_edits(base_words, n_edits, rng)
        for n_edits in [0] * 30 + [1, 2] * 60 + [3, 4, 6] * 15
    ]
    near_duplicates = [f"{text} more" for text in cluster[-20:]]
    chain = [" ".join(chain_words[start : start + 120]) for start in range(0, 400, 8)]
    shared_passage_texts = [
        f"{generate_prose(60, 'passage')} {generate_prose(25, i // 2)} {i}"
        for i in range(120)
    ]
    texts = cluster + near_duplicates + chain + shared_passage_texts
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    config = NearDuplicateConfig(0.85, block_documents=40)
    _assert_matches_brute_force(
        near_duplicate_groups(create_texts_table(cramped_spark, rows), config), rows, 85
    )


def test_templated_texts_just_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    templated_texts = [
        f"{generate_prose(164, 'template')} {generate_prose(20, seed)}"
        for seed in range(400)
    ]
    rows = list(
        enumerate(
            [
                *templated_texts,
                f"{templated_texts[7]} more",
                f"{templated_texts[300]} more",
            ]
        )
    )
    candidate_counts = []
    original_confirmed = near_dedup._confirmed
    monkeypatch.setattr(
        near_dedup,
        "_confirmed",
        lambda *args: candidate_counts.append(args[0].count())
        or original_confirmed(*args),
    )
    config = NearDuplicateConfig(0.85, block_documents=40)
    _assert_matches_brute_force(
        near_duplicate_groups(create_texts_table(spark, rows), config), rows, 85
    )
    assert len(rows) / 2 < sum(candidate_counts) < 1.5 * len(rows)


def test_handles_edge_case_rows_threshold_boundary_and_conflicting_columns(spark):
    at_threshold = generate_words(24, "tie")
    below_threshold = generate_words(23, "miss")
    rows = [
        *EDGE_CASE_ROWS,
        (7, None),
        (8, f"{EDGE_CASE_ROWS[3][1]} more"),
        (9, EDGE_CASE_ROWS[-1][1]),
        (6, "two words"),
    ]
    rows += [
        (10, "TWO\x0bwords "),
        (11, "words two"),
        (12, "two\xa0words"),
        (13, "élan カ 🎬 \0 Жара"),
    ]
    rows += [
        (2**62, " ".join(at_threshold)),
        (21, " ".join(at_threshold[3:])),
        (22, " ".join(below_threshold)),
        (23, " ".join(below_threshold[3:])),
    ]
    documents = with_conflicting_columns(
        create_texts_table(spark, rows),
        "kept",
        "component_id",
        "cluster",
        "signature",
        "sketch",
    )
    _assert_matches_brute_force(
        near_duplicate_groups(documents, NearDuplicateConfig(0.85)), rows, 85
    )
    deduplicated = drop_near_duplicates(documents, NearDuplicateConfig(0.85))
    assert deduplicated.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [*range(1, 8), 6, None, 9, 11, 12, 13, 21, 22, 23]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_texts_table(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_forest_meets_target_recall_for_pairs_exactly_at_threshold(threshold):
    forest = ChosenPathForest(threshold)
    n_pairs = 3000
    n_unshared = round(100 * (1 - threshold))
    shingle_hashes = np.random.default_rng(5).integers(
        2**64, size=(n_pairs, 200), dtype=np.uint64
    )
    signatures = np.array(
        [
            minhash_signature(shingles)
            for union in shingle_hashes
            for shingles in (union[n_unshared:], union[:-n_unshared])
        ]
    )
    sketches = {
        "doc_id": np.arange(2 * n_pairs),
        "signature": [signature.tobytes() for signature in signatures],
    }
    (assignments,) = forest.leave_roots([pa.record_batch(sketches)])
    node_pair_counts = Counter(
        (node, doc_id // 2)
        for node, doc_id in set(zip(*assignments.to_pydict().values()))
    )
    is_similar = (signatures[::2] == signatures[1::2]).mean(
        axis=1
    ) >= forest.least_agreement
    assert (
        len(
            {
                pair
                for (_, pair), count in node_pair_counts.items()
                if count == 2 and is_similar[pair]
            }
        )
        >= forest.recall * n_pairs
    )


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_deep_trees_meet_target_recall(threshold):
    forest = ChosenPathForest(threshold)
    n_pairs = 20_000
    n_unshared = round(100 * (1 - threshold))
    shingle_hashes = np.random.default_rng(5).integers(
        2**64, size=(n_pairs, 200), dtype=np.uint64
    )
    signatures = np.array(
        [
            minhash_signature(shingles)
            for union in shingle_hashes
            for shingles in (union[n_unshared:], union[:-n_unshared])
        ]
    )
    has_collided = np.zeros(n_pairs, bool)
    rng = np.random.default_rng(6)
    for _ in range(forest.n_trees):
        rows = np.flatnonzero(~has_collided.repeat(2))
        nodes = rng.integers(2**63, size=n_pairs)[rows // 2]
        for _ in range(forest.sure_levels // LEVELS_PER_PASS):
            rows, nodes = forest._descend(signatures, rows, nodes)
            _, inverse, node_sizes = np.unique(
                nodes, return_inverse=True, return_counts=True
            )
            rows = rows[node_sizes[inverse] > 1]
            nodes = nodes[node_sizes[inverse] > 1]
        has_collided[rows // 2] = True
    is_similar = (signatures[::2] == signatures[1::2]).mean(
        axis=1
    ) >= forest.least_agreement
    n_missed = np.sum(~(has_collided & is_similar))
    n_expected = n_pairs * forest.miss_chance(forest.n_trees)
    assert (
        n_expected <= (1 - forest.recall) * n_pairs
        and abs(n_missed - n_expected) <= 3 * n_expected**0.5
    )


def test_unattainable_recall_raises_value_error():
    with pytest.raises(ValueError, match="cannot give"):
        list(ChosenPathForest(0.8, recall=1 - 1e-9).leave_roots([]))


def test_intersection_sizes_are_exact_for_long_texts():
    words = generate_words(9000, "overlap")
    texts = [
        " ".join(words[start:stop])
        for start, stop in [(0, 9000), (100, 7000), (6000, 9000), (3, 6), (0, 0)]
    ]
    expected = [
        [len(_shingles(text_a) & _shingles(text_b)) for text_b in texts]
        for text_a in texts
    ]
    assert (
        intersection_sizes([shingle_set(text.encode()) for text in texts]).tolist()
        == expected
    )


def test_connected_components_handles_long_path_star_and_self_loop(cramped_spark):
    path = random.Random(6).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(400, 800)),
        (1000, 1000),
        (900, 400),
    ]
    component_ids = _connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_table(cramped_spark, edges, EDGE_SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, root) for doc_id, root in component_ids.items() if doc_id != root
    )
