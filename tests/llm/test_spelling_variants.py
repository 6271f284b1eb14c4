"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from matinee.llm import jobs, jobs_sql
from matinee.llm.position_index import PositionIndex
from matinee.llm.spelling_variants import count_words, group_variants
from matinee.sources.tables import create_small_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    create_texts_table,
    with_conflicting_columns,
)

COUNTS_SCHEMA = "word string, n bigint"


def _is_one_edit_apart(word_a, word_b):
    shorter, longer = sorted([word_a, word_b], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(counts):
    parents, n_neighbors = {}, {}
    for word, n in counts.items():
        neighbors = sorted(
            (-counts[other], other)
            for other in counts
            if _is_one_edit_apart(word, other)
        )
        n_neighbors[word], parents[word] = len(neighbors), (
            neighbors[0][1] if neighbors and -neighbors[0][0] >= 10 * n else None
        )

    def find_root(word):
        return word if parents[word] is None else find_root(parents[word])

    return [
        (w, parents[w], find_root(w), counts[w], n_neighbors[w], counts.get(parents[w]))
        for w in sorted(counts)
    ]


def test_index_finds_exactly_the_words_at_edit_distance_one():
    words = [
        "".join(letters)
        for length in (4, 5)
        for letters in product("abé", repeat=length)
    ]
    random.Random(3).shuffle(words)
    search_bounds = (
        np.full(len(words), 0),
        np.full(len(words), len(words)),
        np.full(len(words), 5),
    )
    for word, n_neighbors, first_neighbor in zip(
        words, *PositionIndex(words, 4).near_words(*search_bounds)
    ):
        neighbors = [
            i
            for i, other in enumerate(words)
            if _is_one_edit_apart(word, other) and len(word + other) < 10
        ]
        assert (n_neighbors, first_neighbor) == (len(neighbors), neighbors[0])


@pytest.mark.parametrize("cell_words", [4096, 5])
def test_group_variants_matches_brute_force(spark, cell_words):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abÿ🎬", k=rng.randrange(7))) for _ in range(900)]
    words = [
        rng.choice([stem, stem, f"prefixed{stem}", f"{stem}suffixed"]) for stem in stems
    ]
    counts = {word: rng.choice([1, 2, 10, 19, 20, 100, 1000, 10**4]) for word in words}
    counts |= {"x" * (20 + i): 10**i for i in range(19)} | {
        "long" * 700: 30,
        "long" * 700 + "s": 3,
    }
    grouped = group_variants(
        create_small_table(spark, list(counts.items()), COUNTS_SCHEMA),
        cell_words=cell_words,
    )
    assert sorted(grouped.collect()) == brute_force_variants(counts)


def test_count_words_extracts_maximal_runs_of_latin_letters(spark):
    texts = [
        "Spelling SPELLING, spelling's Élégante élégante élégante short short",
        "a×b÷cde a×b÷cde catŠlogue",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts), *[(9, "z" * 50_000)] * 2]
    counts = count_words(
        with_conflicting_columns(create_texts_table(spark, rows), "word", "n", "run")
    )
    assert dict(counts.collect()) == {
        "spelling": 3,
        "élégante": 2,
        "a×b÷cde": 2,
        "z" * 50_000: 2,
    }


def test_handles_edge_case_counts_and_conflicting_columns(spark):
    rows = [
        ("colour", 15),
        ("colour", 15),
        ("color", 3),
        ("colours", None),
        ("colout", 0),
        (None, 50),
    ]
    grouped = group_variants(
        with_conflicting_columns(
            create_small_table(spark, rows, COUNTS_SCHEMA), "form", "root", "length"
        )
    )
    assert sorted(grouped.collect()) == brute_force_variants(
        Counter(colour=30, color=3)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    grouped = group_variants(count_words(create_texts_table(spark, rows)))
    assert (
        grouped.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and grouped.isEmpty()
    )


def test_report_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, jobs_sql.SPELLING_VARIANT_REPORT)
    assert_same_rows(jobs.spelling_variant_report(spark, medium_dir), expected)
