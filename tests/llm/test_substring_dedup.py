"""Tests for substring deduplication. All texts and their duplicates are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import jobs, jobs_sql, substring_dedup
from matinee.llm.substring_dedup import (
    BROADCAST_WORDS,
    SHARD_WORDS,
    remove_repeated_spans,
)
from matinee.llm.suffix_automaton import SuffixAutomaton
from matinee.sources.scratch import temporary_scratch
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_words,
    generate_prose,
    run_corpus_sql,
    create_texts_table,
    with_conflicting_columns,
)
from tests.settings import with_settings

PASSAGES = st.lists(
    st.tuples(st.integers(-2, 4), st.text("abc", min_size=1, max_size=25)),
    min_size=1,
    max_size=6,
)
LAYOUTS = {
    "one_automaton": {},
    "several_broadcast": {SHARD_WORDS.setting: 3000},
    "tiles": {
        SHARD_WORDS.setting: 3000,
        BROADCAST_WORDS.setting: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
}


def _brute_force_dedup(rows, length):
    tokenized = [
        (doc_id, [word.decode() for word in (text or "").encode().split()])
        for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - length + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + length]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - length + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + length])] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed), frozenset(removed)


def _assert_matches_brute_force(documents, rows, length=13):
    cleaned = remove_repeated_spans(documents, length).collect()
    removed_positions = (
        frozenset(pos for span in row.removed_spans for pos in range(*span))
        for row in cleaned
    )
    actual = [
        (row.doc_id, row.text, row.n_words, row.n_removed, positions)
        for row, positions in zip(cleaned, removed_positions)
    ]
    assert Counter(actual) == Counter(_brute_force_dedup(rows, length))
    assert all(
        a.stop < b.start
        for row in cleaned
        for a, b in zip(row.removed_spans, row.removed_spans[1:])
    )
    return cleaned


def _generate_overlapping_texts():
    """Generate texts with overlapping spans, plus one passage common to a third of them.

    Span lengths range from below the minimum match length to far above it.
    """
    rng, common, texts = (
        random.Random(5),
        generate_words(20, "common"),
        [generate_words(700, "first")],
    )
    for i in range(240):
        words = generate_words(rng.randrange(30), i) + (common if i % 3 == 0 else [])
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(source := rng.choice(texts)) + 1)
            words += source[
                start : start + rng.choice([7, 12, 13, 14, 30, 400])
            ] + generate_words(i % 3, words)
        texts.append(words)
    texts += [texts[0]] * 40
    ids = rng.sample(range(-100, 2**40), len(texts))
    return [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in zip(ids, texts)
    ]


@settings(deadline=None, database=None)
@given(PASSAGES, PASSAGES)
def test_matching_statistics_match_brute_force(reference, queries):
    def to_table(rows):
        return pa.table(
            {
                "doc_id": [row[0] for row in rows],
                "passage": [" ".join(row[1]).encode() for row in rows],
            }
        )

    def longest_suffix_match(doc_id, text):
        earlier = [
            passage for reference_id, passage in reference if reference_id < doc_id
        ]
        return max(
            (
                len(text) - start
                for start in range(len(text))
                if any(text[start:] in passage for passage in earlier)
            ),
            default=0,
        )

    automaton = SuffixAutomaton.build(to_table(reference))
    query_table = to_table(queries)
    expected = [
        longest_suffix_match(doc_id, text[: end + 1])
        for doc_id, text in queries
        for end in range(len(text))
    ]
    assert (
        automaton.matching_statistics(
            query_table["passage"], query_table["doc_id"]
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_span_removal_matches_brute_force(spark, layout):
    rows = _generate_overlapping_texts()
    _assert_matches_brute_force(
        create_texts_table(with_settings(spark, LAYOUTS[layout]), rows), rows
    )


@pytest.mark.parametrize(
    "rows_per_sampled_row",
    [2, 10**6],
    ids=["spotted_in_the_sample", "found_by_counting"],
)
def test_hot_key_handling_misses_no_duplicates(
    spark, monkeypatch, rows_per_sampled_row
):
    for name, value in {
        "FEW_PLACES": 3,
        "MANY_PLACES": 20,
        "ROWS_PER_SAMPLED_ROW": rows_per_sampled_row,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    rows = _generate_overlapping_texts()
    _assert_matches_brute_force(
        create_texts_table(with_settings(spark, LAYOUTS["tiles"]), rows), rows
    )


def test_frequent_duplicates_are_resolved_by_broadcast_shard_without_tile_routing(
    spark, monkeypatch
):
    calls = []
    original_stream = substring_dedup._stream_through_tiles
    monkeypatch.setattr(substring_dedup, "MANY_PLACES", 50)
    monkeypatch.setattr(
        substring_dedup,
        "_stream_through_tiles",
        lambda *args: calls.append(args) or original_stream(*args),
    )
    rows = [
        (
            doc_id,
            generate_prose(400, "copied") if doc_id % 3 else generate_prose(30, doc_id),
        )
        for doc_id in range(300)
    ]
    with temporary_scratch(spark):
        substring_dedup._find_repeated_spans(
            create_texts_table(with_settings(spark, LAYOUTS["tiles"]), rows), 13
        )
        assert calls[0][1].select("doc_id").distinct().collect() == [(1,)]
    _assert_matches_brute_force(create_texts_table(spark, rows), rows)


@pytest.mark.parametrize("length", [1, 2, 9])
def test_custom_match_lengths_with_two_word_vocabulary(spark, length):
    rng = random.Random(length)
    rows = [
        (i // 2, " ".join(rng.choices(["Up", "up"], k=rng.randrange(40))))
        for i in range(60)
    ]
    _assert_matches_brute_force(create_texts_table(spark, rows), rows, length)


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    extra_rows = [
        (7, " ".join(EDGE_CASE_ROWS[3][1].split()[100:90_000])),
        (8, generate_prose(30, "nameless")),
        (None, generate_prose(30, "twice")),
    ]
    rows = [*EDGE_CASE_ROWS, *extra_rows, *[(9, generate_prose(35, "twice"))] * 2]
    cleaned = _assert_matches_brute_force(
        with_conflicting_columns(
            create_texts_table(spark, rows), "n_words", "spans", "row", "text_hash"
        ),
        rows,
    )
    assert {(row["dotted.name"], row.spans, row.row) for row in cleaned} == {
        ("mine",) * 3
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_prose(50, 1)), (2, generate_prose(50, 2))]]
)
def test_handles_tables_without_duplicates(spark, rows):
    _assert_matches_brute_force(create_texts_table(spark, rows), rows)


def test_repeated_span_report_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, jobs_sql.REPEATED_SPAN_REPORT)
    assert_same_rows(jobs.repeated_span_report(spark, medium_dir), expected)
