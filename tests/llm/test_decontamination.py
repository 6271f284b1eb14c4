"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow.parquet as pq
import pytest

from matinee.llm import decontamination, jobs
from matinee.llm.bm25 import PASS_MARK, InvertedIndex, bm25_weights
from matinee.llm.decontamination import (
    INDEX_BYTES,
    drop_contaminated,
    find_contamination,
    split_questions_and_answers,
)
from matinee.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_words,
    get_executed_plan,
    generate_prose,
    create_texts_table,
    with_conflicting_columns,
)
from tests.settings import with_settings

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = generate_prose(20, "question") + "?"
ANSWER = generate_prose(14, "answer") + "."


def _generate_skewed_words(count, rng):
    return [f"w{int(rng.paretovariate(0.35)) % 3000}" for _ in range(count)]


def _detect_leaks(spark, texts, items):
    flagged = find_contamination(
        create_texts_table(spark, list(enumerate(texts))),
        create_small_table(spark, items, ITEMS_SCHEMA),
    )
    return [list(map(tuple, row.leaks)) for row in sorted(flagged.collect())]


def test_bm25_weights_match_hand_computed_values():
    items = [[b"a", b"a", b"b"], [b"b"]]
    first, second = bm25_weights(items, Counter({b"a": 1, b"b": 2}))
    assert first[b"a"] == pytest.approx(
        math.log(2) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    )
    assert second[b"b"] == pytest.approx(
        math.log(1.2) * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 2))
    )


@pytest.mark.parametrize("share", [0.1, 0.3, 0.6])
def test_wand_retrieval_matches_exhaustive_scoring(share):
    rng = random.Random(7)
    items = [
        [word.encode() for word in _generate_skewed_words(rng.randrange(3, 30), rng)]
        for _ in range(300)
    ]
    weights = list(
        bm25_weights(items, Counter(term for item in items for term in set(item)))
    )
    thresholds = [share * sum(item.values()) for item in weights]
    queries = [
        [word.encode() for word in _generate_skewed_words(25, rng)]
        + rng.choice(items)[:9]
        for _ in range(200)
    ]
    expected = [
        (query_id, item_id)
        for query_id, query in enumerate(queries)
        for item_id, (term_weights, threshold) in enumerate(zip(weights, thresholds))
        if sum(
            math.ceil(PASS_MARK * term_weights[term] / threshold)
            for term in term_weights.keys() & query
        )
        >= PASS_MARK
    ]
    index = InvertedIndex.build(weights, thresholds)
    query_term_pairs = [
        (n, index.term_ids[term])
        for n, query in enumerate(queries)
        for term in query
        if term in index.term_ids
    ]
    assert (
        sorted(index.search(*np.array(query_term_pairs).T)) == expected
        and len(expected) > 50
    )


def test_detects_13_gram_overlap_at_any_offset_even_with_only_common_words(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_QUERIES", 50)
    rng = random.Random(8)
    items = [_generate_skewed_words(60, rng) for _ in range(199)] + [
        rng.choices(["w1", "w2", "w3"], k=60)
    ]
    ngrams = [words[item_id % 47 :][:13] for item_id, words in enumerate(items)]
    texts = [
        " ".join(generate_words(n % 41, n) + ngram + generate_words(n % 3, -n))
        for n, ngram in enumerate(ngrams)
    ]
    actual = _detect_leaks(
        spark,
        texts,
        [(item_id, " ".join(words), None) for item_id, words in enumerate(items)],
    )
    assert all(
        item_id in [leak[0] for leak in leaks] for item_id, leaks in enumerate(actual)
    )


def test_verification_scores_question_and_answer_separately_and_ignores_incidental_overlap(
    spark,
):
    words = f"{QUESTION} {ANSWER}".split()
    short_item = ("Which café opens first on Sundays?", "The Blue Heron")
    expected_by_text = {
        f"{generate_prose(50, 1)} {QUESTION}\n{ANSWER} {generate_prose(50, 2)}": [
            (1, 34, 1.0, 1.0)
        ],
        "“" + " — ".join(words).upper() + "”": [(1, 34, 1.0, 1.0)],
        " ".join([*words[:9], "edited", *words[10:]]): [(1, 33, 0.95, 1.0)],
        f"{QUESTION} {generate_prose(5000, 3)} {ANSWER}": [(1, 34, 1.0, 1.0)],
        QUESTION: [(1, 20, 1.0, 0.0)],
        f"{ANSWER} WHICH CAFÉ opens first on Sundays: the blue heron": [
            (1, 14, 0.0, 1.0),
            (2, 9, 1.0, 1.0),
        ],
        f"{short_item[0]} Nobody knows.": [],
        " ".join(words[:12]): [],
        " ".join(words[::-1]): [],
    }
    assert _detect_leaks(
        spark, expected_by_text, [(1, QUESTION, ANSWER), (2, *short_item)]
    ) == list(expected_by_text.values())


def test_handles_edge_case_documents_items_and_conflicting_columns(cramped_spark):
    items = [
        (1, QUESTION, None),
        (1, QUESTION, None),
        (None, "", ANSWER),
        (2, None, None),
        (3, "élan", "カ"),
    ]
    items = with_conflicting_columns(
        create_small_table(cramped_spark, items, ITEMS_SCHEMA), "text"
    )
    rows = [*EDGE_CASE_ROWS, (7, f"{EDGE_CASE_ROWS[3][1]} {QUESTION}"), (None, ANSWER)]
    documents = with_conflicting_columns(
        create_texts_table(cramped_spark, rows), "leaks", "contaminated", "item_id"
    )
    flagged = find_contamination(documents, items)
    actual = [
        (row.doc_id, list(map(tuple, row.leaks)))
        for row in flagged.where("contaminated").collect()
    ]
    assert actual == [
        (7, [(1, 20, 1.0, None)]),
        (None, [(None, 14, None, 1.0)]),
    ] and "Exchange" not in get_executed_plan(flagged)
    assert drop_contaminated(documents, items).collect() == documents.collect()[:-2]


def test_benchmark_exceeding_index_size_limit_is_searched_in_shards(spark):
    items = [
        (item_id, generate_prose(15, item_id), generate_prose(5, -item_id))
        for item_id in range(12)
    ]
    texts = [f"{items[n][1]} {items[n + 1][1]}" for n in range(11)]
    actual = _detect_leaks(
        with_settings(spark, {INDEX_BYTES.setting: 600}), texts, items
    )
    assert [[leak[0] for leak in leaks] for leaks in actual] == [
        [n, n + 1] for n in range(11)
    ]


def _brute_force_leaks(text, items):
    """Yield the leaks in ``text`` by applying the contamination rule to every item, without an index."""
    for item_id, *parts in items:
        question, answer = (part.split() for part in parts)
        words = question + answer
        starts = [
            start
            for start in range(len(words) - 3)
            if f" {' '.join(words[start : start + 4])} " in f" {text} "
        ]
        matched_positions = {start + offset for start in starts for offset in range(4)}
        n_question_matches = sum(
            position < len(question) for position in matched_positions
        )
        counts = [
            (n_question_matches, len(question)),
            (len(matched_positions) - n_question_matches, len(answer)),
        ]
        if matched_positions and (
            len(matched_positions) >= 13
            or all(5 * count >= 3 * size for count, size in counts)
        ):
            yield item_id, len(matched_positions), *(
                count / size if size else None for count, size in counts
            )


@pytest.mark.parametrize("index_bytes", [1 << 20, 2500], ids=["one_index", "several"])
def test_fragmented_partial_and_short_leaks_match_brute_force(spark, index_bytes):
    rng = random.Random(9)
    sizes = [
        (rng.choice([1, 3, 6, 9, 20]), rng.choice([0, 1, 3, 12])) for _ in range(150)
    ]
    items = [
        (item_id, *(" ".join(_generate_skewed_words(n, rng)) for n in size))
        for item_id, size in enumerate(sizes)
    ]

    def sample_noisy_fragments(words):
        for position in rng.choices(range(len(words)), k=rng.randrange(1, 7)):
            yield words[max(position - 2, 0) :][
                : rng.choice([4, 7, 8])
            ] + _generate_skewed_words(rng.randrange(70), rng)

    texts = [
        " ".join(chain(*sample_noisy_fragments(f"{question} {answer}".split())))
        for _, question, answer in items * 3
    ]
    expected = [list(_brute_force_leaks(text, items)) for text in texts * 2]
    assert (
        _detect_leaks(
            with_settings(spark, {INDEX_BYTES.setting: index_bytes}), texts * 2, items
        )
        == expected
    )
    assert 0.3 < np.mean(list(map(bool, expected))) < 0.9


def test_logs_count_of_items_below_min_length(spark, caplog):
    items = create_small_table(
        spark,
        [(1, "one two", "three"), (2, "one two three", "four five")],
        ITEMS_SCHEMA,
    )
    documents = create_texts_table(spark, [(1, "one two three four five")])
    assert (
        find_contamination(documents, items).first().contaminated
        and "1 of 2 benchmark items" in caplog.text
    )
    assert (
        drop_contaminated(documents, items, min_item_words=6).count()
        and "2 of 2 benchmark items" in caplog.text
    )


def test_empty_tables(spark):
    assert _detect_leaks(spark, [QUESTION, None], []) == [[], []]
    assert _detect_leaks(spark, [], [(1, QUESTION, ANSWER)]) == []


def test_splits_item_text_at_last_question_mark_or_sentence_boundary(spark):
    expected = [
        ("One. Why? How?", " So. There."),
        ("One. Two.", "\nThree."),
        ("Just 3.5 words?", ""),
        ("", ""),
    ]
    rows = [
        (item_id, question + answer or None)
        for item_id, (question, answer) in enumerate(expected)
    ]
    items = split_questions_and_answers(
        create_small_table(spark, rows, "item_id bigint, text string")
    )
    assert [row[1:] for row in items.collect()] == expected


def test_report_flags_documents_with_13_gram_overlap(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: not benchmark_ngrams.isdisjoint(extract_ngrams(row["text"]))
        for row in documents
    }
    assert {
        row.doc_id: row.contaminated
        for row in jobs.contamination_report(spark, medium_dir).collect()
    } == expected
    assert any(expected.values())
