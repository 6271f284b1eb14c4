"""Tests for the source divergence audit. All sources and texts are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm import jobs, jobs_sql, source_divergence
from matinee.llm.source_divergence import audit_sources, contingency_tables
from matinee.sources.tables import create_small_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_words,
    get_executed_plan,
    run_corpus_sql,
    with_conflicting_columns,
)

SCHEMA = "lang string, source string, text string"


def _tokenize(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def _compute_term_shares(texts, vocabulary):
    counts = Counter(
        term for text in texts for term in _tokenize(text) if term in vocabulary
    )
    total = counts.total() + 2 * len(vocabulary)
    return counts, {
        term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary
    }


def _rank_items(lang, source, part, scores):
    ranked_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [
        (lang, source, part, item, scores[item], rank)
        for rank, item in enumerate(ranked_items, 1)
    ]


def _brute_force_audit(rows, min_documents):
    sources_by_lang, audit = {}, []
    for lang, source, text in rows:
        sources_by_lang.setdefault(lang or "", {}).setdefault(source or "", []).append(
            text or ""
        )
    for lang, sources in sources_by_lang.items():
        texts = [text for source_texts in sources.values() for text in source_texts]
        doc_frequencies = Counter(
            term for text in texts for term in set(_tokenize(text))
        )
        vocabulary = {
            term for term, count in doc_frequencies.items() if count >= min_documents
        }
        (_, baseline), shares = _compute_term_shares(texts, vocabulary), {
            source: _compute_term_shares(source_texts, vocabulary)
            for source, source_texts in sources.items()
        }
        for source, (counts, p) in shares.items():
            other_shares = {
                other: q for other, (_, q) in shares.items() if other != source
            }
            divergences = {
                other: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in vocabulary)
                for other, q in other_shares.items()
            }
            overrepresented = {
                t: (p[t] - baseline[t]) ** 2 // (p[t] + baseline[t])
                for t in counts
                if p[t] > baseline[t]
            }
            audit += (
                _rank_items(lang, source, "pair", divergences)
                + _rank_items(lang, source, "term", overrepresented)[:10]
            )
    return sorted(audit)


@pytest.fixture(scope="module")
def rows():
    """Return test rows covering skew, ties and empty vocabularies.

    Includes a hot source, two identical sources that tie, a source with no terms, a language whose
    terms are all below the minimum document frequency, and edge-case texts.
    """
    rng = random.Random(1)
    words = [*generate_words(300, "terms"), "Élan", "élan", "カ", "Up", "up"]
    weights = [1 / rank for rank in range(len(words), 0, -1)]
    sources = ["hot"] * 5 + [*"abcdefgé", None]

    def generate_text():
        sampled_words = rng.choices(words, weights, k=rng.randrange(60))
        return "".join(word + rng.choice(" ,7_\n") for word in sampled_words)

    shared_texts = [generate_text() for _ in range(9)]
    return [
        *(
            (rng.choice(["en", "en", "", None]), rng.choice(sources), generate_text())
            for _ in range(400)
        ),
        *(
            ("en", source, text)
            for source, text in product(["twin", "Twin"], shared_texts)
        ),
        *(("en", "odd", text) for _, text in EDGE_CASE_ROWS),
        ("en", "digits", "12 34"),
        *(("xx", source, f"only{source}") for source in "ab"),
    ]


@pytest.mark.parametrize("terms_per_block, sources_per_panel", [(8192, 32), (40, 3)])
def test_audit_matches_brute_force(spark, rows, terms_per_block, sources_per_panel):
    documents = with_conflicting_columns(
        create_small_table(spark, rows, SCHEMA),
        "term",
        "n",
        "share",
        "value",
        "rank",
        "part",
    )
    audit = audit_sources(
        documents,
        4,
        terms_per_block=terms_per_block,
        sources_per_panel=sources_per_panel,
    )
    assert sorted(audit.collect()) == _brute_force_audit(rows, 4)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin", get_executed_plan(audit)
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)], [("en", "a", ""), ("en", "b", None)]]
)
def test_handles_input_without_terms(spark, rows):
    assert sorted(
        audit_sources(create_small_table(spark, rows, SCHEMA)).collect()
    ) == _brute_force_audit(rows, 10)


def test_contingency_tables_count_all_level_pairs_per_term():
    levels = np.random.default_rng(2).zipf(1.3, (3000, 4)).clip(
        max=10**6
    ) * 4 + np.arange(4)
    actual = Counter()
    for left_levels, right_levels, counts in contingency_tables(levels):
        actual.update(
            dict(zip(zip(left_levels.tolist(), right_levels.tolist()), counts.tolist()))
        )
    assert actual == Counter(
        pair for row in levels.tolist() for pair in product(row, row)
    )


def test_smoothed_share_is_exact_when_product_exceeds_64_bits(spark):
    n = 7 * 10**12 + 1
    total = 2 * 10**13 + 3
    n_terms = 10**9
    counts_df = spark.range(1).withColumns(
        {"n": F.lit(n), "total": F.lit(total), "n_terms": F.lit(n_terms).cast("bigint")}
    )
    share = counts_df.select(source_divergence._smoothed_share("n", "total")).first()[0]
    assert share == 1 + 10**9 * (n + 2) // (total + 2 * n_terms)


def test_report_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(small_dir, jobs_sql.SOURCE_DIVERGENCE_REPORT)
    assert_same_rows(jobs.source_divergence_report(spark, small_dir), expected)
