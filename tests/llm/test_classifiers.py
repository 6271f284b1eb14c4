"""Tests for the quality and toxicity classifiers. All junk text, insults and obfuscations are synthetic."""

import os
import random
import zlib
from fnmatch import fnmatch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.llm import jobs, quality
from matinee.llm.examples import sample_labelled_texts
from matinee.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    isotonic_regression,
)
from matinee.llm.toxicity import LexiconMatcher, ToxicityModel, fit_toxicity_model
from matinee.sources.tables import create_small_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_words,
    get_executed_plan,
    generate_prose,
    create_texts_table,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "text string, label int"
JOBS = [
    (jobs.quality_scores, "quality", 4, 2, 0.7),
    (jobs.toxicity_scores, "toxic", 5, 0, 0.5),
]


def _make_labelled_examples(seeds):
    """Return balanced examples: prose labelled 1, and pipe-delimited, all-caps or repetitive text labelled 0."""
    rows = []
    for seed in seeds:
        words = generate_words(20 + seed * 7 % 300, seed)
        junk = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:3] * len(words)),
        ]
        rows += [(" ".join(words), 1), (junk[seed % 3], 0)]
    return rows


def _predict_labels(spark, model, texts):
    return [
        row.predicted
        for row in model.classify(
            create_texts_table(spark, list(enumerate(texts)))
        ).collect()
    ]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=2)(points)
    kernel = np.exp(-np.square((points[:, None] - points) / bandwidths).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(3)
    totals = rng.integers(1, 9, 25)
    positives = rng.binomial(totals, np.linspace(0.1, 0.9, 25))
    expected = [
        max(
            min(
                positives[start:end].sum() / totals[start:end].sum()
                for end in range(i + 1, 26)
            )
            for start in range(i + 1)
        )
        for i in range(25)
    ]
    np.testing.assert_allclose(isotonic_regression(positives, totals), expected)


def test_distributed_fit_matches_dense_ridge_and_classifies_unseen_examples(
    cramped_spark, monkeypatch
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 30)
    rows = _make_labelled_examples(range(60))
    unseen = _make_labelled_examples(range(100, 130))
    model = fit_quality_model(
        create_small_table(cramped_spark, rows, EXAMPLES_SCHEMA).repartition(4),
        n_features=200,
        ridge=0.1,
    )
    features = model.features(
        np.array([document_statistics(text.encode()) for text, _ in rows])
    )
    targets = np.array([label for _, label in rows]) - 0.5
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(200), features.T @ targets
    )
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-9)
    assert _predict_labels(cramped_spark, model, [text for text, _ in unseen]) == [
        label for _, label in unseen
    ]


def test_scores_match_leave_one_out_calibration(spark):
    rows = [
        (text, label ^ (i % 7 == 0))
        for i, (text, label) in enumerate(_make_labelled_examples(range(25)))
    ]
    model = fit_quality_model(
        create_small_table(spark, rows, EXAMPLES_SCHEMA), n_features=60, ridge=0.1
    )
    features = model.features(
        np.array([document_statistics(text.encode()) for text, _ in rows])
    )
    labels = np.array([label for _, label in rows])

    def fit_ridge(train_index):
        train_features = features[train_index]
        return np.linalg.solve(
            train_features.T @ train_features + 0.1 * np.eye(60),
            train_features.T @ (labels[train_index] - labels.mean()),
        )

    loo_scores = [
        vector @ fit_ridge(np.arange(len(rows)) != i)
        for i, vector in enumerate(features)
    ]
    bin_scores, bin_indices = np.unique(np.round(loo_scores, 3), return_inverse=True)
    probabilities = isotonic_regression(
        np.bincount(bin_indices, labels).astype(int), np.bincount(bin_indices)
    )
    scores = (
        model.classify(create_small_table(spark, rows, EXAMPLES_SCHEMA))
        .toPandas()
        .score
    )
    np.testing.assert_allclose(
        scores,
        np.interp(features @ fit_ridge(slice(None)), bin_scores, probabilities),
        atol=1e-6,
    )
    assert (
        model.classify(
            create_small_table(spark, rows[1:2], EXAMPLES_SCHEMA), threshold=scores[1]
        )
        .first()
        .predicted
        == 1
    )


@pytest.mark.parametrize(
    "text, n_matches",
    [
        ("You IDIOT, you 1d10t, you іdіоt, you ｉｄｉｏｔ, you id​i̶ot, you id!ot!", 6),
        ("idiot idiot", 2),
        ("idiotic, unidiot, 1d 10t", 0),
        ("an idiot-proof plan by an idiot", 1),
        ("go to\nhell", 1),
        ("room 455 costs $455, you a55", 1),
        ("zork zorks zorking", 2),
        ("you idiot!Go away", 1),
        ("@idiot, you @ss", 2),
        ("@1d!ot", 1),
        ("you ídiot", 1),
        ("You idiot. Proof is here", 1),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings_or_exceptions(text, n_matches):
    lexicon = {"idiot": 1.0, "go to hell": 1.0, "ass": 1.0, "zork*": 0.5, "zorks": 1.0}
    assert LexiconMatcher(lexicon, ["idiot proof"]).measure(text)[1] == n_matches


def test_obfuscated_text_matches_brute_force_scan_of_plain_text():
    rng = random.Random(3)
    lexicon = {"idiot": 1.0, "go to hell": 0.75, "hell": 0.25, "zork*": 0.5}
    matcher = LexiconMatcher(lexicon, ["idiot card"])
    obfuscations = {"i": "iIí1і", "o": "oO0ö\u200bо", "e": "e3éе"}
    for _ in range(300):
        phrases = ["idiot", "card", "go to", "hell", "zorky", "idiots", "hello"]
        sentences = [
            " ".join(rng.choices(phrases, k=rng.randrange(1, 7))).split()
            for _ in range(3)
        ]
        weights = [
            weight
            for words in sentences
            for start in range(len(words))
            for term, weight in lexicon.items()
            if fnmatch(" ".join(words[start : start + len(term.split())]), term)
            and words[start : start + 2] != ["idiot", "card"]
        ]
        plain_text = "".join(
            " ".join(words) + rng.choice([". ", "? ", "!\n"]) for words in sentences
        )
        text = "".join(
            rng.choice(obfuscations.get(char, char)).replace("\u200b", "\u200bo")
            for char in plain_text
        )
        n_words = sum(map(len, sentences))
        assert matcher.measure(text) == (
            n_words,
            len(weights),
            pytest.approx(sum(weights) / (n_words + 25) ** 0.5),
        )


def test_toxicity_threshold_is_inclusive(spark):
    assert ToxicityModel(intercept=0).classify(
        create_texts_table(spark, [(1, "calm")])
    ).first()[-2:] == (0.5, 1)


def test_term_weights_are_summed_and_normalised_by_length():
    matcher = LexiconMatcher({"zork*": 0.5, "zorks": 1.0}, [])
    assert matcher.measure(f"zorks zorking {generate_prose(9, 1)}") == (
        11,
        2,
        pytest.approx(1.5 / 6),
    )
    assert matcher.measure(f"zorks zorking {generate_prose(73, 1)}") == (
        75,
        2,
        pytest.approx(1.5 / 10),
    )
    assert LexiconMatcher({}, []).measure("zorks") == (1, 0, 0)


def test_words_and_stems_are_learned_from_labels(spark):
    clean = [(f"{generate_prose(40, seed)} zork", 0) for seed in range(200)]
    toxic = [
        (f"{generate_prose(40, -n)} {f'zork{SYLLABLES[n]}' if n % 2 else 'grue'}", 1)
        for n in range(1, 41)
    ]
    model = fit_toxicity_model(
        create_small_table(spark, clean + toxic, EXAMPLES_SCHEMA),
        ToxicityModel(lexicon={}),
    )
    assert model.lexicon.keys() == {"grue", "zork*"}
    texts = [
        f"{generate_prose(40, 'new')} {word}"
        for word in ("GRU3", "zorkish", "zork", "gruel")
    ]
    assert _predict_labels(spark, model, texts) == [1, 1, 0, 0]
    with pytest.raises(ValueError, match="more than 1 telling terms"):
        fit_toxicity_model(
            create_small_table(spark, clean + toxic, EXAMPLES_SCHEMA), max_terms=1
        )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
@pytest.mark.parametrize(
    "examples",
    [[], [("alone", 1)], [("", 0), *_make_labelled_examples(range(5))]],
    ids=len,
)
def test_handles_edge_case_rows_conflicting_columns_and_tiny_training_sets(
    spark, fit, examples
):
    model = fit(create_small_table(spark, examples, EXAMPLES_SCHEMA))
    scored = model.classify(
        with_conflicting_columns(
            create_texts_table(spark, EDGE_CASE_ROWS),
            "score",
            "predicted",
            "density",
            "label",
        )
    )
    rows = scored.collect()
    assert [
        row[:2] for row in rows
    ] == EDGE_CASE_ROWS and "Exchange" not in get_executed_plan(scored)
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in rows)
    assert (
        rows[0].score == rows[1].score == rows[2].score
        and rows[5].score == rows[6].score
    )
    assert model.classify(create_texts_table(spark, [])).collect() == []


def test_sampling_drops_invalid_labels_and_duplicates_and_respects_max_examples(spark):
    documents = create_texts_table(
        spark,
        [
            (1, None),
            (2, "same"),
            (3, "same"),
            (4, "torn"),
            (5, "odd"),
            (None, "nameless"),
        ],
    )
    label_rows = [
        (1, 0),
        (2, 1),
        (2, 1),
        (3, 1),
        (4, 0),
        (4, 1),
        (5, 7),
        (5, None),
        (None, 1),
        (9, 1),
    ]
    labels = with_conflicting_columns(
        create_small_table(spark, label_rows, "doc_id bigint, toxic int"),
        "text",
        "label",
    )
    assert sorted(
        sample_labelled_texts(
            with_conflicting_columns(documents, "label"), labels, "toxic"
        ).collect()
    ) == [("", 0), ("same", 1)]
    assert (
        sample_labelled_texts(
            documents, labels.where("doc_id < 9"), "toxic", max_examples=1
        ).count()
        == 1
    )


@pytest.mark.parametrize("job, label, n_folds, remainder, threshold", JOBS)
def test_held_out_accuracy(spark, job, label, n_folds, remainder, threshold):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = job(spark, tables_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % n_folds == remainder for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= threshold)).all()
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{tables_dir}/labels.parquet").to_pandas()
    )
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.85


@pytest.mark.parametrize("job, label, n_folds, remainder, threshold", JOBS)
def test_held_out_labels_do_not_affect_scores(
    spark, small_dir, tmp_path, job, label, n_folds, remainder, threshold
):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    labels.loc[
        [zlib.crc32(b"%d" % doc_id) % n_folds == remainder for doc_id in labels.doc_id],
        label,
    ] ^= 1
    pq.write_table(pa.Table.from_pandas(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, small_dir))
