"""Tests for language identification. The two languages, the pages and their URLs are synthetic."""

import random
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from matinee.llm import jobs
from matinee.llm.language_id import (
    PRIOR_PAGES,
    identify_languages,
    extract_visible_text,
)
from matinee.llm.language_model import fit_language_model
from matinee.llm.tables import CORPUS_TABLES, read_corpus_table
from matinee.sources.tables import create_small_table
from tests.llm.corpus import LONG_DOC_WORDS, with_conflicting_columns

PAGES_SCHEMA = CORPUS_TABLES["pages"]
WORDS = {
    "de": ["über", "schön", "und", "zwölf", "nicht"],
    "fr": ["être", "voilà", "que", "beaux", "mais"],
}


def _generate_text(language, n_words=40):
    return " ".join(random.Random(n_words).choices(WORDS[language], k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("DE-at", _generate_text("de", 500)),
        ("fr", _generate_text("fr", 500)),
        (None, "unlabelled"),
        ("", "blank"),
        ("fr", None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_small_table(spark, rows, "lang string, text string"), "bucket", "n"
        )
    )


def _run_language_id(spark, model, pages):
    pages_df = create_small_table(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return sorted(
        identify_languages(
            with_conflicting_columns(pages_df, "host", "lang", "prior"), model
        ).collect()
    )


def test_extract_visible_text_strips_markup_and_boilerplate():
    page = b'<nav>menu</nav><SCRIPT>t="</p>"</script><!-- <b> -->caf&eacute; 1 < 2<p>ok<footer>end'
    assert extract_visible_text(page + b"&#" + b"9" * 5000).decode().split() == [
        "café",
        "1",
        "<",
        "2",
        "ok",
    ]


def test_each_signal_is_sufficient_alone_and_text_takes_precedence(spark, model):
    pages = {
        ("https://a.example/", _generate_text("fr")): "fr",
        ("https://b.example/", '<html class="x" xml:lang="FR-ca">12</html>'): "fr",
        (
            "https://c.example/",
            '<meta content="fr" http-equiv="Content-Language">',
        ): "fr",
        ("https://d.example/", "<html lang=de>"): "de",
        ("HTTP://name@Made-Up.FR.:8080/a.de", ""): "fr",
        ("made-up.at/page", ""): "de",
        ("https://other.fr/", f'<html lang="fr">{_generate_text("de")}'): "de",
    }
    rows = _run_language_id(spark, model, pages)
    assert [row.lang for row in rows] == list(pages.values()) and rows[
        4
    ].host == "made-up.fr"


def test_priors_propagate_from_suffix_to_domain_to_host_without_double_counting(
    cramped_spark, model
):
    languages_by_url = {
        "//one.shop.test": ["fr"] * 3,
        "//two.shop.test": ["fr"] * 20,
        "//news.test": ["de"] * 30,
    }
    pages = [
        (url, _generate_text(language, 400))
        for url, languages in languages_by_url.items()
        for language in languages
    ]
    empty_pages = [
        ("//one.shop.test", None),
        ("//new.shop.test", None),
        ("//new.test", None),
        ("//shop.test.invalid", None),
    ]
    rows = _run_language_id(cramped_spark, model, empty_pages + pages)

    def predict_from_prior(*votes_by_level):
        prior = np.array([31, 24]) / 55
        for votes in votes_by_level:
            prior = (PRIOR_PAGES * prior + votes) / (PRIOR_PAGES + sum(votes))
        return model.languages[prior.argmax()], pytest.approx(prior.max())

    expected = [
        predict_from_prior([30, 0], [0, 20], [0, 3]),
        predict_from_prior([30, 0], [0, 23]),
        predict_from_prior([30, 23]),
        predict_from_prior(),
    ]
    assert [(row.lang, row.confidence) for row in rows[:4]] == expected


def test_posteriors_match_per_page_bayes_reference(spark, model):
    rng = random.Random(2)
    hosts = [
        (rng.choice("abc"), rng.choice(["shop", "news"]), rng.choice(["fr", "test"]))
        for _ in range(60)
    ]
    lang_tags = rng.choices(["de", "fr", ""], k=60)
    texts = rng.choices(["und", "que", "und que", "x", ""], k=60)
    likelihoods = np.array(
        [
            np.exp(model.log_likelihoods(text.encode())) if text else [1, 1]
            for text in texts
        ]
    )
    votes = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * np.array(list(map(bool, texts)))[:, None]
    )

    def compute_posterior(page_id):
        prior = 0.8 * np.array([0, hosts[page_id][2] == "fr"]) + 0.2 * (
            votes.sum(axis=0) + 1
        ) / (votes.sum() + 2)
        level_masks = [
            np.array([other[start:] == hosts[page_id][start:] for other in hosts])
            for start in (2, 1, 0)
        ]
        for parent_mask, child_mask in pairwise(
            [*level_masks, np.arange(60) == page_id]
        ):
            prior = PRIOR_PAGES * prior / prior.sum() + votes[
                parent_mask & ~child_mask
            ].sum(axis=0)
        if lang_tags[page_id]:
            same_tag_votes = votes[np.array(lang_tags) == lang_tags[page_id]]
            tagged_votes = votes[np.array(lang_tags) != ""]
            default_likelihood = 0.05 + 0.9 * (
                np.array(model.languages) == lang_tags[page_id]
            )
            prior *= (same_tag_votes.sum(axis=0) + PRIOR_PAGES * default_likelihood) / (
                tagged_votes.sum(axis=0) + PRIOR_PAGES
            )
        return prior * likelihoods[page_id] / (prior @ likelihoods[page_id])

    pages = [
        (".".join(host), f'<html lang="{tag}">{text}')
        for host, tag, text in zip(hosts, lang_tags, texts)
    ]
    for page_id, row in enumerate(_run_language_id(spark, model, pages)):
        assert row[1:3] == (
            model.languages[compute_posterior(page_id).argmax()],
            pytest.approx(compute_posterior(page_id).max()),
        )


def test_lang_tag_shared_by_all_pages_is_downweighted(spark, model):
    pages = [
        ("//a.test", f'<html lang="de">{_generate_text(language)}')
        for language in ["fr"] * 150 + ["de"] * 50
    ]
    assert (
        _run_language_id(spark, model, [("//b.invalid", '<html lang="de">'), *pages])[
            0
        ].lang
        == "fr"
    )


def test_handles_nulls_ties_duplicates_and_long_pages(spark, model):
    long_html = "<p>7</p>" * LONG_DOC_WORDS + _generate_text("fr", 400)
    pages = [
        (None, None, None),
        (1, "", ""),
        (2, "::not an address", long_html),
        (3, None, _generate_text("de", 400)),
    ]
    rows = identify_languages(
        create_small_table(spark, pages * 2, PAGES_SCHEMA), model
    ).collect()
    actual = {
        (row.page_id, row.lang, round(row.confidence, 6), row.text_lang) for row in rows
    }
    assert len(rows) == 8 and {row.host for row in rows} == {""}
    assert actual == {
        (None, "de", 0.5, None),
        (1, "de", 0.5, None),
        (2, "fr", 1, "fr"),
        (3, "de", 1, "de"),
    }


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert _run_language_id(spark, model, []) == []
    untrained_model = fit_language_model(
        create_small_table(spark, [], "lang string, text string")
    )
    assert [
        row[1:3]
        for row in _run_language_id(
            spark, untrained_model, [("//a.test", "word"), (None, None)]
        )
    ] == [("und", 1)] * 2


def test_accuracy_on_held_out_documents_and_pages(spark, medium_dir):
    documents = read_corpus_table(spark, medium_dir, "documents")
    model = fit_language_model(documents.where("doc_id < 700"))
    test_rows = documents.where("doc_id >= 700").collect()
    is_correct = [
        model.languages[model.log_likelihoods(row.text.encode()).argmax()] == row.lang
        for row in test_rows
    ]
    assert np.mean(is_correct) >= 0.98

    urls = dict(
        zip(
            *pq.read_table(f"{medium_dir}/pages.parquet", columns=["page_id", "url"])
            .to_pydict()
            .values()
        )
    )
    pages = jobs.page_languages(spark, medium_dir).collect()
    assert (
        len(pages) == len(urls)
        and np.mean([f"/{row.lang}/" in urls[row.page_id] for row in pages]) >= 0.98
    )
