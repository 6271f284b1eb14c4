"""Bayesian language identification for web pages, based on their text, markup and URL.

    P(language | page) ~ P(text | language) * P(declared language | language) * P(language | URL)

Each page casts a soft vote based on its text alone, and the other two factors are estimated by aggregating these votes.
The URL prior is refined hierarchically: whole crawl, suffix, domain, then host. Each level is smoothed towards its
parent and excludes the votes of its child, so a page never counts as evidence for itself.
"""

import html
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import decoded, null_to_empty, apply_text_udf
from matinee.llm.language_model import LanguageModel, language_code
from matinee.operators.joins import join_lookup
from matinee.sources.scratch import materialize

# Pseudo-count: the weight of a default prior or parent level, measured in page votes.
PRIOR_PAGES = 5.0

# Priors, updated from the crawl: how often a declared language is correct, and how often a country TLD predicts it.
DECLARATION_TRUST = 0.9
TLD_TRUST = 0.8

# Country-code TLDs, grouped by primary language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
DOMAIN_PATTERN = (
    r"(?<![^.])[^.]++(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?(?:\.[^.]++)?$"
)
DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([^"'<>]*)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([^"'<>]*)""",
)
NON_CONTENT_PATTERN = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\Z)|<[a-z/!?][^>]*>?"
)


def extract_visible_text(markup: bytes) -> bytes:
    """Strip tags, comments, scripts, styles and navigation elements from an HTML page."""
    return html.unescape(
        NON_CONTENT_PATTERN.sub(" ", re.sub(r"&#\d{9,}", " ", decoded(markup)))
    ).encode()


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, value: total + value)


def _normalise(vector: Column) -> Column:
    totals = F.array_repeat(_array_sum(vector), F.size(vector))
    return F.zip_with(vector, totals, lambda value, total: value / total)


def _elementwise_sum(column_name: str, model: LanguageModel) -> Column:
    return F.array(
        *(F.sum(F.col(column_name)[index]) for index in range(len(model.languages)))
    )


def _extract_page_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's URL, markup and text signals into a few compact columns."""
    declarations = (
        language_code(F.regexp_extract("html", pattern, 1))
        for pattern in DECLARATION_PATTERNS
    )
    likelihoods = apply_text_udf(
        lambda page: model.log_likelihoods(extract_visible_text(page)),
        "html",
        "array<double>",
    )
    host = F.rtrim(
        F.regexp_extract(F.lower(null_to_empty("url")), HOST_PATTERN, 1), F.lit(".")
    )
    features = pages.select(
        "page_id",
        host.alias("host"),
        F.coalesce(*declarations).alias("declared_lang"),
        likelihoods,
    )
    vote = _normalise(F.transform("log_likelihoods", lambda value: F.exp(value)))
    derived_columns = {
        "domain": F.regexp_extract("host", DOMAIN_PATTERN, 0),
        "suffix": F.substring_index("host", ".", -1),
        "page_votes": F.coalesce(
            vote, F.array_repeat(F.lit(0.0), len(model.languages))
        ),
    }
    return materialize(
        features.toDF(*features.columns[:-1], "log_likelihoods").withColumns(
            derived_columns
        )
    )


def _declared_language_index(model: LanguageModel) -> Column:
    """Return the 1-based index of the declared language, or 0 if it is missing or unknown to the model."""
    return F.zeroifnull(
        F.array_position(F.lit(model.languages), F.col("declared_lang"))
    ).cast("int")


def _votes_by_declaration(evidence: DataFrame, model: LanguageModel) -> np.ndarray:
    votes = np.zeros((len(model.languages) + 1, len(model.languages)))
    for declared_index, totals in (
        evidence.groupBy(_declared_language_index(model))
        .agg(_elementwise_sum("page_votes", model))
        .collect()
    ):
        votes[declared_index] = totals
    return votes


def _declaration_likelihoods(votes: np.ndarray, model: LanguageModel) -> Column:
    """Return P(declared language | language) for each language. A missing declaration is uninformative."""
    n_languages = len(model.languages)
    prior = (
        DECLARATION_TRUST * np.eye(n_languages) + (1 - DECLARATION_TRUST) / n_languages
    )
    likelihoods = np.vstack(
        [
            np.ones(n_languages),
            (votes[1:] + PRIOR_PAGES * prior) / (votes[1:].sum(0) + PRIOR_PAGES),
        ]
    )
    return F.slice(
        F.lit(likelihoods.ravel()),
        _declared_language_index(model) * n_languages + 1,
        n_languages,
    )


def _tld_prior(votes: np.ndarray, model: LanguageModel) -> Column:
    global_prior = (votes.sum(axis=0) + 1) / (votes.sum() + len(model.languages))
    tld_matches = [
        F.col("suffix").isin(*TLDS_BY_LANGUAGE.get(language, ())).cast("int")
        for language in model.languages
    ]
    return F.array(
        *(
            is_match * TLD_TRUST + (1 - TLD_TRUST) * prob
            for is_match, prob in zip(tld_matches, global_prior.tolist())
        )
    )


def _update_prior(df: DataFrame, level: str, child_level: str) -> DataFrame:
    """Update the ``prior`` weights with the votes at ``level``, excluding those from ``child_level``."""
    sibling_votes = F.zip_with(
        f"{level}_votes",
        f"{child_level}_votes",
        lambda total, child: F.abs(total - child),
    )
    weights = F.zip_with(
        _normalise(F.col("prior")),
        sibling_votes,
        lambda prob, votes: PRIOR_PAGES * prob + votes,
    )
    return df.withColumn("prior", weights)


def _host_priors(
    evidence: DataFrame, suffix_prior: Column, model: LanguageModel
) -> DataFrame:
    """Return each host's vote totals and a prior estimated from pages outside that host."""
    hosts = evidence.groupBy("suffix", "domain", "host").agg(
        _elementwise_sum("page_votes", model).alias("host_votes")
    )
    priors = hosts = materialize(hosts)
    for keys in (["suffix"], ["suffix", "domain"]):
        priors = join_lookup(
            priors,
            hosts.groupBy(keys).agg(
                _elementwise_sum("host_votes", model).alias(f"{keys[-1]}_votes")
            ),
            keys,
        )
    priors = _update_prior(
        _update_prior(priors.withColumn("prior", suffix_prior), "suffix", "domain"),
        "domain",
        "host",
    )
    return priors.select("host", "host_votes", "prior")


def _most_likely_language(scores_col: str, model: LanguageModel) -> Column:
    return F.get(
        F.lit(model.languages),
        F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1,
    )


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang`` and its posterior ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    The result also includes ``page_id``, ``host``, ``declared_lang`` and ``text_lang``, the text-only prediction. Pages
    that are null or contain no letters cast no vote, have a null ``text_lang``, and are classified from the remaining
    evidence. Long pages are not truncated. Pages without a URL are grouped under the empty host, duplicate rows each
    vote, and ties are broken alphabetically. Other columns are ignored, and empty input produces empty output. Page
    content is never shuffled.
    """
    evidence = _extract_page_evidence(pages, model)
    votes = _votes_by_declaration(evidence, model)
    hosts = _host_priors(evidence, _tld_prior(votes, model), model)
    with_priors = _update_prior(join_lookup(evidence, hosts, "host"), "host", "page")
    metadata_scores = F.zip_with(
        "prior",
        _declaration_likelihoods(votes, model),
        lambda prior, likelihood: prior * likelihood,
    )
    joint_scores = F.zip_with(
        metadata_scores,
        "log_likelihoods",
        lambda weight, log_likelihood: weight * F.exp(log_likelihood),
    )
    return with_priors.withColumn(
        "joint", F.coalesce(joint_scores, metadata_scores)
    ).select(
        "page_id",
        _most_likely_language("joint", model).alias("lang"),
        (F.array_max("joint") / _array_sum(F.col("joint"))).alias("confidence"),
        "host",
        "declared_lang",
        _most_likely_language("log_likelihoods", model).alias("text_lang"),
    )
