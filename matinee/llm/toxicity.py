"""Toxicity scores from a weighted lexicon.

Texts and lexicon share one normalisation, which undoes homoglyphs and leetspeak. One Aho-Corasick pass finds all terms
and exception phrases as whole words; a term that ends in ``*`` is a stem and matches by prefix. The weights of the
terms outside exception phrases are summed, divided by the square root of the text's length, and converted to a
probability by a logistic function.
"""

import math
import re
import string
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import accumulate, compress, product
from operator import or_

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import (
    bounded_slices,
    decoded,
    apply_batch_text_udf,
    utf8,
    with_struct_fields,
)
from matinee.sources.scratch import materialize

THRESHOLD = 0.5
MAX_TERMS = 500_000
TERMS_PER_FLUSH = 300_000
STEM_LENGTHS = range(3, 9)

# Added to the word count so that one mild term does not flag a very short text as toxic.
LENGTH_PADDING = 25

# Common abusive English terms and their weights, used to seed the learned lexicon.
BASE_LEXICON = {
    "asshole": 1.0,
    "bastard": 0.8,
    "bitch": 1.0,
    "dumbass": 1.0,
    "fuck you": 1.0,
    "go to hell": 0.8,
    "idiot": 0.8,
    "imbecile": 0.8,
    "kill yourself": 1.0,
    "moron": 0.8,
    "piece of shit": 1.0,
    "scumbag": 1.0,
    "shut up": 0.4,
    "stupid": 0.5,
}

# Harmless English phrases that contain a word which is abusive in other contexts.
EXCEPTION_PHRASES = (
    "bastard file",
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot light",
    "idiot proof",
    "keep it simple stupid",
    "pathetic fallacy",
    "pond scum",
    "shut up shop",
    "soap scum",
    "trash bag",
    "trash can",
)

# Maps Cyrillic and Greek letters to the Latin letters they resemble.
HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ")),
    **dict(zip("авекмнорстухѕіјԁ", "abekmhopctyxsijd")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
}

# Leetspeak substitutions. A 1 may stand for i or l, so both letters normalise to i.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "@": "a",
    "$": "s",
    "l": "i",
}

# Next to a letter, each of these symbols may be either leetspeak or punctuation.
AMBIGUOUS_SYMBOL_PATTERNS = {
    b"!": re.compile(rb"!(?<=[a-z0-9]!)(?=[a-z0-9])"),
    b"@": re.compile(rb"@(?:(?<=[a-z0-9]@)|(?=[a-z0-9]))"),
    b"$": re.compile(rb"\$(?:(?<=[a-z]\$)|(?=[a-z]))"),
}
SENTENCE_END = b"."

SEPARATORS = dict.fromkeys(
    [*map(chr, range(32)), *string.punctuation], " "
) | dict.fromkeys(".!?", ".")
ASCII_TRANSLATION = SEPARATORS | LEET_SUBSTITUTIONS
BYTE_TRANSLATION = bytes.maketrans(
    "".join(ASCII_TRANSLATION).encode(), "".join(ASCII_TRANSLATION.values()).encode()
)
NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7f]")
ACCENT_PATTERN = re.compile("[\u0300-\u036f]")
NUMBER_PATTERN = re.compile(rb"[0-9@$](?<![a-z0-9@$].)[0-9@$]*+(?![a-z])")


def _normalise_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Cf"):
        return ""
    return (
        HOMOGLYPHS.get(character, character).casefold() if character.isalnum() else " "
    )


def _normalise_unicode(text: str) -> str:
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        replacements = {
            char: _normalise_character(char)
            for char in set(NON_ASCII_PATTERN.findall(text))
        }
        text = NON_ASCII_PATTERN.sub(lambda match: replacements[match[0]], text)
    return text


def _normalise_variant(text: bytes, punctuation: Iterable[bytes]) -> bytes:
    """Normalise the text, treating the given ambiguous symbols as punctuation and the others as letters."""
    for symbol in punctuation:
        text = text.replace(symbol, SEPARATORS[symbol.decode()].encode())
    return NUMBER_PATTERN.sub(
        b"0", AMBIGUOUS_SYMBOL_PATTERNS[b"!"].sub(b"i", text)
    ).translate(BYTE_TRANSLATION)


def normalised_variants(text: str) -> Iterator[list[bytes]]:
    """Yield the normalised tokens (words and sentence-end markers) for each interpretation of a text.

    Accents may be genuine or obfuscation, and each kind of ambiguous symbol may be a letter or punctuation.
    """
    spellings = [text := _normalise_unicode(text)]
    if not text.isascii():
        spellings.append(
            unicodedata.normalize(
                "NFC", ACCENT_PATTERN.sub("", unicodedata.normalize("NFD", text))
            )
        )
    for encoded in dict.fromkeys(spelling.encode().lower() for spelling in spellings):
        symbols = [
            symbol
            for symbol, pattern in AMBIGUOUS_SYMBOL_PATTERNS.items()
            if pattern.search(encoded)
        ]
        for mask in product([False, True], repeat=len(symbols)):
            yield _normalise_variant(encoded, compress(symbols, mask)).replace(
                SENTENCE_END, b" . "
            ).split()


def normalise_words(text: str) -> list[bytes]:
    """Split a text into case-folded words without combining marks, invisible characters or obfuscation.

    Numbers normalise to ``o``.
    """
    return [word for word in next(normalised_variants(text)) if word != SENTENCE_END]


def _join_padded(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode()


class LexiconMatcher:
    """Aho-Corasick matcher for lexicon terms and exception phrases, built once per task."""

    def __init__(self, weights: Mapping[str, float], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in [
            *sorted(weights.items(), key=lambda term: term[1]),
            *dict.fromkeys(exceptions).items(),
        ]:
            if words := normalise_words(phrase):
                key = (
                    _join_padded(words).rstrip()
                    if phrase.endswith("*")
                    else _join_padded(words)
                )
                self._automaton.add_word(key, (weight, key))
        self._automaton.make_automaton()

    def _terms_in(self, words: list[bytes]) -> Counter:
        padded = _join_padded(words)
        hits = self._automaton.iter(padded) if len(self._automaton) else ()
        matches = [
            (end - len(term[1]), end, term)
            for end, term in hits
            if padded[end + 1 : end + 2] != " "
        ]
        exceptions = [
            (start, end) for start, end, (weight, _) in matches if weight is None
        ]
        ends = [end for _, end in exceptions]
        earliest_start = [
            *accumulate(
                (start for start, _ in reversed(exceptions)), min, initial=math.inf
            )
        ][::-1]
        valid_matches = [
            (start, term)
            for start, end, term in matches
            if start < earliest_start[bisect_left(ends, end)]
        ]
        return Counter(dict(sorted(valid_matches)).values())

    def measure(self, text: str) -> tuple[int, int, float]:
        """Return the word count, the number of matches outside exception phrases, and their length-normalised weight.

        Phrases never match across a sentence boundary. Of the terms that start at the same word, only the one with the
        highest weight counts. Each term's count is its maximum over all normalised variants.
        """
        words = next(variants := normalised_variants(text))
        n_words = len(words) - words.count(SENTENCE_END)
        term_counts = reduce(or_, map(self._terms_in, variants), self._terms_in(words))
        total_weight = sum(weight * count for (weight, _), count in term_counts.items())
        return (
            n_words,
            term_counts.total(),
            total_weight / math.sqrt(n_words + LENGTH_PADDING),
        )


def _stems(words: set[str]) -> set[str]:
    return {
        word[:length] + "*"
        for length in STEM_LENGTHS
        for word in words
        if len(word) > length
    }


def _extract_terms(text: bytes) -> set[str]:
    words = {
        word.decode()
        for word in set().union(*normalised_variants(decoded(text))) - {SENTENCE_END}
    }
    return words | _stems(words)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the document frequency of each word and stem in a partition, separately for clean and toxic documents."""
    counts_by_label = Counter(), Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        for label, counts in enumerate(counts_by_label):
            n_documents = np.fromiter(counts.values(), np.int64, len(counts))
            terms = pa.array(list(counts), pa.string())
            yield pa.record_batch(
                {
                    "term": terms,
                    "n_documents": n_documents,
                    "n_toxic": n_documents * label,
                }
            )
            counts.clear()

    for batch in batches:
        for rows in bounded_slices(pc.binary_length(batch["text"])):
            for text, label in zip(
                batch["text"][rows].to_pylist(), batch["label"][rows].to_pylist()
            ):
                counts_by_label[label].update(_extract_terms(text))
            if sum(map(len, counts_by_label)) > TERMS_PER_FLUSH:
                yield from flush()
    yield from flush()


def learn_lexicon(
    examples: DataFrame,
    max_terms: int = MAX_TERMS,
    min_likelihood_ratio: float = 10_000,
) -> dict[str, float]:
    """Learn weights for the words and stems that occur mostly in toxic documents.

    A term's labels must be at least ``min_likelihood_ratio`` times likelier under its own toxic rate than under the
    base rate. Its weight is the smoothed log-odds of its toxic rate, capped at 1 for odds of twenty to one. A stem is
    dropped if a single longer term accounts for most of its toxic documents. Raises ``ValueError`` if more than
    ``max_terms`` terms are significant.
    """
    base_rate = examples.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    partials = examples.select(utf8("text").alias("text"), "label")
    partials = partials.mapInArrow(
        _count_terms, "term string, n_documents bigint, n_toxic bigint"
    )
    n = F.sum("n_documents")
    n_toxic = F.sum("n_toxic")
    log_ratios = (
        count * F.log(count / n / rate)
        for count, rate in ((n_toxic, base_rate), (n - n_toxic, 1 - base_rate))
    )
    log_odds = F.log((n_toxic + 0.5) / (n - n_toxic + 1)) - math.log(
        max(base_rate / (1 - base_rate), 1)
    )
    log_likelihood_ratio = sum(map(F.zeroifnull, log_ratios))
    terms = partials.groupBy("term").agg(
        n_toxic.alias("n_toxic"),
        log_odds.alias("log_odds"),
        log_likelihood_ratio.alias("surprise"),
    )
    significant_terms = terms.where(
        (F.col("log_odds") > 1) & (F.col("surprise") >= math.log(min_likelihood_ratio))
    )
    if len(rows := materialize(significant_terms).head(max_terms + 1)) > max_terms:
        raise ValueError(
            f"the examples have more than {max_terms} telling terms; raise max_terms"
        )
    max_count_by_stem: Counter = Counter()
    for row in rows:
        for stem in _stems({row.term.rstrip("*")}):
            max_count_by_stem[stem] = max(max_count_by_stem[stem], row.n_toxic)
    selected_rows = (
        row for row in rows if max_count_by_stem[row.term] < 0.7 * row.n_toxic
    )
    return {row.term: min(row.log_odds / math.log(20), 1.0) for row in selected_rows}


def _fit_logistic_regression(
    feature: np.ndarray, n_toxic: np.ndarray, n_texts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the intercept and slope with L2 regularisation towards ``prior``, which matters when examples are few.

    The updates use a fixed upper bound on the Hessian, so they cannot diverge.
    """
    design = np.column_stack([np.ones_like(feature), feature])
    regularisation = 0.1
    inverse_hessian = np.linalg.inv(
        design.T * n_texts @ design / 4 + regularisation * np.eye(2)
    )
    coeffs = prior
    for _ in range(2000):
        expected = n_texts * (1 + np.tanh(design @ coeffs / 2)) / 2
        coeffs = coeffs + inverse_hessian @ (
            design.T @ (n_toxic - expected) - regularisation * (coeffs - prior)
        )
    return coeffs


def _log_density_feature(density: Column) -> Column:
    return F.log1p(density * 20)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier.

    The defaults use a hand-written lexicon and need no training; ``fit_toxicity_model`` extends and calibrates them.
    """

    lexicon: Mapping[str, float] = field(default_factory=BASE_LEXICON.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -4.0
    slope: float = 6.0

    def classify(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``n_words``, ``n_matches``, ``density``, the probability ``score`` and ``predicted`` (1 or 0).

        A score equal to the threshold counts as toxic. A null or empty text scores like any text without a match, and
        long texts are not truncated. Each input row produces one output row, without a shuffle. Existing columns are
        preserved, unless a new column of the same name overwrites them.
        """

        def create_batch_scorer() -> Callable[[list[bytes]], list[tuple]]:
            matcher = LexiconMatcher(self.lexicon, self.exceptions)
            return lambda texts: [matcher.measure(decoded(text)) for text in texts]

        stats = apply_batch_text_udf(
            create_batch_scorer,
            "text",
            "struct<n_words: bigint, n_matches: bigint, density: double>",
        )
        log_odds = self.intercept + self.slope * _log_density_feature(F.col("density"))
        scored = with_struct_fields(documents, stats).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    examples: DataFrame,
    start: ToxicityModel = ToxicityModel(),
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Extend the lexicon of ``start`` with terms learned from ``examples`` and refit the logistic regression.

    ``examples`` has the format of ``sample_labelled_texts``, where label 1 is toxic. If it is empty, the result equals
    ``start``. The lexicon is serialised to every task, so ``max_terms`` limits its size.
    """
    examples = materialize(examples)
    extended = replace(
        start, lexicon={**start.lexicon, **learn_lexicon(examples, max_terms)}
    )
    bins = extended.classify(examples).groupBy(
        F.round(_log_density_feature(F.col("density")), 2).alias("evidence")
    )
    counts = bins.agg(F.sum("label"), F.count("*")).toArrow().sort_by("evidence")
    intercept, slope = _fit_logistic_regression(
        *map(np.asarray, counts.columns), np.array([start.intercept, start.slope])
    )
    return replace(extended, intercept=float(intercept), slope=float(slope))
