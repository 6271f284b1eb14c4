"""Per-language text likelihoods, estimated from hashed byte trigram counts over all labelled documents."""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import bounded_slices, decoded, utf8

BUCKET_BITS = 16
MAX_LANGUAGES = 200

# Fraction of each language's probability mass that is spread uniformly, so no trigram has zero probability.
SMOOTHING = 0.01

NON_LETTERS = bytes(set(range(128)) - set(string.ascii_letters.encode()))
NON_LETTERS_TO_SPACE = bytes.maketrans(NON_LETTERS, b" " * len(NON_LETTERS))


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``en-GB``, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]+)", 1)), F.lit(""))


def trigram_buckets(text: bytes) -> np.ndarray:
    """Hash each letter-centred byte trigram to a bucket, after lowercasing and mapping ASCII non-letters to spaces."""
    lowercased = text.lower() if text.isascii() else decoded(text).lower().encode()
    codes = np.frombuffer(
        b" " + lowercased.translate(NON_LETTERS_TO_SPACE) + b" ", np.uint8
    ).astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[
        codes[1:-1] != ord(" ")
    ]
    return trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(int)
    for batch in batches:
        for row_slice in bounded_slices(pc.binary_length(batch["text"])):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"][row_slice].to_pylist(),
                batch["text"][row_slice].to_pylist(),
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                totals[language] += np.bincount(
                    trigram_buckets(b" ".join(texts)), minlength=1 << BUCKET_BITS
                )
    for language, counts in totals.items():
        if len(buckets := np.flatnonzero(counts)):
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray | None:
        """Return per-language log-likelihoods, shifted so the maximum is 0, or None if the text has no letters.

        Trigrams overlap and words repeat, so scores are scaled to grow only with the square root of the text length.
        """
        buckets, counts = np.unique(trigram_buckets(text), return_counts=True)
        if not len(buckets):
            return None
        scores = counts @ self.log_probabilities[buckets] / math.sqrt(counts.sum() + 9)
        return scores - scores.max()


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model on the ``text`` of all rows with a ``lang``. If there are none, its only language is ``und``."""
    labelled = documents.select(
        language_code(F.col("lang")).alias("lang"), utf8("text").alias("text")
    ).dropna()
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().head(MAX_LANGUAGES + 1)
    ) or ["und"]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, bucket bigint, n bigint"
    )
    lang_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    buckets, lang_indices, totals = map(
        np.asarray,
        partial_counts.groupBy("bucket", lang_index).sum("n").toArrow().columns,
    )
    counts = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32)
    counts[buckets, lang_indices] = totals
    frequencies = counts / counts.sum(axis=0).clip(1)
    return LanguageModel(
        languages, np.log((1 - SMOOTHING) * frequencies + SMOOTHING / len(counts))
    )
