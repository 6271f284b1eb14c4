"""Detect training documents that contain benchmark items.

Whether an item has leaked depends on how much of its question and answer is covered by word 4-grams shared with the
document. Items are indexed for BM25 by their word bigrams, and every passage of every document is used as a query. An
item's score threshold is the score of the 4-gram that even its weakest possible leak must contain, and passages
overlap, so retrieval has no false negatives regardless of what else is indexed. Each retrieved item is then verified
against the whole document. With a single index, the corpus is searched without a shuffle.
"""

import logging
import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matinee.functions.arrays import find_indices, expand_ranges
from matinee.limits import Limit
from matinee.llm.bm25 import MAX_QUERIES, InvertedIndex, bm25_weights
from matinee.llm.columns import (
    decoded,
    null_to_empty,
    apply_batch_text_udf,
    utf8,
    working_name,
)
from matinee.operators.joins import join_lookup
from matinee.operators.partitioning import bucket
from matinee.sources.scratch import materialize

logger = logging.getLogger(__name__)

GRAM_WORDS = 4
LEAK_WORDS = 13
MIN_OVERLAP = Fraction(3, 5)
PASSAGE_WORDS = 24
PASSAGE_STRIDE = PASSAGE_WORDS - GRAM_WORDS + 1

# Maximum bytes of benchmark text per index. A larger benchmark is sharded, at the cost of one corpus scan per shard.
INDEX_BYTES = Limit("spark.matinee.benchmarkIndexBytes", 8 << 20)

LEAKS = "array<struct<item_id: bigint, shared_words: int, question_overlap: double, answer_overlap: double>>"
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
OTHER_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")


def plain_words(text: bytes) -> list[bytes]:
    """Tokenize a text into words, normalizing case, punctuation, whitespace and Unicode form."""
    if not text.isascii():
        text = OTHER_PUNCTUATION.sub(
            " ", unicodedata.normalize("NFKC", decoded(text)).casefold()
        ).encode()
    return text.lower().translate(PUNCTUATION_TO_SPACE).split()


def _ngrams(words: Sequence, length: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(length)))


@dataclass(frozen=True)
class BenchmarkItem:
    item_id: int | None
    words: list[bytes]
    question_words: int

    def _parts(self, word_values: np.ndarray) -> list[np.ndarray]:
        return np.split(word_values, [self.question_words])

    def cheapest_leak(self, ngram_scores: Sequence[float]) -> float:
        """Return the lowest score such that the 4-grams scoring at or below it together constitute a leak."""
        padded = np.pad(
            np.array(ngram_scores, float), GRAM_WORDS - 1, constant_values=np.inf
        )
        word_scores = np.lib.stride_tricks.sliding_window_view(padded, GRAM_WORDS).min(
            axis=1
        )
        part_thresholds = (
            np.sort(part)[math.ceil(MIN_OVERLAP * len(part)) - 1]
            for part in self._parts(word_scores)
            if len(part)
        )
        return min(
            [max(part_thresholds), *np.sort(word_scores)[LEAK_WORDS - 1 : LEAK_WORDS]]
        )

    def leak(self, doc_ngrams: set[tuple[bytes, ...]]) -> tuple | None:
        """Return overlap statistics against a document's 4-grams, or None if the overlap is not a leak."""
        if not any(
            matches := [
                ngram in doc_ngrams for ngram in _ngrams(self.words, GRAM_WORDS)
            ]
        ):
            return None
        parts = self._parts(is_shared := np.convolve(matches, np.ones(GRAM_WORDS)) > 0)
        if is_shared.sum() < LEAK_WORDS and any(
            int(part.sum()) < MIN_OVERLAP * len(part) for part in parts
        ):
            return None
        return (
            self.item_id,
            is_shared.sum(),
            *(part.mean() if len(part) else None for part in parts),
        )


class BenchmarkIndex:
    """A BM25 index of benchmark items with at least ``min_words`` words.

    Input rows hold ``item_id`` and the UTF-8 bytes of ``question`` and ``answer``.
    """

    def __init__(self, rows: Sequence[Row], min_words: int = GRAM_WORDS):
        tokenized = (
            (
                row.item_id,
                plain_words(bytes(row.question)),
                plain_words(bytes(row.answer)),
            )
            for row in rows
        )
        items = (
            BenchmarkItem(item_id, question + answer, len(question))
            for item_id, question, answer in tokenized
        )
        self.items = [
            item for item in items if len(item.words) >= max(min_words, GRAM_WORDS)
        ]
        vocabulary = dict.fromkeys(
            chain.from_iterable(item.words for item in self.items)
        )
        self.word_ids = {word: word_id for word_id, word in enumerate(vocabulary, 1)}

        item_bigrams = [self._pairs(item.words).tolist() for item in self.items]
        weights = list(
            bm25_weights(
                item_bigrams, Counter(chain.from_iterable(map(set, item_bigrams)))
            )
        )
        thresholds = [
            item.cheapest_leak(
                [
                    sum(map(item_weights.get, set(ngram)))
                    for ngram in _ngrams(bigrams, GRAM_WORDS - 1)
                ]
            )
            for item, bigrams, item_weights in zip(self.items, item_bigrams, weights)
        ]
        self.index = InvertedIndex.build(weights, thresholds)
        self.pairs, self.terms = (
            np.array(sorted(self.index.term_ids.items()), np.int64)
            .reshape(-1, 2)
            .T.copy()
        )

    def _pairs(self, words: Iterable[bytes]) -> np.ndarray:
        """Encode each word bigram as an integer."""
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.int64)
        return ids[:-1] * (len(self.word_ids) + 1) + ids[1:]

    def _retrieve(self, documents: list[list[bytes]]) -> Iterator[tuple[int, int]]:
        """Query the index with every passage and yield the document index and item index of each hit."""
        lengths = np.array(list(map(len, documents)))
        bigram_indices = find_indices(
            self.pairs, self._pairs(chain.from_iterable(documents))
        )
        terms = self.terms[
            bigram_indices[matched_positions := np.flatnonzero(bigram_indices >= 0)]
        ]
        n_passages = -(-lengths // PASSAGE_STRIDE)
        doc_indices = np.repeat(np.arange(len(documents)), n_passages)
        starts = expand_ranges(np.zeros_like(lengths), n_passages) * PASSAGE_STRIDE
        offsets = (np.cumsum(lengths) - lengths)[doc_indices]
        term_starts = np.searchsorted(matched_positions, offsets + starts)
        counts = (
            np.searchsorted(
                matched_positions,
                offsets + np.minimum(starts + PASSAGE_WORDS, lengths[doc_indices]) - 1,
            )
            - term_starts
        )
        for batch_start in range(0, len(starts), MAX_QUERIES):
            batch = slice(batch_start, batch_start + MAX_QUERIES)
            queries = np.repeat(np.arange(len(counts[batch])), counts[batch])
            for query_idx, item_idx in self.index.search(
                queries, terms[expand_ranges(term_starts[batch], counts[batch])]
            ):
                yield doc_indices[batch_start + query_idx], item_idx

    def leaks(self, texts: list[bytes]) -> list[list[tuple]]:
        documents = list(map(plain_words, texts))
        candidates = defaultdict(set)
        for doc_idx, item_idx in self._retrieve(documents):
            candidates[doc_idx].add(item_idx)
        verified: list[list[tuple]] = [[] for _ in texts]
        for doc_idx, item_indices in candidates.items():
            items = [self.items[item_idx] for item_idx in item_indices]
            ngrams = set(
                chain.from_iterable(_ngrams(item.words, GRAM_WORDS) for item in items)
            )
            if ngrams := ngrams.intersection(_ngrams(documents[doc_idx], GRAM_WORDS)):
                verified[doc_idx] = [
                    leak for item in items if (leak := item.leak(ngrams))
                ]
        return verified


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``.

    The answer is the text after the last question mark, falling back to the last sentence.
    """
    text = null_to_empty("text")
    prefixes = (
        F.nullif(F.regexp_extract(text, rf"(?s)^.*{delimiter}(?=\s+\S)", 0), F.lit(""))
        for delimiter in (r"\?", r"[.!:]")
    )
    with_question = benchmark.select(
        "item_id", text.alias("text"), F.coalesce(*prefixes, text).alias("question")
    )
    return with_question.select(
        "item_id",
        "question",
        F.substr("text", F.length("question") + 1).alias("answer"),
    )


def _leaks_column(items: DataFrame, min_item_words: int) -> Column:
    index = BenchmarkIndex(rows := items.collect(), min_item_words)
    if n_skipped := len(rows) - len(index.items):
        logger.warning(
            "%d of %d benchmark items are too short to be searched for",
            n_skipped,
            len(rows),
        )
    return apply_batch_text_udf(lambda: index.leaks, "text", LEAKS)


def _with_leaks(
    documents: DataFrame, items: DataFrame, min_item_words: int, name: str
) -> DataFrame:
    """Add the leaks as column ``name``. With a sharded index, each shard materializes only its hits, by text digest."""
    items = items.select(
        "item_id", utf8("question").alias("question"), utf8("answer").alias("answer")
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.length("question") + F.length("answer") + 8)).first()[0] or 0
    )
    if (n_shards := INDEX_BYTES.pieces(documents.sparkSession, n_bytes)) == 1:
        return documents.withColumn(name, _leaks_column(items, min_item_words))

    digest_col = working_name("digest")
    with_digest = documents.withColumn(digest_col, F.unhex(F.sha2(utf8("text"), 256)))
    shards = (
        items.where(bucket(n_shards, *items.columns) == shard_id)
        for shard_id in range(n_shards)
    )
    shard_results = (
        with_digest.select(
            digest_col, _leaks_column(shard, min_item_words).alias("leaks")
        )
        for shard in shards
    )
    matches = reduce(
        DataFrame.union,
        (materialize(df.where("size(leaks) > 0").distinct()) for df in shard_results),
    )
    leaks_by_digest = matches.groupBy(digest_col).agg(
        F.flatten(F.collect_list("leaks")).alias(name)
    )
    return (
        join_lookup(with_digest, leaks_by_digest, digest_col, "left")
        .withColumn(name, F.coalesce(name, F.array()))
        .drop(digest_col)
    )


def find_contamination(
    documents: DataFrame, items: DataFrame, min_item_words: int = GRAM_WORDS
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``: the ``items`` (``item_id``, ``question``, ``answer``) found in ``text``.

    An item has leaked if shared 4-grams anywhere in the text cover at least 13 of its words, or 60% of both its
    question and its answer. Items shorter than four words or ``min_item_words`` are skipped, and their count is logged.
    Items are deduplicated, and a null or empty question or answer has a null overlap. All leaked items are listed,
    sorted by id. Null or empty texts are never flagged, an empty benchmark flags nothing, and long texts are searched
    in full. Each input row produces one output row. Other columns are preserved, except that the new columns replace
    any with the same name.
    """
    leaks_col = working_name("leaks")
    result_columns = {
        "contaminated": F.size(leaks_col) > 0,
        "leaks": F.sort_array(leaks_col),
    }
    return (
        _with_leaks(documents, items, min_item_words, leaks_col)
        .withColumns(result_columns)
        .drop(leaks_col)
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, min_item_words: int = GRAM_WORDS
) -> DataFrame:
    """Return the rows that ``find_contamination`` would not flag, unchanged."""
    leaks_col = working_name("leaks")
    return (
        _with_leaks(documents, items, min_item_words, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
