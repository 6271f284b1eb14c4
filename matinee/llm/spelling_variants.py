"""Group spelling variants: a rare word is a variant of a much more frequent word at edit distance 1.

The vocabulary is partitioned into cells to avoid an all-pairs comparison. A cell covers the pairs whose shorter word
has a given length and whose first difference falls in a given range of positions. Such words share the prefix before
that range and the suffix after it, which serve as the blocking key. Oversized cells are bisected until the range is a
single position, where the alphabet bounds the cell size. Every pair of neighbors thus belongs to exactly one cell.
"""

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.position_index import PositionIndex
from matinee.operators.joins import join_lookup
from matinee.operators.partitioning import repartition_across_cores
from matinee.sources.scratch import materialize

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10

CELL_WORDS = 4096
BLOCK_WORDS = 2048
TASK_WORDS = 32_768

CELL_KEYS = ["length", "low", "high", "frame"]
NEAR_WORDS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def count_words(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its occurrence count ``n``.

    A word is a maximal run of Latin-1 letters, with A-Z lowercased. Null and empty texts have no words, texts are never
    truncated, duplicate rows are each counted, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), 0
    )
    words = repartition_across_cores(documents.select("text")).select(
        F.explode(tokens).alias("run")
    )
    grouped = words.groupBy(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    )
    return grouped.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _bisect_entries(entries: DataFrame) -> DataFrame:
    midpoint = "int((low + high) div 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "length",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    return halves.where("low < high").withColumn(
        "frame", F.expr("concat(left(word, low), right(word, length - high))")
    )


def _expand_pair_roles(vocabulary: DataFrame) -> DataFrame:
    """Emit each word as both the shorter and the longer word of a pair. ``length`` is that of the shorter word."""
    lengths = "explode(array(char_length(word), char_length(word) - 1)) AS length"
    return vocabulary.selectExpr("*", lengths).where("length >= 0")


def _partition_into_cells(vocabulary: DataFrame, cell_words: int) -> DataFrame:
    entries = _bisect_entries(
        _expand_pair_roles(vocabulary).selectExpr("*", "0 AS low", "length + 1 AS high")
    )
    finalized = []
    while True:
        sizes = entries.where("high - low > 1").groupBy(*CELL_KEYS).count()
        oversized = materialize(sizes.where(F.col("count") > cell_words).drop("count"))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(entries.join(oversized, CELL_KEYS, "left_anti"))
        entries = _bisect_entries(
            materialize(entries.join(oversized, CELL_KEYS, "left_semi"))
        )


def _cell_sizes(entries: pa.Table) -> np.ndarray:
    """Return the number of entries in each cell. The entries must be sorted by cell."""
    key_changes = (
        np.asarray(pc.not_equal(entries[name][1:], entries[name][:-1]))
        for name in CELL_KEYS
    )
    return np.diff(
        np.flatnonzero(reduce(np.logical_or, key_changes)),
        prepend=-1,
        append=entries.num_rows - 1,
    )


def _search_block(entries: pa.Table) -> pa.Table:
    """Find each word's neighbors within its cells, using one index for the block's cells, which all have one length.

    Cells are sorted by descending frequency, so the lowest set bit identifies a word's best neighbor.
    """
    entries = entries.sort_by(
        [
            *((name, "ascending") for name in CELL_KEYS),
            ("n", "descending"),
            ("word", "ascending"),
        ]
    )
    length = entries["length"][0].as_py()
    sizes = _cell_sizes(entries)
    entries = entries.filter((sizes > 1).repeat(sizes))
    sizes = sizes[sizes > 1]
    n_near = best_indices = np.empty(0, np.int64)
    if entries.num_rows:
        stops = sizes.cumsum().repeat(sizes)
        index = PositionIndex(entries["word"].to_pylist(), length)
        n_near, best_indices = index.near_words(
            stops - sizes.repeat(sizes), stops, np.asarray(entries["high"])
        )
    words = entries["word"].filter(n_near > 0)
    neighbors = entries.take(best_indices[n_near > 0])
    return pa.table(
        {
            "word": words,
            "n_near": n_near[n_near > 0],
            "best": neighbors["word"],
            "best_n": neighbors["n"],
        }
    )


def _find_near_words(vocabulary: DataFrame, n_words: int, cell_words: int) -> DataFrame:
    """Return the neighbor count ``n_near`` and the most frequent neighbor ``best`` for each word that has neighbors."""
    block_counts = (
        _expand_pair_roles(vocabulary)
        .groupBy("length")
        .agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("n_blocks"))
    )
    entries = join_lookup(
        _partition_into_cells(vocabulary, cell_words), block_counts, "length"
    )
    entries = entries.withColumn(
        "block", F.pmod(F.xxhash64(*CELL_KEYS), "n_blocks")
    ).drop("n_blocks")
    n_partitions = max(
        n_words // TASK_WORDS, vocabulary.sparkSession.sparkContext.defaultParallelism
    )
    blocks = entries.repartition(n_partitions, "length", "block").groupBy(
        "length", "block"
    )
    best = F.min(F.struct((-F.col("best_n")).alias("negated_n"), "best"))
    return (
        blocks.applyInArrow(_search_block, NEAR_WORDS_SCHEMA)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            best["best"].alias("best"),
            (-best["negated_n"]).alias("best_n"),
        )
    )


def _resolve_roots(forms: DataFrame, max_depth: int) -> DataFrame:
    """Resolve each variant's root by pointer jumping: every iteration doubles the number of ``form`` links followed."""
    roots = forms.where(F.isnotnull("form")).selectExpr("word", "form AS root")
    for _ in range(max(max_depth - 1, 0).bit_length()):
        next_hops = roots.toDF("root", "further")
        roots = materialize(
            roots.join(next_hops, "root", "left").selectExpr(
                "word", "coalesce(further, root) AS root"
            )
        )
    return roots


def group_variants(
    counts: DataFrame, form_ratio: int = FORM_RATIO, cell_words: int = CELL_WORDS
) -> DataFrame:
    """Return each ``word`` and its count ``n`` with its ``form``, ``root``, ``n_near`` and ``form_n``.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. A word's form is its most
    frequent neighbor (the lexicographically smallest on ties) if that is at least ``form_ratio`` times as frequent,
    and null otherwise. The root is the last word in the chain of forms. ``cell_words`` only affects performance.

    Rows with a null word or without a positive count are ignored, and the counts of duplicate words are summed. Words
    may have any length, empty input returns no rows, and other columns are ignored.
    """
    if form_ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    valid_counts = counts.where("word IS NOT NULL AND n > 0")
    vocabulary = materialize(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_words, max_count = vocabulary.agg(F.count("*"), F.max("n")).first()

    has_form = F.expr(f"best_n div {form_ratio} >= n")
    forms = materialize(
        vocabulary.join(
            _find_near_words(vocabulary, n_words, cell_words), "word", "left"
        ).select(
            "word",
            F.when(has_form, F.col("best")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(has_form, F.col("best_n")).alias("form_n"),
        )
    )
    with_roots = forms.join(
        _resolve_roots(forms, math.ceil(math.log(max_count or 1, form_ratio))),
        "word",
        "left",
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
