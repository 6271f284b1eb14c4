"""Measure the vocabulary divergence between each source and the other sources in the same language.

Divergence is the triangular discrimination of two sources' smoothed term frequencies, as an integer scaled by 1e9. A
term's contribution depends only on its two counts, and most terms have the same few small counts, so terms are not
scored individually. Instead, each (source, count level) is one-hot encoded over the terms. Multiplying that matrix by
its transpose gives the contingency tables of all source pairs at once, and only the nonzero cells are scored.

The multiplication runs in blocks of a few thousand terms and a few dozen sources, regardless of the input size.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from matinee.functions.ordering import top_k_per_group
from matinee.llm.columns import bounded_slices, utf8
from matinee.operators.partitioning import index_sequence, repartition_across_cores
from matinee.sources.scratch import materialize

MIN_DOCUMENTS = 10
N_DISTINCTIVE_TERMS = 10
SHARE_SCALE = 1_000_000_000
PSEUDO_COUNT = 2

TERMS_PER_BLOCK = 8192
SOURCES_PER_PANEL = 32
LEVELS_PER_SOURCE = 16
COUNT_SLICE_BYTES = 8 << 20

GROUP = ["lang", "source"]
TERM_COUNTS_SCHEMA = (
    "lang binary, source binary, term binary, n bigint, n_documents bigint"
)
PAIR_DIVERGENCE_SCHEMA = "lang binary, source binary, item binary, price bigint, n_priced bigint, absent_price bigint"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())
_TERM_TRANSLATION = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    return np.asarray(pc.dictionary_encode(values).indices, np.int64)


def _count_batch_terms(documents: pa.RecordBatch) -> pa.RecordBatch:
    normalized = pa.array(
        [text.translate(_TERM_TRANSLATION) for text in documents["text"].to_pylist()],
        pa.binary(),
    )
    token_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    terms = pc.dictionary_encode(token_lists.flatten().view(pa.binary()))
    n_rows = documents.num_rows
    rows = np.asarray(pc.list_parent_indices(token_lists))
    group_ids = _dictionary_codes(
        pa.array(
            _dictionary_codes(documents["lang"]) * n_rows
            + _dictionary_codes(documents["source"])
        )
    )

    # Pack (group, term) into one integer key. A posting is such a key combined with a row that contains the term.
    term_keys = group_ids[rows] * len(terms.dictionary) + np.asarray(terms.indices)
    postings, frequencies = np.unique(term_keys * n_rows + rows, return_counts=True)
    key_offsets = np.flatnonzero(np.diff(postings // n_rows, prepend=-1))
    term_keys, rows = np.divmod(postings[key_offsets], n_rows)
    counts = {
        **{name: documents[name].take(rows) for name in GROUP},
        "term": terms.dictionary.take(term_keys % len(terms.dictionary)),
        "n": np.add.reduceat(frequencies, key_offsets),
        "n_documents": np.diff(key_offsets, append=len(postings)),
    }
    return pa.record_batch(counts).filter(pc.not_equal(counts["term"], b""))


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]), COUNT_SLICE_BYTES
        ):
            yield _count_batch_terms(batch[row_slice])


def _frequent_term_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count terms per group (``n``) and language (``lang_n``), keeping those that reach ``min_documents`` per language."""
    partial_counts = repartition_across_cores(texts).mapInArrow(
        _partial_counts, TERM_COUNTS_SCHEMA
    )
    counts = partial_counts.groupBy(*GROUP, "term").agg(
        F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents")
    )
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_n": F.sum("n").over(term_window),
        "n_documents": F.sum("n_documents").over(term_window),
    }
    return (
        counts.withColumns(totals)
        .where(F.col("n_documents") >= min_documents)
        .drop("n_documents")
    )


def _group_totals(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row per input group, with its ``total`` count of vocabulary terms and language-level statistics."""
    zero_counts = texts.select(*GROUP, F.lit(0).alias("n"))
    groups = (
        zero_counts.union(counts.select(zero_counts.columns))
        .groupBy(*GROUP)
        .agg(F.sum("n").alias("total"))
    )
    lang_totals = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    vocab_sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"))
    return (
        groups.join(lang_totals, "lang")
        .join(vocab_sizes, "lang", "left")
        .fillna({"n_terms": 0})
    )


def _smoothed_share(count: str, total: str) -> Column:
    """Return the smoothed relative frequency, scaled by 1e9 and at least 1. Decimals keep it exact for any count."""
    scaled = f"CAST({count} + {PSEUDO_COUNT} AS decimal(20, 0)) * {SHARE_SCALE}"
    return F.expr(f"1 + {scaled} div greatest({total} + {PSEUDO_COUNT} * n_terms, 1)")


def _term_divergence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left - right) ** 2 // (left + right)


def contingency_tables(
    levels: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse (left level, right level, term count) arrays from a term-by-source matrix of count levels.

    Rows are split recursively until each chunk has few distinct levels. Counts up to 2**24 are exact in float32.
    """
    distinct_levels, columns = np.unique(levels, return_inverse=True)
    if (
        len(distinct_levels) > LEVELS_PER_SOURCE * levels.shape[1]
        or len(levels) > TERMS_PER_BLOCK
    ):
        for half in np.array_split(levels, 2):
            yield from contingency_tables(half)
        return
    indicators = np.zeros((len(levels), len(distinct_levels)), np.float32)
    np.put_along_axis(indicators, columns.reshape(levels.shape), 1, axis=1)
    cooccurrences = indicators.T @ indicators
    left, right = cooccurrences.nonzero()
    yield distinct_levels[left], distinct_levels[right], cooccurrences[
        left, right
    ].astype(np.int64)


def _block_divergences(groups: pa.Table, counts: pa.Table) -> pa.Table:
    """Return each assigned group pair's divergence over the block's terms, and that of a term absent from both."""
    term_ids = _dictionary_codes(counts["term"].combine_chunks())
    absent_shares = np.asarray(groups["absent_share"])
    shares = np.tile(absent_shares, (term_ids.max(initial=-1) + 1, 1))
    shares[term_ids, np.asarray(pc.index_in(counts["source"], groups["source"]))] = (
        np.asarray(counts["share"])
    )

    # Encode each count level as (share, group). Sort by frequency, since terms of similar frequency use the same levels.
    levels = shares[np.argsort(shares.sum(axis=1))] * len(absent_shares) + np.arange(
        len(absent_shares)
    )
    divergences = np.zeros((len(absent_shares), len(absent_shares)), np.int64)
    for left, right, n_terms in contingency_tables(levels):
        (left_shares, rows), (right_shares, columns) = np.divmod(
            left, len(absent_shares)
        ), np.divmod(right, len(absent_shares))
        np.add.at(
            divergences,
            (rows, columns),
            n_terms * _term_divergence(left_shares, right_shares),
        )

    is_assigned = np.equal.outer(
        np.asarray(groups["facing"]), np.asarray(groups["panel"])
    )
    rows, columns = (is_assigned & ~np.eye(len(absent_shares), dtype=bool)).nonzero()
    pairs = {
        **{name: groups[name].take(rows) for name in GROUP},
        "item": groups["source"].take(columns),
        "price": divergences[rows, columns],
        "n_priced": np.full(len(rows), len(shares)),
        "absent_price": _term_divergence(absent_shares[rows], absent_shares[columns]),
    }
    return pa.table(pairs)


def _pair_divergences(
    shares: DataFrame, groups: DataFrame, terms_per_block: int, sources_per_panel: int
) -> DataFrame:
    """Compute pairwise divergences in blocks of two panels (hash buckets of sources) and one hash bucket of terms."""
    n_panels = F.ceil(F.col("n_sources") / sources_per_panel).cast("int")
    n_term_buckets = F.greatest(
        F.ceil(F.col("n_terms") / terms_per_block), F.lit(1)
    ).cast("int")

    def group_by_block(
        df: DataFrame, term_bucket: Column, *columns: str | Column
    ) -> GroupedData:
        panels = {
            "panel": F.pmod(F.xxhash64("source"), n_panels),
            "facing": F.explode(index_sequence(n_panels)),
        }
        replicated = df.withColumn("term_share", term_bucket).withColumns(panels)
        panel_pair = F.least(*panels).alias("low"), F.greatest(*panels).alias("high")
        return replicated.select(*GROUP, *panel_pair, "term_share", *columns).groupBy(
            "lang", "low", "high", "term_share"
        )

    absent_share = _smoothed_share("0", "total").alias("absent_share")
    source_blocks = group_by_block(
        groups,
        F.explode(index_sequence(n_term_buckets)),
        "panel",
        "facing",
        absent_share,
    )
    term_blocks = group_by_block(
        shares, F.pmod(F.xxhash64("term"), n_term_buckets).cast("int"), "term", "share"
    )
    partial_sums = source_blocks.cogroup(term_blocks).applyInArrow(
        _block_divergences, PAIR_DIVERGENCE_SCHEMA
    )
    sums = partial_sums.groupBy(*GROUP, "item", "absent_price").agg(
        *(F.sum(name).alias(name) for name in ("price", "n_priced"))
    )
    return sums.join(groups, GROUP).selectExpr(
        *GROUP, "item", "price + (n_terms - n_priced) * absent_price AS value"
    )


def _overused_terms(shares: DataFrame) -> DataFrame:
    overused = shares.withColumn(
        "usual", _smoothed_share("lang_n", "lang_total")
    ).where("share > usual")
    return overused.selectExpr(
        *GROUP,
        "term AS item",
        "(share - usual) * (share - usual) div (share + usual) AS value",
    )


def audit_sources(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    n_distinctive_terms: int = N_DISTINCTIVE_TERMS,
    terms_per_block: int = TERMS_PER_BLOCK,
    sources_per_panel: int = SOURCES_PER_PANEL,
) -> DataFrame:
    """Return two rankings of ``item`` by ``value`` (scaled by 1e9) for each ``lang`` and ``source``.

    Rows with ``part`` 'pair' rank the language's other sources by their divergence from this one. Rows with 'term'
    rank the source's top ``n_distinctive_terms`` overused terms by their contribution to its divergence from the whole
    language. Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary
    holds the terms found in at least ``min_documents`` of its rows. The last two arguments only tune the block size
    and do not affect the result.

    A null ``text``, ``lang`` or ``source`` is treated as empty, texts are never truncated, and duplicate rows are each
    counted. A source with no terms is still compared, and all divergences are 0 if the vocabulary is empty. Ties are
    broken by ``item`` in ascending byte order. Empty input returns no rows, and other columns are ignored.
    """
    texts = documents.select(*(utf8(name).alias(name) for name in (*GROUP, "text")))
    counts = materialize(_frequent_term_counts(texts, min_documents))
    groups = materialize(_group_totals(texts, counts))
    shares = counts.join(groups.toDF(*groups.columns), GROUP).withColumn(
        "share", _smoothed_share("n", "total")
    )

    order = [F.desc("value"), F.col("item")]
    pairs = _pair_divergences(shares, groups, terms_per_block, sources_per_panel)
    rankings = {
        "pair": pairs.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*order))
        ),
        "term": top_k_per_group(
            _overused_terms(shares), GROUP, order, n_distinctive_terms
        ),
    }
    pairs, terms = (
        ranked.withColumn("part", F.lit(part)) for part, ranked in rankings.items()
    )
    return pairs.unionByName(terms).selectExpr(
        "string(lang) AS lang",
        "string(source) AS source",
        "part",
        "string(item) AS item",
        "value",
        "rank",
    )
