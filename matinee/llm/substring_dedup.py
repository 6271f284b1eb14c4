"""Remove long word sequences that also occur in an earlier document, using matching statistics on suffix automata.

The corpus is matched against itself, and checking every document against every automaton is infeasible. Documents are
therefore routed by the minimizers (``mark``) of their word windows. A window whose minimizer occurs in no other
document cannot be a duplicate. Every other window gets a routing key (``home``) determined only by its words, and
adjacent windows with the same key form a passage. A reference shard holds the distinct passages for a subset of the
keys, and therefore the first occurrence of every window routed to it. Hashes are used only for routing; the automata
decide what to remove by comparing the actual words.

One size-limited shard holds the most duplicated passages and is always broadcast, so text shared by much of the corpus
is resolved without a shuffle. The other automata are broadcast if their total size is within ``BROADCAST_WORDS``.
Otherwise, each shard is replicated only to the tasks that match passages against it.
"""

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from matinee.functions.arrays import (
    encode,
    list_row_indices,
    find_indices,
    expand_ranges,
    spans,
)
from matinee.limits import Limit
from matinee.llm.columns import bounded_slices, utf8, with_struct_fields, working_name
from matinee.llm.storage import materialize_result
from matinee.llm.suffix_automaton import SuffixAutomaton
from matinee.llm.window_marks import MAX_RUN_LENGTH, TokenizedTexts
from matinee.operators.joins import join_lookup
from matinee.operators.partitioning import bucket, repartition_across_cores
from matinee.operators.tiles import visit_blocks
from matinee.sources.scratch import materialize, releasing_shuffles

MIN_WORDS = 13

# Word limits for a single automaton, and for all automata combined if they are to be broadcast.
SHARD_WORDS = Limit("spark.matinee.automatonWords", 200_000)
BROADCAST_WORDS = Limit("spark.matinee.broadcastWords", 400_000)
STREAMED_PER_SHARD_WORD = 6

# A location (``place``) identifies a section of a row: the row hash in the high bits, the section in the low bits.
SECTION_WINDOWS = 2048
SECTION_BITS = 16

# A minimizer with few locations uses one of them as its routing key, which colocates a duplicated text. One with many
# locations is its own key. One with very many is hot (``CROWDED``): each window gets its own key to avoid shard skew.
FEW_PLACES, MANY_PLACES = 32, 4096
CROWDED = 0

# The hottest minimizers are detected in a sample of the rows and salted, so they are never shuffled to a single task.
ROWS_PER_SAMPLED_ROW = 32
MAX_SPOTTED_MARKS = 100_000

# Role flags: a window is added to the reference only if a later document has its minimizer, and is streamed against
# the reference only if an earlier document does.
REFERENCED, STREAMED = 1, 2

DOCUMENT = ["doc_id", "text_hash"]
OCCURRENCES = "doc_id bigint, place bigint, mark bigint"
PASSAGES = "doc_id bigint, text_hash bigint, start int, n_words int, home bigint, roles tinyint, passage binary"
MATCHES = "doc_id bigint, text_hash bigint, start int, stop int"
CLEANED = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"


def _map_text_slices(
    df: DataFrame, text: str, transform: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Map batch slices to output columns with ``transform``, bounding each slice by the size of its ``text`` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(pc.binary_length(batch[text])):
                yield pa.record_batch(transform(batch[row_slice]), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _minimizer_occurrences(df: DataFrame, min_words: int) -> DataFrame:
    def extract_minimizers(documents: pa.RecordBatch) -> list:
        runs = TokenizedTexts(documents["text"].to_pylist()).mark_runs(min_words)
        sections = runs.starts // SECTION_WINDOWS % (1 << SECTION_BITS)
        locations = (documents["row"].to_numpy()[runs.texts] << SECTION_BITS) + sections
        return [documents["doc_id"].take(runs.texts), locations, runs.marks]

    return _map_text_slices(df, "text", extract_minimizers, OCCURRENCES)


def _sample_hot_minimizers(df: DataFrame, min_words: int) -> DataFrame:
    """Detect hot minimizers in a sample. Each exceeds 1 / ``MAX_SPOTTED_MARKS`` of it, which bounds the result size."""
    sample = _minimizer_occurrences(
        df.where(F.col("row") % ROWS_PER_SAMPLED_ROW == 0), min_words
    )
    counts = materialize(sample.groupBy("mark").count())
    n_sampled = counts.agg(F.sum("count")).first()[0] or 0
    threshold = max(n_sampled / MAX_SPOTTED_MARKS, MANY_PLACES / ROWS_PER_SAMPLED_ROW)
    return counts.where(F.col("count") > threshold).select(
        "mark", F.lit(True).alias("is_spotted")
    )


def _assign_minimizer_homes(df: DataFrame, min_words: int) -> DataFrame:
    """Collect per ``row`` the routing keys (``homes``) of minimizers shared across documents. Hot ones get ``CROWDED``."""
    minimizers = _minimizer_occurrences(df, min_words).withColumn(
        "origin", F.spark_partition_id()
    )
    minimizers = minimizers.join(
        F.broadcast(_sample_hot_minimizers(df, min_words)), "mark", "left"
    )
    salted = minimizers.select(
        "doc_id",
        "place",
        "mark",
        F.when(F.col("is_spotted"), F.col("origin")).alias("salt"),
    )
    aggregates = F.min("doc_id"), F.max("doc_id"), F.min("place"), F.count("*")
    min_id, max_id, min_location, n_locations = (
        agg.over(Window.partitionBy("mark", "salt")) for agg in aggregates
    )
    is_hot = F.isnotnull("salt") | (n_locations > MANY_PLACES)
    routing_key = (
        F.when(is_hot, CROWDED)
        .when(n_locations > FEW_PLACES, F.col("mark"))
        .otherwise(min_location)
    )
    has_later, has_earlier = (
        (is_hot | (F.col("doc_id") != other_id)).cast("int")
        for other_id in (max_id, min_id)
    )
    roles = (REFERENCED * has_later + STREAMED * has_earlier).cast("tinyint")
    assigned = salted.withColumns(
        {
            "row": F.shiftright("place", SECTION_BITS),
            "home": routing_key,
            "roles": roles,
        }
    )
    entries = F.sort_array(F.collect_set(F.struct("mark", "home", "roles")))
    return assigned.where("roles > 0").groupBy("row").agg(entries.alias("homes"))


def _extract_passages(documents: pa.RecordBatch, min_words: int) -> list:
    """Return ``PASSAGES`` columns for the runs of adjacent windows with shared minimizers and the same routing key."""
    runs = (words := TokenizedTexts(documents["text"].to_pylist())).mark_runs(min_words)
    minimizers, routing_keys, roles = (
        values.to_numpy() for values in documents["homes"].flatten().flatten()
    )
    distinct, codes = encode(minimizers)
    shared_runs = np.flatnonzero((run_codes := find_indices(distinct, runs.marks)) >= 0)
    lookup_keys = list_row_indices(documents["homes"]) * len(distinct) + codes
    entries = find_indices(
        lookup_keys, runs.texts[shared_runs] * len(distinct) + run_codes[shared_runs]
    )
    shared_runs = shared_runs[entries >= 0]
    entries = entries[entries >= 0]

    rows, starts, routing_keys = (
        runs.texts[shared_runs],
        runs.starts[shared_runs],
        routing_keys[entries],
    )
    is_boundary = (np.diff(shared_runs, prepend=-2) > 1) | (
        starts % MAX_RUN_LENGTH == 0
    )
    offsets = np.flatnonzero(is_boundary | (routing_keys != np.roll(routing_keys, 1)))
    rows, starts, n_words = (
        rows[offsets],
        starts[offsets],
        np.add.reduceat(runs.sizes[shared_runs], offsets) + min_words - 1,
    )
    routing_columns = routing_keys[offsets], np.bitwise_or.reduceat(
        roles[entries], offsets
    )
    doc_keys = (documents[name].take(rows) for name in DOCUMENT)
    return [
        *doc_keys,
        starts,
        n_words,
        *routing_columns,
        words.passages(words.firsts[rows] + starts, n_words),
    ]


def _maximal_matches(
    automaton: SuffixAutomaton, passages: pa.Table, min_words: int
) -> pa.Table:
    """Return the right-maximal matches of at least ``min_words`` words, as word positions in their documents."""
    lengths = automaton.matching_statistics(passages["passage"], passages["doc_id"])
    sizes = np.asarray(passages["n_words"], np.int64)
    rows = np.arange(len(sizes)).repeat(sizes)
    positions = expand_ranges(np.asarray(passages["start"]), sizes)
    is_extended = np.append(
        (lengths[1:] > lengths[:-1]) & (rows[1:] == rows[:-1]), False
    )[: len(lengths)]
    ends = np.flatnonzero((lengths >= min_words) & ~is_extended)
    stops = (positions[ends] + 1).astype(np.int32)
    doc_keys = {name: passages[name].take(rows[ends]) for name in DOCUMENT}
    return pa.table({**doc_keys, "start": stops - lengths[ends], "stop": stops})


def _split_by_matches(
    automaton: SuffixAutomaton, passages: pa.RecordBatch, min_words: int
) -> list:
    """Emit one passage with no role flags per run of matched windows, and one passage per unmatched window."""
    n_windows = passages["n_words"].to_numpy() - min_words + 1
    words = TokenizedTexts(passages["passage"].to_pylist())
    windows, rows = expand_ranges(words.firsts[:-1], n_windows), np.arange(
        len(n_windows)
    ).repeat(n_windows)
    lengths = automaton.matching_statistics(passages["passage"], passages["doc_id"])
    is_unmatched = lengths[windows + min_words - 1] < min_words
    offsets = np.flatnonzero(
        is_unmatched | np.roll(is_unmatched, 1) | (windows == words.firsts[rows])
    )
    n_words = np.diff(offsets, append=len(windows)) + min_words - 1
    windows, rows, is_unmatched = windows[offsets], rows[offsets], is_unmatched[offsets]
    texts = np.full(len(windows), b"", object)
    texts[is_unmatched] = np.array(
        words.passages(windows[is_unmatched], min_words), object
    )
    starts = passages["start"].to_numpy()[rows] + windows - words.firsts[rows]
    routing_keys = np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts)
    ).view(np.int64)
    routing_columns = routing_keys, is_unmatched * (REFERENCED | STREAMED)
    return [
        *(passages[name].take(rows) for name in DOCUMENT),
        starts,
        n_words,
        *routing_columns,
        texts,
    ]


def _broadcast_automata(
    reference: DataFrame, n_shards: int
) -> Callable[[int], SuffixAutomaton]:
    """Broadcast one automaton per ``block`` and return a loader. Executors build them; the driver handles only bytes."""

    def build_serialized(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": shard["block"][:1],
                "automaton": [pickle.dumps(vars(SuffixAutomaton.build(shard)))],
            }
        )

    automata = (
        reference.repartition(n_shards, "block")
        .groupBy("block")
        .applyInArrow(build_serialized, "block int, automaton binary")
    )
    broadcast = reference.sparkSession.sparkContext.broadcast(dict(automata.collect()))
    return lambda block: SuffixAutomaton(**pickle.loads(broadcast.value[block]))


def _filter_hot_passages(hot_passages: DataFrame, min_words: int) -> DataFrame:
    """Match hot passages against the most duplicated of them. A matched window cannot be a first occurrence."""
    distinct = hot_passages.groupBy("passage").agg(
        F.min("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words")
    )
    n_passages = (
        SHARD_WORDS.value(hot_passages.sparkSession) // (MAX_RUN_LENGTH + min_words) + 1
    )
    most_duplicated = distinct.orderBy(F.desc("n_words"), "doc_id").limit(n_passages)
    load_automaton = _broadcast_automata(
        most_duplicated.withColumn("block", F.lit(0)), 1
    )
    return materialize(
        _map_text_slices(
            hot_passages,
            "passage",
            lambda batch: _split_by_matches(load_automaton(0), batch, min_words),
            PASSAGES,
        )
    )


def _match_against_broadcast(
    reference: DataFrame, passages: DataFrame, n_shards: int, min_words: int
) -> DataFrame:
    """Match passages against broadcast automata, without shuffling the passages."""
    load_automaton = _broadcast_automata(reference, n_shards)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_passages = pa.table(batch).sort_by("block")
            blocks, sizes = np.unique(
                np.asarray(sorted_passages["block"]), return_counts=True
            )
            for block, row_slice in zip(blocks.tolist(), spans(sizes)):
                yield from _maximal_matches(
                    load_automaton(block), sorted_passages[row_slice], min_words
                ).to_batches()

    return passages.mapInArrow(match_batches, MATCHES)


def _stream_through_tiles(
    reference: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Match passages by replicating each shard to their tasks as text, which is an eighth the size of its automaton."""

    def match_tile(shard: pa.Table, tile_passages: pa.Table) -> list[pa.RecordBatch]:
        return _maximal_matches(
            SuffixAutomaton.build(shard), tile_passages, min_words
        ).to_batches()

    tile_words = STREAMED_PER_SHARD_WORD * SHARD_WORDS.value(passages.sparkSession)
    return visit_blocks(
        reference, passages, F.col("n_words"), tile_words, match_tile, MATCHES
    )


def _text_hash() -> Column:
    """Hash the text to distinguish rows with the same id."""
    return F.xxhash64(utf8("text"))


def _find_repeated_spans(documents: DataFrame, min_words: int) -> DataFrame:
    """Return the word ``spans``, possibly overlapping, that each row shares with rows that have a smaller id."""
    spark = documents.sparkSession
    df = documents.select(
        F.col("doc_id").cast("bigint"),
        utf8("text").alias("text"),
        _text_hash().alias("text_hash"),
    )
    df = repartition_across_cores(df.dropna(subset="doc_id")).withColumn(
        "row", F.shiftright(F.xxhash64(*DOCUMENT), SECTION_BITS)
    )
    with_routing_keys = join_lookup(df, _assign_minimizer_homes(df, min_words), "row")
    passages = materialize(
        _map_text_slices(
            with_routing_keys,
            "text",
            partial(_extract_passages, min_words=min_words),
            PASSAGES,
        )
    )
    if not (hot_passages := passages.where(F.col("home") == CROWDED)).isEmpty():
        passages = passages.where(F.col("home") != CROWDED).union(
            _filter_hot_passages(hot_passages, min_words)
        )
    hot_matches = passages.where("roles = 0").selectExpr(
        *DOCUMENT, "start", "start + n_words AS stop"
    )

    reference_passages, passages = (
        passages.where(f"roles & {role} > 0").drop("roles")
        for role in (REFERENCED, STREAMED)
    )
    reference = materialize(
        reference_passages.groupBy("home", "passage", "n_words").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    n_words = reference.agg(F.sum("n_words")).first()[0] or 0
    n_shards = SHARD_WORDS.pieces(spark, n_words)
    sharded = (
        side.withColumn("block", bucket(n_shards, "home")).drop("home")
        for side in (reference, passages)
    )
    if BROADCAST_WORDS.allows(spark, n_words):
        matches = _match_against_broadcast(*sharded, n_shards, min_words)
    else:
        matches = _stream_through_tiles(*sharded, min_words)
    sorted_spans = F.sort_array(F.collect_set(F.array("start", "stop")))
    return (
        matches.union(hot_matches).groupBy(*DOCUMENT).agg(sorted_spans.alias("spans"))
    )


def _remove_spans(text: bytes, repeats: list[list[int]] | None) -> tuple:
    words, merged_spans = text.split(), []
    for start, stop in repeats or ():
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(stop, merged_spans[-1][1])
        else:
            merged_spans.append((start, stop))
    gaps = pairwise([(0, 0), *merged_spans, (len(words), len(words))])
    remaining_words = (
        list(chain.from_iterable(words[before[1] : after[0]] for before, after in gaps))
        if merged_spans
        else words
    )
    return (
        b" ".join(remaining_words),
        len(words),
        len(words) - len(remaining_words),
        merged_spans,
    )


def _cleaned_text_column(repeats: Column) -> Column:
    """Build the ``CLEANED`` struct column. The UDF returns the text as bytes so that invalid UTF-8 is preserved."""
    binary_schema = StructType.fromDDL(CLEANED.replace("text string", "text binary"))
    arrow_type = to_arrow_type(binary_schema)

    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for row_slice in bounded_slices(pc.binary_length(texts)):
                yield pa.array(
                    list(
                        map(
                            _remove_spans,
                            texts[row_slice].to_pylist(),
                            span_lists[row_slice].to_pylist(),
                        )
                    ),
                    arrow_type,
                )

    return (
        F.arrow_udf(clean, binary_schema)
        .asNondeterministic()(utf8("text"), repeats)
        .cast(StructType.fromDDL(CLEANED))
    )


def remove_repeated_spans(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that occurs in a row with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Spans are matched against the original input, and the
    remaining words are joined with single spaces. Adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (zero-based word positions, stop exclusive), overwriting existing columns with those names. Other
    columns are passed through.

    Returns one row per input row. A null or empty text has no words and becomes an empty string, and texts are never
    truncated. A text is not deduplicated against itself or rows with the same id, so duplicate rows give identical
    output. Rows with a null id are excluded from both sides of the matching. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("a run needs at least one word")
    with releasing_shuffles(documents.sparkSession):
        repeated_spans = materialize_result(
            documents.sparkSession, lambda: _find_repeated_spans(documents, min_words)
        )
    join_key = working_name("document")
    spans_col = working_name("spans")
    keyed = documents.withColumn(
        join_key,
        F.struct(F.col("doc_id").cast("bigint"), _text_hash().alias("text_hash")),
    )
    joined = keyed.join(
        repeated_spans.select(
            F.struct(*DOCUMENT).alias(join_key), F.col("spans").alias(spans_col)
        ),
        join_key,
        "left",
    )
    return with_struct_fields(joined, _cleaned_text_column(F.col(spans_col))).drop(
        join_key, spans_col
    )
