"""Split conversations into training windows within a token budget, using only built-in Spark functions.

Prefix sums of the per-turn token counts split a conversation into spans of whole turns. Every window starts with the
conversation's leading system turn, if any, and repeats some history before its new turns. Only new assistant turns are
loss targets, so each is trained on once.

A task holds one section of a conversation at a time. Long conversations are numbered across tasks and split into
sections, each with a copy of the system turn and of the preceding history. Section boundaries align with window
boundaries, which are computed from the token counts alone. All other conversations are shuffled once, by ``conv_id``,
so a later grouping by conversation can reuse that partitioning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.chat_template import (
    TURN_END,
    escape_special_tokens,
    parse_turns,
    extract_masked_text,
    turn_header,
)
from matinee.llm.columns import null_to_empty
from matinee.llm.jumps import trace_path_segments
from matinee.llm.numbering import with_row_numbers
from matinee.sources.scratch import materialize

# Per-turn template overhead: two special tokens, two newlines and the role.
TEMPLATE_TOKENS = 5
TURN_ORDER = ("unnumbered", "turn", "role", "text", "n_tokens")


def estimated_tokens(text: Column) -> Column:
    """Estimate subword tokens conservatively: one per two ASCII letters or per other byte, ignoring single spaces."""
    return (
        F.regexp_count(text, F.lit("[A-Za-z]{1,2}|[^ ]| (?= )"))
        + F.octet_length(text)
        - F.length(text)
    )


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits. ``count_tokens`` receives the text column and may return an input column of exact counts.

    ``section_turns`` controls the amount of work per task and does not affect the resulting windows.
    """

    max_tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    section_turns: int = 256
    count_tokens: Callable[[Column], Column] = estimated_tokens

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("a section must have more turns than the history")


def _prefix_sums(values: Column) -> Column:
    """Return an array whose element ``i`` is the sum of the first ``i`` values."""
    return F.aggregate(
        values,
        F.array(F.lit(0)),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )


def _is_leading_system_turn() -> Column:
    return (F.col("position") == 0) & (F.col("role") == "system")


def _next_window_starts(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """For a window starting at each ``position``, compute the ``target`` position at which the next window starts.

    Token counts are processed in overlapping chunks, each padded with the preceding history and with as many following
    turns as a window can hold.
    """
    max_window_turns = max(budget.max_tokens // TEMPLATE_TOKENS, 1)
    chunk_size = max(budget.section_turns, max_window_turns)
    position = F.col("position")
    chunk_ids = F.sequence(
        F.floor((position - max_window_turns) / chunk_size),
        F.floor((position + budget.history_turns) / chunk_size),
    )
    counts = turns.select(
        "conversation",
        "position",
        "n_tokens",
        "room",
        F.explode(chunk_ids).alias("stretch"),
    )
    by_position = Window.partitionBy("conversation", "stretch").orderBy("position")
    counts = counts.withColumn(
        "before", F.sum("n_tokens").over(by_position) - F.col("n_tokens")
    )
    counts = counts.withColumn(
        "recent",
        F.collect_list("before").over(
            by_position.rowsBetween(-budget.history_turns, 0)
        ),
    )

    history_budget = F.greatest(
        F.least(F.lit(budget.history_tokens), F.col("room") - F.col("n_tokens")),
        F.lit(0),
    )
    limit = F.array_min(
        F.filter("recent", lambda offset: F.col("before") - offset <= history_budget)
    ) + F.col("room")
    events = (
        "stack(2, before + n_tokens, false, window_limit, true) AS (tokens, is_limit)"
    )
    events = counts.withColumn("window_limit", limit).selectExpr(
        "conversation", "stretch", "position", events
    )
    by_tokens = Window.partitionBy("conversation", "stretch").orderBy(
        "tokens", "is_limit"
    )
    last_fitting = F.max(F.when(~F.col("is_limit"), position)).over(by_tokens)
    window_ends = events.withColumn("target", F.greatest(last_fitting, position) + 1)
    deduplicated = window_ends.where(
        F.col("is_limit") & (F.col("stretch") == F.floor(position / chunk_size))
    )
    return deduplicated.select("conversation", "position", "target")


def _assign_sections(
    turns: DataFrame, max_turns: int, budget: WindowBudget
) -> DataFrame:
    """Return the turns of long conversations with their ``position``, once for every ``section`` that needs them.

    A section is identified by the position of its first non-copied turn.
    """
    numbered = with_row_numbers(turns, "number", "conversation", *TURN_ORDER)
    position = F.col("position")
    system_tokens = F.min_by(
        F.when(F.col("role") == "system", F.col("n_tokens")).otherwise(0), "number"
    )
    conv_stats = F.min("number").alias("first"), (
        budget.max_tokens - system_tokens
    ).alias("room")
    conv_stats = materialize(numbered.groupBy("conversation").agg(*conv_stats))
    positioned = numbered.join(conv_stats, "conversation").withColumn(
        "position", F.col("number") - F.col("first")
    )

    next_starts = materialize(
        _next_window_starts(positioned.where(~_is_leading_system_turn()), budget)
    )
    first_starts = conv_stats.select(
        "conversation",
        (F.col("room") < budget.max_tokens).cast("bigint").alias("position"),
    )
    segments = trace_path_segments(
        next_starts,
        first_starts,
        "conversation",
        chunk_size := max(budget.section_turns, 2),
        max_turns,
    )
    sections = materialize(
        segments.selectExpr(
            "conversation",
            f"if(position < {chunk_size}, 0, position) AS section",
            "target",
        )
    )

    history_start = F.col("section") - budget.history_turns
    chunk_ids = F.sequence(
        F.floor(history_start / chunk_size), F.floor((F.col("target") - 1) / chunk_size)
    )
    dialogue = positioned.where(~_is_leading_system_turn()).withColumn(
        "stretch", F.floor(position / chunk_size)
    )
    dialogue = dialogue.join(
        sections.withColumn("stretch", F.explode(chunk_ids)),
        ["conversation", "stretch"],
    )
    dialogue = dialogue.where(
        (history_start <= position) & (position < F.col("target"))
    ).drop("stretch")
    assigned = dialogue.unionByName(
        positioned.where(_is_leading_system_turn()).join(sections, "conversation")
    )
    return assigned.select(
        *turns.columns,
        "position",
        "section",
        (position < F.col("section")).alias("copied"),
    )


def _build_sections(
    conversations: DataFrame, budget: WindowBudget
) -> Iterator[DataFrame]:
    """Yield a DataFrame of unsplit conversations, then one with the sections of any ``divided`` conversations.

    Each row holds its ordered ``turns``. The first ``n_copied`` are copied from earlier sections, and ``n_system``
    (0 or 1) indicates whether the first is the conversation's leading system turn.
    """
    turns = conversations.select(
        "conv_id",
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        (
            F.greatest(budget.count_tokens(null_to_empty("text")), F.lit(0)).cast("int")
            + TEMPLATE_TOKENS
        ).alias("n_tokens"),
    )
    long_convs = materialize(
        turns.groupBy("conversation")
        .count()
        .where(F.col("count") > budget.section_turns)
    )
    max_turns = long_convs.agg(F.max("count")).first()[0]
    short_conv_turns = (
        turns.join(long_convs, "conversation", "left_anti") if max_turns else turns
    )
    short_convs = short_conv_turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*TURN_ORDER))).alias("turns")
    )
    yield short_convs.selectExpr(
        "*",
        "0L AS section",
        "0 AS n_copied",
        "int(turns[0].role = 'system') AS n_system",
        "false AS divided",
    )
    if max_turns:
        assigned = _assign_sections(
            turns.join(long_convs, "conversation", "left_semi"), max_turns, budget
        )
        yield assigned.groupBy("conv_id", "section").agg(
            F.sort_array(F.collect_list(F.struct("position", *TURN_ORDER))).alias(
                "turns"
            ),
            F.count_if("copied").cast("int").alias("n_copied"),
            F.count_if(_is_leading_system_turn()).cast("int").alias("n_system"),
            F.lit(True).alias("divided"),
        )


def _window_spans(budget: WindowBudget) -> Column:
    """Pack turns greedily into windows, returning the indices where each one's ``history`` and new turns ``start``."""
    turns = F.col("turns")
    token_sums = F.col("sums")
    n_system = F.col("n_system")
    available_tokens = budget.max_tokens - token_sums[n_system]

    def create_span(start: Column) -> Column:
        history_budget = F.least(
            F.lit(budget.history_tokens),
            available_tokens - F.get(turns, start)["n_tokens"],
        )
        candidates = F.sequence(
            F.greatest(n_system, start - budget.history_turns), start
        )
        valid_starts = F.filter(
            candidates,
            lambda i: (i == start)
            | (token_sums[start] - token_sums[i] <= history_budget),
        )
        return F.struct(
            F.array_min(valid_starts).alias("history"), start.alias("start")
        )

    def add_turn(spans: Column, turn: Column) -> Column:
        fits = (
            token_sums[turn + 1] - token_sums[F.element_at(spans, -1)["history"]]
            <= available_tokens
        )
        return F.when(fits, spans).otherwise(F.array_append(spans, create_span(turn)))

    first_new_turn = F.greatest("n_copied", n_system)
    remaining_turns = F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1), lambda turn: turn > first_new_turn
    )
    return F.aggregate(remaining_turns, F.array(create_span(first_new_turn)), add_turn)


def _build_window(span: Column, index: Column) -> Column:
    turns = F.col("turns")
    n_system = F.col("n_system")
    history = span["history"]
    start = span["start"]
    stop = F.coalesce(F.get("spans", index + 1)["start"], F.size(turns))
    is_continuation = ((F.col("section") > 0) | (index > 0)).cast("int")
    return F.struct(
        (is_continuation * (F.col("section") + start - F.col("n_copied"))).alias(
            "first_turn"
        ),
        (is_continuation * (n_system + start - history)).alias("n_repeated"),
        F.concat(
            F.slice(turns, 1, n_system), F.slice(turns, history + 1, stop - history)
        ).alias("turns"),
    )


def _render_turn(turn: Column, index: Column) -> Column:
    header = turn_header(turn["role"])
    return F.struct(
        F.concat(header, escape_special_tokens(turn["text"]), F.lit(TURN_END)).alias(
            "text"
        ),
        F.length(header).alias("header_length"),
        ((turn["role"] == "assistant") & (index >= F.col("n_repeated"))).alias(
            "is_target"
        ),
    )


def _loss_span(turn: Column, offset: Column) -> Column:
    length = F.length(turn["text"]) - turn["header_length"] - len(TURN_END)
    return F.when(
        turn["is_target"],
        F.struct(
            (offset + turn["header_length"]).alias("start"), length.alias("length")
        ),
    )


def _build_windows(sections: DataFrame, budget: WindowBudget) -> DataFrame:
    with_spans = sections.withColumn(
        "sums", _prefix_sums(F.col("turns.n_tokens"))
    ).withColumn("spans", _window_spans(budget))
    exploded_window = F.explode(F.transform("spans", _build_window))
    # Spark prunes an empty branch through explode, but not through inline.
    windows = with_spans.withColumn("window", exploded_window).select(
        "conv_id", "divided", "window.*"
    )
    n_tokens = F.element_at(_prefix_sums(F.col("turns.n_tokens")), -1)
    offsets = _prefix_sums(F.transform("rendered.text", lambda text: F.length(text)))
    return windows.withColumns(
        {"n_tokens": n_tokens, "rendered": F.transform("turns", _render_turn)}
    ).select(
        "conv_id",
        "first_turn",
        "n_repeated",
        "n_tokens",
        (F.col("n_tokens") > budget.max_tokens).alias("over_budget"),
        F.array_join("rendered.text", "").alias("text"),
        F.array_compact(F.zip_with("rendered", offsets, _loss_span)).alias(
            "loss_spans"
        ),
        "divided",
    )


def format_windows(
    conversations: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    The output has ``conv_id``, ``first_turn`` (the number of turns covered by earlier windows), ``n_repeated`` (the
    number of leading turns repeated from those windows), ``n_tokens``, ``over_budget``, the formatted ``text``, its
    ``loss_spans``, and ``divided`` (whether the conversation has more than one section).

    Turns are never truncated: one that exceeds the budget gets its own window, flagged ``over_budget``. A null text or
    role is treated as empty, null turn numbers sort last, and ties are broken by role and text. Duplicate rows are
    kept as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are ignored, and an
    empty input produces no windows.
    """
    return reduce(
        DataFrame.union,
        (
            _build_windows(sections, budget)
            for sections in _build_sections(conversations, budget)
        ),
    )


def _compute_checksums(windows: DataFrame) -> DataFrame:
    text = F.col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    content = F.struct(
        "first_turn",
        lines.alias("turns"),
        extract_masked_text(text, F.col("loss_spans")).alias("loss"),
    )
    parsed = windows.select(
        "conv_id", content.alias("content"), F.length(text).alias("n_chars")
    )
    grouped = parsed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("content")).alias("windows"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    turns = F.flatten("windows.turns")
    loss_text = F.array_join("windows.loss", "")
    return grouped.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").alias("n_windows"),
    )


def conversation_checksums(windows: DataFrame) -> DataFrame:
    """Parse the formatted windows, then count and hash each conversation's turns and the text under its loss mask.

    Partial SHA-256 digests cannot be merged, so unlike formatting, this audit collects a conversation into one row.
    Divided conversations are aggregated separately so that the others avoid a second shuffle.
    """
    return _compute_checksums(windows.where("NOT divided")).union(
        _compute_checksums(windows.where("divided"))
    )
