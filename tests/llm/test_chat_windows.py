"""Tests for chat windowing. All conversations are synthetic, including those that imitate chat template markers."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from matinee.llm import jobs, jumps
from matinee.llm.chat_template import TURN_END, TURN_START
from matinee.llm.chat_windows import (
    TEMPLATE_TOKENS,
    WindowBudget,
    conversation_checksums,
    format_windows,
)
from matinee.llm.tables import CORPUS_TABLES
from matinee.sources.tables import create_small_table
from tests.llm.corpus import (
    LONG_DOC_WORDS,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

TURNS_SCHEMA = CORPUS_TABLES["conversations"]
ADVERSARIAL_FRAGMENTS = [
    TURN_START,
    TURN_END,
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "$1",
    "assistant",
    "🎬",
    " ",
]

pytestmark = pytest.mark.usefixtures("without_python")


def _make_budget(section_turns):
    return WindowBudget(
        100,
        history_tokens=35,
        history_turns=2,
        section_turns=section_turns,
        count_tokens=F.length,
    )


def _make_chat_rows():
    rng, rows = random.Random(1), []
    for conv_id in range(30):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "system"], [5, 5, 1], k=conv_id
        )
        rows += [
            (conv_id, 7 * turn, role, f"{turn}é" * rng.choice([1, 3, 8, 50]))
            for turn, role in enumerate(roles)
        ]
    return rows


def _expected_windows(turns, budget):
    """Yield reference windows, built by greedily packing turns in order."""

    def count_tokens(window_turns):
        return sum(len(text) + TEMPLATE_TOKENS for _, text in window_turns)

    system = turns[:1] if turns[0][0] == "system" else []
    # Each window is (position of the first new turn, repeated context turns, new turns).
    windows = [(0, [], turns[: len(system) + 1])]
    for position, turn in list(enumerate(turns))[len(system) + 1 :]:
        _, context, new_turns = windows[-1]
        if count_tokens([*context, *new_turns, turn]) <= budget.max_tokens:
            new_turns.append(turn)
            continue
        history = turns[max(len(system), position - budget.history_turns) : position]
        while history and count_tokens(history) > min(
            budget.history_tokens, budget.max_tokens - count_tokens([*system, turn])
        ):
            history = history[1:]
        windows.append((position, system + history, [turn]))
    for first_turn, context, new_turns in windows:
        text = "".join(
            f"{TURN_START}{role}\n{text}{TURN_END}"
            for role, text in context + new_turns
        )
        n_tokens = count_tokens(context + new_turns)
        targets = [text for role, text in new_turns if role == "assistant"]
        yield first_turn, len(
            context
        ), n_tokens, n_tokens > budget.max_tokens, text, targets


def _assert_round_trip(windows, rows):
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    actual = {
        row.conv_id: row[1:5] for row in conversation_checksums(windows).collect()
    }
    assert actual.keys() == expected.keys()
    for conv_id, turns in expected.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        assert actual[conv_id] == (len(turns), digests[0], len(loss_text), digests[1])


@pytest.mark.parametrize(
    "session, section_turns", [("spark", 10_000), ("spark", 256), ("cramped_spark", 7)]
)
def test_windows_match_sequential_reference(
    session, section_turns, request, monkeypatch
):
    monkeypatch.setattr(jumps, "STRETCHES_PER_LEVEL", 5)
    short_turns = [
        (98, turn, "assistant" if turn else "system", "ok" * (turn % 17 // 15))
        for turn in range(600)
    ]
    rows = [*_make_chat_rows(), *short_turns, (99, 0, "system", "alone")]
    budget = _make_budget(section_turns)
    windows = format_windows(
        create_small_table(request.getfixturevalue(session), rows[::-1], TURNS_SCHEMA),
        budget,
    )
    actual = [
        (
            *row[:-2],
            [row.text[start : start + length] for start, length in row.loss_spans],
        )
        for row in windows.collect()
    ]
    expected = [
        (conv_id, *window)
        for conv_id in sorted({row[0] for row in rows})
        for window in _expected_windows(
            [row[2:] for row in rows if row[0] == conv_id], budget
        )
    ]
    assert sorted(actual) == expected
    assert {window[2] for window in expected} == {0, 1, 2, 3} and any(
        window[4] for window in expected
    )
    _assert_round_trip(windows, rows)


@pytest.mark.parametrize("section_turns, n_groupings", [(256, 1), (7, 3)])
def test_checksums_reshuffle_only_split_conversations(
    spark, section_turns, n_groupings
):
    rows = _make_chat_rows()
    windows = format_windows(
        create_small_table(spark, rows, TURNS_SCHEMA).repartition(3),
        _make_budget(section_turns),
    )
    turn_counts = Counter(row[0] for row in rows)
    assert all(
        row.divided == (turn_counts[row.conv_id] > section_turns)
        for row in windows.collect()
    )
    assert (
        get_executed_plan(conversation_checksums(windows)).count(
            "Exchange hashpartitioning(conv_id"
        )
        == n_groupings
    )


def test_text_and_role_cannot_inject_turn_markers(spark):
    rng = random.Random(2)
    fuzz_texts = [
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))
        for _ in range(600)
    ]
    rows = [
        (n % 40, n, fuzz_texts[-n] if n % 3 else "assistant", text)
        for n, text in enumerate(fuzz_texts)
    ]
    windows = format_windows(
        create_small_table(spark, rows, TURNS_SCHEMA), WindowBudget(max_tokens=10_000)
    )
    assert sum(row.text.count("<|") for row in windows.collect()) == 2 * len(rows)
    _assert_round_trip(windows, rows)


def test_handles_nulls_ties_duplicates_long_turns_and_conflicting_columns(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, "who"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", ""),
    ]
    rows += [
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, "assistant", "c"),
        (2, 5, "assistant", "c"),
    ]
    rows += [(None, turn % 3, "assistant", f"t{turn % 4}") for turn in range(20)]
    rows += [
        (3, 0, "assistant", generate_prose(LONG_DOC_WORDS, 3)),
        (4, None, None, None),
    ]
    turns = with_conflicting_columns(
        create_small_table(spark, rows, TURNS_SCHEMA),
        "position",
        "section",
        "n_tokens",
        "turns",
        "conversation",
    )
    _assert_round_trip(format_windows(turns, _make_budget(section_turns=6)), rows)


def test_empty_input_produces_no_windows(spark):
    assert (
        conversation_checksums(
            format_windows(create_small_table(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


def test_windows_within_estimated_budget_fit_with_real_tokenizer(spark, medium_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    windows = (
        jobs.training_windows(spark, medium_dir).where("NOT over_budget").collect()
    )
    assert (
        800
        < max(len(tokenizer.encode(row.text)) for row in windows)
        <= WindowBudget().max_tokens
    )
