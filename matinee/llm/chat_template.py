r"""Formatting and parsing for the chat template, which renders each turn as ``<|im_start|>role\ntext<|im_end|>\n``.

To prevent special token injection, a backslash is inserted between every ``<`` and a following ``|``. If backslashes
are already present there, one more is added, which makes the escaping reversible. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape_special_tokens(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def turn_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape_special_tokens(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Concatenate the unescaped text of all spans, given as zero-based ``start`` and ``length`` in code points."""
    span_texts = F.transform(
        spans,
        lambda span: unescape_special_tokens(
            F.substr(formatted, span["start"] + 1, span["length"])
        ),
    )
    return F.array_join(span_texts, "")
