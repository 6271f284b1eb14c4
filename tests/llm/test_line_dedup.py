import random
import string
from collections import Counter

import pytest

from matinee.llm import jobs, jobs_sql
from matinee.llm.line_dedup import LineIndex, dedup_lines, drop_frequent_lines
from matinee.sources.outputs import Workspace
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_executed_plan,
    run_corpus_sql,
    create_texts_table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("without_python")


def _normalize_line(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def _assert_matches_reference(deduplicated, rows, min_documents):
    documents = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequencies = Counter(
        key for _, lines in documents for key in set(map(_normalize_line, lines)) - {""}
    )
    expected = Counter()
    for doc_id, lines in documents:
        retained_lines = [
            line
            for line in lines
            if doc_frequencies[_normalize_line(line)] < min_documents
        ]
        expected[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    assert (
        Counter(
            map(
                tuple,
                deduplicated.select("doc_id", "text", "n_lines", "n_dropped").collect(),
            )
        )
        == expected
    )


def _generate_pages(count):
    rng = random.Random(3)
    templates = [
        "line {}",
        "LINE {}\r",
        "\x0b line {}\t",
        "\xa0line {}",
        "É{}",
        "é{}",
        " ",
        "",
    ]
    return [
        (
            doc_id,
            "\n".join(
                rng.choice(templates).format(int(rng.paretovariate(0.6)))
                for _ in range(8)
            ),
        )
        for doc_id in range(100, 100 + count)
    ]


def test_report_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.line_dedup_report(spark, medium_dir),
        run_corpus_sql(medium_dir, jobs_sql.LINE_DEDUP_REPORT),
    )


def test_handles_edge_case_rows_and_conflicting_columns(cramped_spark):
    long_text = "\n".join("line 1" if i % 2 else str(i) for i in range(100_000))
    rows = [
        *_generate_pages(40),
        *EDGE_CASE_ROWS,
        (7, long_text),
        (6, "line 1\nsame id"),
        (None, "line 1"),
        *[(8, "thrice")] * 3,
    ]
    documents = with_conflicting_columns(
        create_texts_table(cramped_spark, rows),
        "n_lines",
        "hashes",
        "batch",
        "document",
        "position",
    )
    deduplicated = dedup_lines(documents, min_documents=3)
    _assert_matches_reference(deduplicated, rows, 3)
    assert deduplicated.columns == [*documents.columns, "n_dropped"]


def test_batches_are_compacted_by_level_and_added_idempotently(cramped_spark, tmp_path):
    rows = _generate_pages(70)
    workspace = Workspace(cramped_spark, str(tmp_path / "an index's home"))
    for batch in [0, 1, 2, 2, 3, 4, 5, 0, 6]:
        LineIndex(workspace, min_documents=4, fan_in=2).add(
            f"day {batch}", create_texts_table(cramped_spark, rows[batch::7])
        )
    index = LineIndex(workspace)
    assert [run.level for run in index.runs] == [2, 1, 0]
    plan = get_executed_plan(index.frequent_lines())
    assert (
        plan.count("Bucketed: true"),
        plan.count("SortMergeJoin"),
        plan.count("Exchange"),
    ) == (3, 2, 1)
    _assert_matches_reference(
        drop_frequent_lines(create_texts_table(cramped_spark, rows), index), rows, 4
    )
    assert not cramped_spark.catalog.listTables()


def test_empty_input_returns_no_rows_and_empty_index_drops_no_lines(spark, workspace):
    assert dedup_lines(create_texts_table(spark, [])).count() == 0
    _assert_matches_reference(
        drop_frequent_lines(
            create_texts_table(spark, _generate_pages(20)), LineIndex(workspace)
        ),
        _generate_pages(20),
        99,
    )
