"""Pipeline tests on a synthetic corpus with injected junk, boilerplate, duplicates and benchmark contamination."""

import shutil
from functools import partial

import pytest

import corpus_pipeline
from matinee.llm.sentence_pieces import PieceModel, detokenize
from matinee.llm.tables import CORPUS_TABLES
from matinee.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = CORPUS_TABLES["documents"]
FOOTER = generate_prose(12, "footer")
ITEM = generate_prose(25, "item")
CLEAN_DOCS = {
    doc_id: f"{generate_prose(40 + doc_id, doc_id)}\n{generate_prose(150 - doc_id, -doc_id)}"
    for doc_id in range(80)
}
JUNK_DOCS = {
    doc_id: "!!! ".join(generate_words(doc_id, doc_id)).upper()
    for doc_id in range(100, 130)
}
DUPLICATE_AND_CONTAMINATED_DOCS = {
    200: CLEAN_DOCS[30],
    201: f"{CLEAN_DOCS[31]} more",
    202: f"{generate_prose(90, 'a')} {ITEM}\n{generate_prose(70, 'b')}",
}
MASS_DUPLICATES = dict.fromkeys(
    range(300, 312), f"{generate_prose(90, 'c')}\n{generate_prose(90, 'd')}"
)


def _create_documents(spark, rows):
    return create_small_table(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    docs_with_footers = {
        doc_id: f"{text}\n{FOOTER}" if doc_id % 4 == 0 else text
        for doc_id, text in CLEAN_DOCS.items()
    }
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0) for doc_id in [*CLEAN_DOCS, *JUNK_DOCS]
    ]
    tables = {
        "documents": _create_documents(
            spark,
            (
                docs_with_footers
                | JUNK_DOCS
                | DUPLICATE_AND_CONTAMINATED_DOCS
                | MASS_DUPLICATES
            ).items(),
        ),
        "labels": create_small_table(spark, labels, CORPUS_TABLES["labels"]),
        "benchmark": create_small_table(
            spark, [(0, ITEM), (None, None)], CORPUS_TABLES["benchmark"]
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_its_injected_defects(spark, tables_dir, workspace):
    tokens = corpus_pipeline.run(spark, tables_dir, workspace.path)
    injected_ids_by_stage = [
        {row.doc_id for row in workspace.output(name).read(DOCUMENTS_SCHEMA).collect()}
        - CLEAN_DOCS.keys()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert injected_ids_by_stage == [
        {*DUPLICATE_AND_CONTAMINATED_DOCS, *MASS_DUPLICATES},
        {*DUPLICATE_AND_CONTAMINATED_DOCS, *MASS_DUPLICATES},
        {202, 300},
        {300},
    ]
    assert (
        workspace.output("line_dedup")
        .read(DOCUMENTS_SCHEMA)
        .where("NOT n_chars <=> length(text)")
        .isEmpty()
    )
    decoded = tokens.select("doc_id", detokenize("token_ids", PieceModel.load()))
    assert dict(decoded.collect()) == CLEAN_DOCS | {300: MASS_DUPLICATES[300]}


def test_resumed_run_reuses_completed_stages_until_input_changes(
    spark, tables_dir, tmp_path, monkeypatch
):
    input_dir = shutil.copytree(tables_dir, str(tmp_path / "tables"))
    executed_stages = []
    first_stage, second_stage = (
        (name, lambda _, docs, __, name=name: executed_stages.append(name) or docs)
        for name in "ab"
    )
    run = partial(corpus_pipeline.run, spark, input_dir, str(tmp_path / "output"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, ("b", lambda *_: 1 / 0)]
    )
    with pytest.raises(ZeroDivisionError):
        run()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, second_stage])
    n_rows = run().count()
    assert run().count() == n_rows and executed_stages == ["a", "b"]
    _create_documents(spark, [(999, "new")]).write.parquet(
        f"{input_dir}/documents.parquet", "append"
    )
    assert run().count() == n_rows + 1


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("line_dedup", 10),
        ("near_dedup", 8),
        ("decontamination", 10),
        ("sentence_pieces", 10),
    ],
)
def test_downstream_stages_handle_edge_case_rows_conflicting_columns_and_empty_input(
    spark, tables_dir, name, n_rows
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(
        _create_documents(spark, [*EDGE_CASE_ROWS, *[(9, CLEAN_DOCS[9])] * 2]),
        "kept",
        "n_dropped",
        "leaks",
        "n_tokens",
    )
    assert len(stage(spark, docs, tables_dir).collect()) == n_rows
    assert stage(spark, docs.limit(0), tables_dir).collect() == []


def test_quality_stage_drops_blank_texts_and_keeps_duplicate_clean_rows(
    spark, tables_dir
):
    clean_docs = _create_documents(
        spark, [(9, CLEAN_DOCS[9]), (9, CLEAN_DOCS[9]), (None, CLEAN_DOCS[10])]
    )
    docs = with_conflicting_columns(
        _create_documents(
            spark, [*EDGE_CASE_ROWS[:3], (4, JUNK_DOCS[120] * 1000)]
        ).union(clean_docs),
        "score",
        "predicted",
    )
    assert (
        corpus_pipeline.filter_by_quality(spark, docs, tables_dir).collect()
        == clean_docs.collect()
    )
    assert (
        corpus_pipeline.filter_by_quality(spark, docs.limit(0), tables_dir).collect()
        == []
    )
