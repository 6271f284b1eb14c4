import hashlib
import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matinee.llm import jobs, sentence_pieces
from matinee.llm.sentence_pieces import (
    DEFAULT_MODEL,
    Decoder,
    Encoder,
    PieceModel,
    detokenize,
    tokenize,
)
from matinee.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_executed_plan,
    generate_prose,
    create_texts_table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "▁",
    "\0",
    "<s>",
    "<0x41>",
    "﻿",
    "𝔘",
    "=",
    "--",
    "the",
    "ing",
    "7",
    "é",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


def _encode_with_bos_eos(processor, text):
    return processor.encode(text or "", add_bos=True, add_eos=True)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.one_of(
            st.sampled_from(EDGE_CASE_FRAGMENTS),
            st.text(max_size=4),
            st.integers(259, 31_999),
        )
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(library, encoder, parts):
    text = "".join(
        part if isinstance(part, str) else library.id_to_piece(part) for part in parts
    )
    assert encoder.encode(text).tolist() == _encode_with_bos_eos(library, text)


@pytest.mark.parametrize("character", " =.a\r")
def test_encode_matches_sentencepiece_for_tied_merges(library, encoder, character):
    for length in [*range(1, 70), 20_001]:
        text = f"x{character * length}word"
        assert encoder.encode(text).tolist() == _encode_with_bos_eos(library, text)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.one_of(
            st.integers(0, 3),
            st.integers(131, 265),
            st.integers(0, 31_999),
            st.just(28_705),
        )
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(library, decoder, ids):
    assert decoder.decode(np.array(ids, int)) == library.decode(ids)


def test_encode_matches_sentencepiece_for_long_random_word(library, encoder):
    word = "".join(random.Random(1).choices(string.ascii_lowercase, k=200_000))
    assert encoder.encode(word).tolist() == _encode_with_bos_eos(library, word)


def test_full_cache_does_not_affect_encoding(library, model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_CHARACTERS", 3)
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_PAIRS", 3)
    small_cache_encoder = Encoder(model)
    for text in (generate_prose(200, 1) * 2, generate_prose(300, 1)):
        assert small_cache_encoder.encode(text).tolist() == _encode_with_bos_eos(
            library, text
        )


def test_handles_edge_case_rows_and_conflicting_columns(cramped_spark, library, model):
    documents = with_conflicting_columns(
        create_texts_table(cramped_spark, EDGE_CASE_ROWS),
        "token_ids",
        "N_TOKENS",
        "record",
    )
    tokenized = tokenize(documents, model)
    rows = tokenized.withColumn("again", detokenize("token_ids", model)).collect()
    assert [
        row[:2] for row in rows
    ] == EDGE_CASE_ROWS and "Exchange" not in get_executed_plan(tokenized)
    for row in rows:
        assert row.token_ids == _encode_with_bos_eos(
            library, row.text
        ) and row.n_tokens == len(row.token_ids)
        assert (
            row.decoded_text == row.again == (row.text or "") and row.record == "mine"
        )


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, model):
    # Synthetic bytes that are not valid UTF-8.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert tokenize(malformed_df, model).select("decoded_text").first()[0] == "a�b"
    ids_df = create_small_table(
        spark, [(None,), ([],), ([1, None, 272],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(detokenize("ids", model)).collect()] == [
        "",
        "",
        "the",
    ]
    assert tokenize(create_texts_table(spark, []), model).collect() == []


def test_report_matches_sentencepiece(spark, small_dir, library):
    expected = set()
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = _encode_with_bos_eos(library, row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), library.decode(ids).encode())
        )
        expected.add((row["doc_id"], len(ids), *digests))
    assert set(map(tuple, jobs.token_report(spark, small_dir).collect())) == expected
