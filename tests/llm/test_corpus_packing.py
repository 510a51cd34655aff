"""Packed sequences: the tokenizer's own ids come back whole from their pieces."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalog_analytics.llm.packing import pack_documents, piece_lengths, write_buckets
from catalog_analytics.llm.queries import tokenizer_json
from catalog_analytics.llm.tokens import text_encoder

from corpus_rows import ODD_ROWS, document_table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@given(st.integers(0, 10**6), st.integers(0, 12))
def test_pieces_are_powers_of_two_that_add_up(tokens, bit):
    pieces = piece_lengths(tokens, 1 << bit)
    assert sum(pieces) == tokens and pieces == sorted(pieces, reverse=True)
    assert all(p & (p - 1) == 0 and p <= 1 << bit for p in pieces)
    assert len(pieces) <= tokens // (1 << bit) + bit


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
def test_ids_equal_those_of_the_tokenizer(tokenizer, text):
    assert text_encoder(tokenizer_json()).ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_of_whole_documents_equal_those_of_the_tokenizer(spark, medium_dir, tokenizer):
    encoder = text_encoder(tokenizer_json())
    texts = [row.text for row in spark.read.parquet(f"{medium_dir}/documents.parquet").select("text").collect()]
    for text in [*filter(None, texts), "left <|endoftext|>right", "a" * 5000, " " * 3000 + "x"]:
        assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_their_sequences(spark, tokenizer, tmp_path):
    packed = pack_documents(document_table(spark, ODD_ROWS), tokenizer_json(), longest=64)
    rows = packed.collect()
    assert len({row.sequence_id for row in rows}) == len(rows) and {row.offset for row in rows} == {0}
    wanted = sorted(((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in ODD_ROWS), key=repr)
    documents = []
    for row in sorted(rows, key=lambda row: row.sequence_id):
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert len(ids) == row.length
        if row.start == 0:
            documents.append((row.doc_id, []))
        assert documents[-1][0] == row.doc_id and len(documents[-1][1]) == row.start
        documents[-1][1].extend(ids)
    assert sorted(documents, key=repr) == wanted
    stored = write_buckets(packed, str(tmp_path / "packed"))
    assert stored.columns == packed.columns and sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    lengths = stored.groupBy(F.input_file_name()).agg(F.count_distinct("length").alias("n")).collect()
    assert lengths and {row.n for row in lengths} == {1}


def test_bad_lengths_are_refused_and_an_empty_table_gives_no_sequence(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(document_table(spark, []), tokenizer_json(), longest=1000)
    assert pack_documents(document_table(spark, []), tokenizer_json()).count() == 0
