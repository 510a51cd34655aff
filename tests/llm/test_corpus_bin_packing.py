"""Best-fit packing: fixed choices cost no sequence, and documents come back whole from their sequences."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from catalog_analytics.llm.bin_packing import fixed_fillings, pack_whole_documents, plan_packing
from catalog_analytics.llm.queries import tokenizer_json
from catalog_analytics.llm.tokens import WordEncoder

from corpus_rows import ODD_ROWS, document_table

WORDS = "word_bpe_49k"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{WORDS}.json"))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_json(WORDS), most=2000)


def fewest(sizes, capacity):
    """The least number of sequences, by trying every way to place the pieces."""

    def place(left, rooms, best):
        if len(rooms) >= best or not left:
            return min(best, len(rooms))
        for i, room in enumerate(rooms):
            if room >= left[0] and room not in rooms[:i]:
                best = place(left[1:], rooms[:i] + [room - left[0]] + rooms[i + 1 :], best)
        return place(left[1:], [*rooms, capacity - left[0]], best)

    return place(sorted(sizes, reverse=True), [], len(sizes) + 1) if sizes else 0


@settings(max_examples=300, deadline=None)
@given(st.integers(8, 30).flatmap(lambda capacity: st.tuples(st.just(capacity), st.lists(st.integers(1, capacity), max_size=9))))
def test_fixed_choices_cost_no_sequence(case):
    capacity, sizes = case
    left = Counter(sizes)
    fixed = sum(filling.sequences for filling in fixed_fillings(left, capacity))
    assert fixed + fewest(list((+left).elements()), capacity) == fewest(sizes, capacity)
    plan = plan_packing(Counter(sizes), capacity)
    assert all(sum(size * copies for size, copies in filling.runs) <= capacity for filling in plan)
    placed = [size for filling in plan for size, copies in filling.runs for _ in range(copies * filling.sequences)]
    assert sorted(placed) == sorted(sizes)


def test_many_pieces_leave_hardly_any_room():
    draw = np.random.default_rng(5)
    counts = Counter(np.minimum(4096, draw.lognormal(6, 1, 50_000).astype(int) + 1).tolist())
    sequences = sum(filling.sequences for filling in plan_packing(counts, 4096))
    assert sequences <= 1.001 * sum(size * n for size, n in counts.items()) / 4096 + 1


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.text(st.characters(exclude_categories=["Cs"]), max_size=12), st.text("abS't<|>!? \n\t0İΣ́", max_size=12))))
def test_ids_equal_those_of_the_tokenizer(tokenizer, encoder, parts):
    text = " ".join(parts)
    assert np.frombuffer(encoder.token_bytes(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_of_whole_documents_equal_those_of_the_tokenizer(spark, small_dir, tokenizer, encoder):
    texts = [row.text or "" for row in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    for text in [*texts, "left <|endoftext|>right", "LEFT<|ENDOFTEXT|>", "a\x1cb\x85c", "a" * 5000, " " * 3000 + "x"]:
        assert np.frombuffer(encoder.token_bytes(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_their_sequences(spark, tokenizer):
    docs = document_table(spark, [*ODD_ROWS, *[(100 + i, "old mill " * (i % 40)) for i in range(500)]])
    found = pack_whole_documents(docs.withColumnRenamed("source", "length"), tokenizer_json(WORDS), longest=64).collect()
    sequences = {}
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0) and len(row.tokens) == 4 * row.length
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 64 and len(sequences) <= 1.05 * sum(sequences.values()) / 64 + 1
    pieces = Counter((row.doc_id, row.piece, row.start, row.tokens) for row in found)
    wanted = Counter()
    for doc, text in [(row.doc_id, row.text) for row in docs.collect()]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted.update((doc, i, 64 * i, ids[64 * i : 64 * i + 64].tobytes()) for i in range(-(-len(ids) // 64)))
    assert pieces == wanted


def test_an_empty_table_gives_no_sequence(spark):
    assert pack_whole_documents(document_table(spark, []), tokenizer_json(WORDS)).count() == 0
    with pytest.raises(ValueError, match="longest"):
        pack_whole_documents(document_table(spark, []), tokenizer_json(WORDS), longest=0)


def test_latin_words_are_cut_without_the_general_tokenizer(tokenizer, monkeypatch):
    encoder = WordEncoder(tokenizer_json(WORDS), most=3)
    text = "Ärger über “Café-Crème”…\nl’été n’est 42× señor's ¿qué? Ärger"
    monkeypatch.setattr(encoder, "_tokenizer", None)
    words = [word for word in text.split() if "×" not in word]
    expected = [token for word in words for token in tokenizer.encode(word, add_special_tokens=False).ids]
    assert np.frombuffer(encoder.token_bytes(" ".join(words)), "<u4").tolist() == expected
