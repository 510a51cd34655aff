"""Shards: every document once, near-equal bytes whatever the metadata, gapless slots."""

from __future__ import annotations

import random
import zlib

import pytest

from catalog_analytics.llm.sharding import shard_documents

from corpus_rows import DOCUMENTS, ODD_ROWS, document_table


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_have_near_equal_bytes_though_one_source_holds_most_rows(spark, shards):
    draw = random.Random(5)
    rows = []
    for i in range(6000):
        text = draw.choice(["copy of one text", "word " * draw.randint(0, 40), "é" * draw.randint(0, 90)])
        rows.append((i, text, draw.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 50}", len(text)))
    placed = shard_documents(spark.createDataFrame(rows, DOCUMENTS), shards).collect()
    texts = {i: t.encode() for i, t, *_ in rows}
    assert sorted(row.doc_id for row in placed) == sorted(texts)
    assert all(row.size == len(texts[row.doc_id]) + 1 and row.text_crc32 == zlib.crc32(texts[row.doc_id]) for row in placed)
    sizes, slots = [0] * shards, [[] for _ in range(shards)]
    for row in placed:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / shards
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_odd_rows_are_placed_each_time(spark):
    placed = shard_documents(document_table(spark, ODD_ROWS), 4).collect()
    assert sorted((r.doc_id for r in placed), key=repr) == sorted((i for i, _ in ODD_ROWS), key=repr)
    assert {r.doc_id: r.size for r in placed}[1] == 1
    for shard in {r.shard for r in placed}:
        slots = [r.slot for r in placed if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))
    assert shard_documents(document_table(spark, [])).count() == 0
