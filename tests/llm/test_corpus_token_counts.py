"""Document lengths in flat token files, whatever the cuts between blocks."""

from __future__ import annotations

import numpy as np
import pytest

from catalog_analytics.llm.token_counts import count_document_tokens

END = 9


def counted(ids):
    rows, start = [], 0
    for place, token in enumerate(ids):
        if token == END:
            rows.append((len(rows), start, place - start, True))
            start = place + 1
    return rows + ([(len(rows), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("block_tokens", [1, 7, 1000, 1 << 22])
@pytest.mark.parametrize("token_bytes", [2, 4])
def test_documents_match_a_plain_scan(spark, tmp_path, block_tokens, token_bytes):
    draw = np.random.default_rng(1)
    files = {
        "mixed": draw.integers(0, 12, 300).tolist(),
        "one long": [1] * 150 + [END] + [2] * 40,
        "no end": [3] * 25,
        "only ends": [END] * 20,
        "closed": [1, 2, END],
        "empty": [],
    }
    listed = []
    for name, ids in files.items():
        data = np.array(ids, f"<u{token_bytes}").tobytes() + (b"\x01" if name == "mixed" else b"")
        (tmp_path / name).write_bytes(data)
        listed.append((str(tmp_path / name), len(data)))
    table = spark.createDataFrame(listed + listed[:1], "path string, length long")
    found = count_document_tokens(table, END, token_bytes, block_tokens).collect()
    for name, ids in files.items():
        rows = [(r.document, r.start, r.tokens, r.closed) for r in found if r.path.endswith("/" + name)]
        assert sorted(rows) == counted(ids), name


def test_no_files_have_no_documents(spark):
    assert count_document_tokens(spark.createDataFrame([], "path string, length long"), END).count() == 0
