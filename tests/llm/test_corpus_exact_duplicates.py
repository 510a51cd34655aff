"""Exact duplicates against a dictionary of normalized texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from catalog_analytics.llm.exact_dedup import duplicate_groups, without_duplicates

from corpus_rows import ODD_ROWS, document_table

COPIES = [(100 + i, "same   text\there") for i in range(60)] + [(99, "same text here"), (98, "Same text here")]
BLANKS = [(70, "a b"), (71, "a b"), (72, "a\x0b\x0c\r\nb"), (73, " a b"), (74, "a b ")]
ROWS = ODD_ROWS + COPIES + BLANKS


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("salts", [1, 7, 128])
def test_groups_match_brute_force(spark, salts):
    groups = {}
    for i, text in ROWS:
        groups.setdefault(normal(text), []).append(i)
    wanted = []
    for i, text in ROWS:
        ids = groups[normal(text)]
        keep = min((x for x in ids if x is not None), default=None)
        wanted.append((i, keep, len(ids), i == keep, hashlib.sha256(normal(text).encode()).hexdigest()))
    got = [tuple(row) for row in duplicate_groups(document_table(spark, ROWS), salts=salts).collect()]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    docs = document_table(spark, ROWS)
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == len({normal(text) for _, text in ROWS}) == len({normal(row.text) for row in rows})
    assert {row.doc_id for row in rows} >= {1, 3, 4, None, 98, 99, 71}


def test_the_main_path_has_no_python_and_an_empty_table_no_rows(spark):
    found = duplicate_groups(document_table(spark, []))
    assert found.count() == 0 and without_duplicates(document_table(spark, [])).count() == 0
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
