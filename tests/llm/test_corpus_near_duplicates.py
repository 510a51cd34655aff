"""SimHash fingerprints and groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catalog_analytics.llm.simhash import fingerprint, fingerprint_links, near_duplicates

from corpus_rows import ODD_ROWS, document_table


def counted_fingerprint(text, size):
    """Bit by bit from the definition."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(bits_of: dict[int, int], most: int) -> dict[int, int]:
    """Component of every id by comparing all pairs."""
    parent = {i: i for i in bits_of}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in bits_of:
        for b in bits_of:
            if a < b and (bits_of[a] ^ bits_of[b]).bit_count() <= most:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: find(i) for i in bits_of}


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


@pytest.mark.parametrize(
    "text", [None, "", " \x0b\n", "word", "Two WORDS", "ÄRGER Straße x a b c d", "a b c d " * 700, "x\x1cy z\x85w 1 2 3"]
)
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text, 4) == counted_fingerprint(text, 4)


@pytest.mark.parametrize("largest_block", [2, 512])
def test_links_give_the_components_of_all_close_pairs(spark, largest_block):
    draw = random.Random(7)
    prints = set()
    for _ in range(12):  # crowded groups around centres, and chains away from them
        centre = draw.getrandbits(64)
        prints.add(centre)
        for _ in range(12):
            step = centre
            for _ in range(draw.randint(1, 7)):
                step ^= 1 << draw.randrange(64)
            prints.add(step)
    prints |= {0, (1 << 64) - 1, 0b1111, 0b11111 << 40}
    bits_of = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(i, signed(b)) for i, b in bits_of.items()], "node long, bits long")
    links = [(r.src, r.dst) for r in fingerprint_links(table, 4, largest_block).collect()]
    wanted = smallest_reachable(bits_of, 4)
    assert all(wanted[a] == wanted[b] for a, b in links)
    joined = {i: i for i in bits_of}
    for _ in bits_of:
        for a, b in links:
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == wanted


def test_documents_get_the_smallest_reachable_id(spark):
    base = "the quick brown fox jumps over the lazy dog near the river bank on a warm day in june " * 12
    rows = [(10 + i, base + f" ending number {i}") for i in range(6)] + [(9, base.upper()), (30, "something else entirely, said once")]
    rows += ODD_ROWS
    found = near_duplicates(document_table(spark, rows), words_per_shingle=4, max_bits=4)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    got = found.collect()
    assert len(got) == len(rows)
    known = {i: counted_fingerprint(t, 4) for i, t in rows if i is not None}
    wanted = smallest_reachable(known, 4)
    for row in got:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (signed(known[row.doc_id]), wanted[row.doc_id])
    assert {wanted[i] for i in (1, 2, 3)} == {1}


def test_an_empty_table_has_no_groups(spark):
    assert near_duplicates(document_table(spark, []).filter(F.lit(False))).count() == 0
