"""Repaired transcripts: the cheapest edits against all possible ones, and odd rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_analytics.llm import conversations
from catalog_analytics.llm.conversations import BLANK, DUPLICATE, FINE, TRUNCATED, conversation_edits, repaired_turns, transcript_digests

TURNS = "conv_id long, turn long, role string, text string, audit string"
LEGAL = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def every_repair(rows, before=""):
    """Cost and letters of all repairs that insert at most two turns in a row."""

    def extend(rows, last, cost, letters, inserted):
        if not rows and last in ("", "a"):
            yield cost, letters
        for role in "ua":
            if inserted < 2 and (last, role) in LEGAL:
                yield from extend(rows, role, cost + 2, letters + "I", inserted + 1)
        if rows:
            (initial, fault), rest = rows[0], rows[1:]
            yield from extend(rest, last, cost + 3, letters + "D", 0)
            if fault in (FINE, TRUNCATED):
                extra = int(fault == TRUNCATED)
                if (last, initial) in LEGAL:
                    yield from extend(rest, initial, cost + extra, letters + "K", 0)
                for role in "ua":
                    if (last, role) in LEGAL:
                        yield from extend(rest, role, cost + 2 + extra, letters + "R", 0)

    return extend(rows, before, 0, "", 0)


@pytest.mark.parametrize("rows_at_once", [256, 2, 1])
def test_edits_are_the_first_of_the_cheapest(monkeypatch, rows_at_once):
    monkeypatch.setattr(conversations, "ROWS_AT_ONCE", rows_at_once)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from("suax "), st.sampled_from([FINE, FINE, BLANK, DUPLICATE, TRUNCATED])), max_size=5))
    def check(rows):
        assert conversations.cheapest_edits(rows) == min(every_repair(rows))

    check()


def repaired(spark, rows):
    """Edits by conversation and the repaired rows, from made-up chat turns."""
    turns = spark.createDataFrame([(*row, "clash") for row in rows], TURNS)
    edits = conversation_edits(turns)
    after = repaired_turns(turns, edits)
    found = {r.conv_id: tuple(r)[1:] for r in edits.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in transcript_digests(after).collect()}
    texts = {}
    for r in after.orderBy("conv_id", "place").collect():
        assert r.place == len(texts.setdefault(r.conv_id, []))
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert digests == {i: sha256("\n".join(lines).encode()).hexdigest() for i, lines in texts.items()}
    return found, texts


def test_faults_are_counted_and_repaired(spark):
    found, texts = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi there."),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 5, "assistant", " \t"),
        (3, 0, "user", "Why?"), (3, 1, "assistant", "Because"), (3, 1, "assistant", "Because"),
        (4, None, None, None), (4, 2, "guest", "Hey!"), (4, None, "user", "First."),
        (None, 7, "assistant", "No id."),
    ])
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK") and texts[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi there."]
    assert found[2] == (3, 1, 0, 0, 1, 5, "KRD") and texts[2] == ["user:One.", "assistant:Two."]
    assert found[3] == (0, 0, 1, 1, 1, 4, "KKD") and texts[3] == ["user:Why?", "assistant:Because"]
    assert found[4] == (0, 1, 0, 0, 2, 5, "DKR") and texts[4] == ["user:First.", "assistant:Hey!"]
    assert found[None] == (0, 0, 0, 0, 0, 2, "IK") and texts[None] == ["user:", "assistant:No id."]


def test_one_very_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Line {i}.") for i in range(5000)]
    found, texts = repaired(spark, rows)
    assert found[1] == (0, 0, 0, 0, 0, 4, "I" + "K" * 5000 + "I") and len(texts[1]) == 5002


def test_an_empty_table_has_no_conversation(spark):
    assert repaired(spark, []) == ({}, {})
