"""Small made-up document tables with odd rows, shared by the corpus tests."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def document_table(spark, rows):
    """Documents from ``(doc_id, text)`` pairs, with further columns that operators must leave alone."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCUMENTS)


#: Null and blank texts, a repeated row, a row without an id, emoji, a NUL and a very long text.
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One short line."),
    (4, "One short line."),
    (None, "A text without an id"),
    (6, "Größe 东京 🙂 naïve space\x00end"),
    (7, "the river runs past the old mill " * 20_000),
]
