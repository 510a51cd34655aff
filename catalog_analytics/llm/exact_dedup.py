"""Exact duplicate documents, found without Python and without a hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the rows of each digest are dealt before they are combined.
SALTS = 128


def normalized_text(text: Column) -> Column:
    """The text with every run of ASCII white space turned into one space; null counts as empty.

    The pattern skips lone spaces, which are already right, so most of a text is only scanned.
    """
    blank = r"[\x20\x09-\x0D]"
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"[\x09-\x0D]{blank}*|\x20{blank}+", " ")


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS
) -> DataFrame:
    """For each input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their normalized forms are. Copies are combined in
    three stages, each of which groups by the whole text beside its digest:
    within a task, then over all tasks for one of ``salts`` parts of a digest's
    rows, then over the parts. So no task receives more than a fraction of a
    group, however large. Rows then find their group by digest and part.

    The smallest id of a group stays. Null and empty texts are equal; a blank
    text equals other blank ones, not an empty one. A document repeated with its id counts as a copy, and each of
    its rows says whether that id stays. Rows without an id stay only when
    their whole group has none. Further columns are ignored.
    """
    normalized = normalized_text(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("id"), normalized.alias("body")).select(
        "id",
        "body",
        F.sha2("body", 256).alias("text_sha256"),
        F.xxhash64("body").alias("second_digest"),
        F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("part"),
    )
    digests = ["text_sha256", "second_digest"]
    parts = rows.groupBy(*digests, "part", "body").agg(F.min("id").alias("part_id"), F.count("*").alias("part_size"))
    whole = Window.partitionBy(*digests, "body")
    groups = parts.select(
        *digests,
        "part",
        F.min("part_id").over(whole).alias("keep_id"),
        F.sum("part_size").over(whole).alias("group_size"),
    )
    return (
        rows.drop("body")
        .join(groups, [*digests, "part"])
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; rows that repeat an id and text leave one.

    Documents move once, by id and digest: the rows that go are joined away,
    and rows repeated with their id are already together then.
    """
    key = F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("_key")
    gone = (
        duplicate_groups(docs, id_column, text_column)
        .filter(~F.col("kept"))
        .select(key, F.col("text_sha256").alias("_digest"))
    )
    keyed = docs.select("*", key, F.sha2(normalized_text(F.col(text_column)), 256).alias("_digest"))
    kept = keyed.join(gone, ["_key", "_digest"], "left_anti").dropDuplicates(["_key", "_digest"])
    return kept.select(*docs.columns)
