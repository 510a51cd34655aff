"""Parsing store release dates.

Release dates arrive as text ``YYYY-M-D`` with one- or two-digit month and day.
A listing that staging keeps must carry a real calendar date: a malformed date
on such a row is a broken export and stops the job, while free text such as
``Coming soon`` on rows staging drops anyway is ignored.
"""

from __future__ import annotations

# Shape of a release date: four-digit year, one- or two-digit month and day.
RELEASE_DATE_SHAPE = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
RELEASE_DATE_FORMAT = "yyyy-M-d"


def sql_string(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strict_date_sql(text: str, must_parse: str, label: str) -> str:
    """SQL expression: ``text`` as a DATE where ``must_parse`` holds, else NULL.

    Where ``must_parse`` holds and the text is not NULL but is not a real date
    of the expected shape, the expression raises an error naming the row
    (``label`` is a SQL expression identifying it). The check sits inside a
    CASE, so no reordering of filters can evaluate it on other rows.
    """
    return (
        f"CASE WHEN ({must_parse}) AND {text} IS NOT NULL THEN coalesce("
        f"CASE WHEN {text} RLIKE {sql_string(RELEASE_DATE_SHAPE)} "
        f"THEN try_to_date({text}, {sql_string(RELEASE_DATE_FORMAT)}) END, "
        f"raise_error(concat('release_date is not a date: ', {label}, ' -> ', {text}))) END"
    )
