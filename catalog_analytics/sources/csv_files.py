"""Finding, scanning and typing the catalog's CSV exports.

Exports are comma-separated with a header row; fields holding commas, quotes
or newlines are quoted with doubled quotes, and a NULL is an empty field.
Files are listed by Spark itself (in parallel for large trees) and never
opened on the driver; only the chosen paths, per-column type flags and counts
reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.sources.csv_records import csv_records, first_record

# Text that the export loader reads as a missing value, matched exactly and
# case-sensitively (pandas' default NA tokens, plus the empty field).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Files that count as CSV exports.
CSV_GLOB = "*.[cC][sS][vV]"

# Value shapes that decide a column's type, tried in this order.
BOOLEAN_SHAPE = "^(True|False|true|false|TRUE|FALSE)$"
INTEGER_SHAPE = "^[+-]?[0-9]+$"
DECIMAL_SHAPE = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# What a value may be, as bits, so that those of a whole column add up to one number.
BOOLEAN, INTEGER, LONG_INTEGER, DECIMAL, TEXT = 1, 2, 4, 8, 16


#: Columns that a file may have.
MOST_COLUMNS = 20_480


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def discover_csv(spark: SparkSession, root: str, tables) -> DataFrame:
    """One row per table that has a file named ``<table>.csv`` (any case) under ``root``.

    Files at any depth are listed; a longer name that merely ends in the table's
    name never matches. If several files match, the smallest full path in
    code-point order wins. Columns: ``table_name``, ``path``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", CSV_GLOB)
        .load(root)
        .select("path")
    )
    names = F.create_map(*[x for t in tables for x in (F.lit(f"{t.lower()}.csv"), F.lit(t))])
    base = F.lower(F.regexp_extract("path", "([^/]+)$", 1))
    matched = files.select(names[base].alias("table_name"), "path").where(F.col("table_name").isNotNull())
    chosen = matched.groupBy("table_name").agg(F.min("path").alias("path"))
    local = F.when(F.col("path").startswith("file:"), F.expr("substring(path, 6)")).otherwise(F.col("path"))
    return chosen.select("table_name", local.alias("path"))


def locate_csv(spark: SparkSession, root: str, tables) -> dict[str, str]:
    """Paths of every table's CSV; raises ``FileNotFoundError`` for the first missing one.

    The result is at most one short row per table, so it is collected.
    """
    found = {r["table_name"]: r["path"] for r in discover_csv(spark, root, tables).collect()}
    for t in tables:
        if t not in found:
            raise FileNotFoundError(f"no file {t}.csv (any case) under {_local(root)}")
    return {t: found[t] for t in tables}


def discover_parts(spark: SparkSession, root: str, tables) -> DataFrame:
    """One row per table that has a folder of CSV files, named after it, anywhere under ``root``.

    Columns: ``table_name``, ``folder`` and ``n_files``. Of several such
    folders, the smallest path in code-point order wins.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", CSV_GLOB)
        .load(root)
        .select(F.regexp_extract("path", "^(.*)/[^/]+$", 1).alias("folder"))
    )
    folders = files.groupBy("folder").agg(F.count(F.lit(1)).alias("n_files"))
    named = folders.select(F.regexp_extract("folder", "([^/]+)$", 1).alias("table_name"), "folder", "n_files")
    return (
        named.where(F.col("table_name").isin(*tables))
        .groupBy("table_name")
        .agg(F.min("folder").alias("folder"), F.min_by("n_files", "folder").alias("n_files"))
    )


def scan_csv(
    spark: SparkSession, path: str, multi_line: bool = True, permissive: bool = False, parts: bool = False
) -> DataFrame:
    """Read a CSV export as text columns named by its header.

    Quoted commas, doubled quotes, embedded newlines, trailing backslashes and
    padding are kept; an empty unquoted field is NULL. A record with too few
    or too many fields fails the job unless ``permissive``. ``multi_line``
    allows newlines inside quoted fields; several tasks then read a large file
    together (``csv_records``), but one task reads each file if ``permissive``.
    Without it, every line is a record. With ``parts``, the path is a folder of
    CSV files that make up one table, and a header with other column names fails
    the job.
    """
    if multi_line and not permissive:
        return _scan_records(spark, path, parts)
    reader = (
        spark.read.format("csv")
        .option("header", "true")
        .option("multiLine", str(multi_line).lower())
        .option("escape", '"')
        .option("quote", '"')
        .option("inferSchema", "false")
        .option("columnPruning", "false")  # every field is parsed, so every record's field count is checked
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE" if permissive else "FAILFAST")
        .option("encoding", "UTF-8")
    )
    if parts:
        reader = reader.option("pathGlobFilter", CSV_GLOB).option("enforceSchema", "false")
    return reader.load(path)


def _scan_records(spark: SparkSession, path: str, parts: bool) -> DataFrame:
    """Text columns of CSV files whose records may span lines."""
    glob = CSV_GLOB if parts else None
    header = first_record(spark, path, glob)
    if header is None:
        raise ValueError(f"no header in {_local(path)}")
    quoting = {"quote": '"', "escape": '"', "mode": "FAILFAST", "maxColumns": str(MOST_COLUMNS)}
    n = header.count(",") + 1
    # More names than fields are read as far as they go.
    names = spark.createDataFrame([(header,)], "record string").select(
        F.from_csv("record", ", ".join(f"c{i} string" for i in range(n)), {**quoting, "mode": "PERMISSIVE"}).alias("names")
    ).first()["names"]
    columns = [name for name in names if name is not None]
    fields = F.from_csv("record", ", ".join(f"{_quoted(c)} string" for c in columns), quoting).alias("fields")
    other = F.raise_error(F.concat(F.lit("another header in "), "file")).cast("boolean")
    wanted = F.when(~F.col("first"), True).when(F.col("record") == header, False).otherwise(other)
    return csv_records(spark, path, glob).filter(wanted).select(fields).select("fields.*")


def null_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Every text value equal to a missing-value token becomes NULL."""
    listed = [t for t in tokens if t != ""]
    return df.select(
        *[
            F.when(F.col(c).isin(listed) | (F.col(c) == ""), F.lit(None).cast("string"))
            .otherwise(F.col(c))
            .alias(c)
            for c in df.columns
        ]
    )


def _kind(value: Column) -> Column:
    """One bit that tells what a text value is; NULL for NULL."""
    # A number starts with a sign, a point or a digit, all of which sort before ":". So other text needs no pattern.
    number = (
        F.when(value >= ":", F.when((F.length(value) <= 7) & value.rlike(BOOLEAN_SHAPE), BOOLEAN).otherwise(TEXT))
        .when(value.rlike(INTEGER_SHAPE), F.when(value.try_cast("bigint").isNotNull(), INTEGER).otherwise(LONG_INTEGER))
        .when(value.rlike(DECIMAL_SHAPE), DECIMAL)
        .otherwise(TEXT)
    )
    return F.when(value.isNotNull(), number)


def type_flags(df: DataFrame) -> DataFrame:
    """One row of per-column flags: NULL count and whether all values fit each type."""
    kinds = df.select(*[_kind(F.col(c)).alias(f"k{i}") for i, c in enumerate(df.columns)])
    n = len(df.columns)
    seen = kinds.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(f"k{i}").alias(f"v{i}") for i in range(n)],
        *[F.coalesce(F.bit_or(f"k{i}"), F.lit(0)).alias(f"k{i}") for i in range(n)],
    )

    def only(i: int, kinds: int) -> Column:
        return F.col(f"k{i}").bitwiseAND(F.lit(~kinds)) == 0

    flags = []
    for i in range(n):
        flags += [
            (F.col("rows") - F.col(f"v{i}")).alias(f"n{i}"),
            F.col(f"v{i}"),
            only(i, BOOLEAN).alias(f"b{i}"),
            only(i, INTEGER | LONG_INTEGER).alias(f"i{i}"),
            only(i, INTEGER).alias(f"f{i}"),
            only(i, INTEGER | LONG_INTEGER | DECIMAL).alias(f"d{i}"),
        ]
    return seen.select("rows", *flags)


def choose_types(columns, flags) -> list[tuple[str, str, int]]:
    """(column, Spark type, NULL count) per column from one row of ``type_flags``.

    A column with no value at all is read as DOUBLE, as the export loader does.
    Whole numbers of which one exceeds 64 bits stay text: DOUBLE would round them.
    """
    out = []
    for i, c in enumerate(columns):
        if flags[f"v{i}"] == 0:
            kind = "double"
        elif flags[f"b{i}"]:
            kind = "boolean"
        elif flags[f"i{i}"]:
            kind = "bigint" if flags[f"f{i}"] else "string"
        elif flags[f"d{i}"]:
            kind = "double"
        else:
            kind = "string"
        out.append((c, kind, int(flags[f"n{i}"])))
    return out


def cast_columns(df: DataFrame, types) -> DataFrame:
    """Cast text columns to the chosen types (booleans matched case-insensitively)."""
    cols = []
    for c, kind, _ in types:
        col = F.col(c)
        if kind == "boolean":
            cols.append(F.when(F.lower(col) == "true", F.lit(True)).when(F.lower(col) == "false", F.lit(False)).alias(c))
        elif kind == "string":
            cols.append(col)
        else:
            cols.append(col.cast(kind).alias(c))
    return df.select(*cols)


def read_typed_csv(
    spark: SparkSession, path: str, multi_line: bool = True, tokens=MISSING_TOKENS, parts: bool = False
):
    """Scan, null the missing tokens and type one CSV export, in one file or several.

    Returns ``(typed DataFrame, [(column, type, n_null)], n_rows)``. Typing
    takes one aggregation pass over the file; the typed DataFrame re-reads it
    when it is written.
    """
    text = null_tokens(scan_csv(spark, path, multi_line, parts=parts), tokens)
    flags = type_flags(text).collect()[0]
    types = choose_types(text.columns, flags)
    return cast_columns(text, types), types, int(flags["rows"])


def inferred_types(spark: SparkSession, table: str, path: str, multi_line: bool = True) -> DataFrame:
    """Per column of one export: position, chosen type and NULL count.

    One aggregation pass yields a single row of flags (bounded by the number
    of columns), from which the types are chosen.
    """
    text = null_tokens(scan_csv(spark, path, multi_line))
    flags = type_flags(text).collect()[0]
    rows = [
        (table, column, ordinal, kind.upper(), n_null)
        for ordinal, (column, kind, n_null) in enumerate(choose_types(text.columns, flags), start=1)
    ]
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, ordinal BIGINT, data_type STRING, n_null BIGINT")
