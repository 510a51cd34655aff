"""CSV discovery, scanning, typing, the lake and the raw-table load.

Every file here is made up by the test in its own temporary folder.
"""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from catalog_analytics.sinks.tables import TableStore
from catalog_analytics.sources import csv_files, lake


def write(path: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_discover_ignores_case_and_distractors(spark, tmp_path):
    root = str(tmp_path)
    write(f"{root}/a/b/Genres.CSV", "id,name\n1,x\n")
    write(f"{root}/application_genres.csv", "appid,genre_id\n1,1\n")
    write(f"{root}/z/genres.csv", "id,name\n2,y\n")
    write(f"{root}/c/old_genres.csv", "id,name\n3,z\n")
    write(f"{root}/c/genres.csv.bak", "id,name\n3,z\n")
    found = csv_files.locate_csv(spark, root, ["genres", "application_genres"])
    assert found["genres"].endswith("/a/b/Genres.CSV")
    assert found["application_genres"].endswith("/application_genres.csv")
    with pytest.raises(FileNotFoundError, match="publishers"):
        csv_files.locate_csv(spark, root, ["genres", "publishers"])


def test_scan_keeps_quotes_newlines_backslashes_and_padding(spark, tmp_path):
    text = '﻿id,name,note\r\n1,"a, ""quoted""\nname",x\r\n2,"ends\\",  padded  \r\n\r\n3,,""\r\n'
    path = write(f"{tmp_path}/t.csv", text)
    rows = [tuple(r) for r in csv_files.scan_csv(spark, path).collect()]
    assert csv_files.scan_csv(spark, path).columns == ["id", "name", "note"]
    assert rows == [("1", 'a, "quoted"\nname', "x"), ("2", "ends\\", "  padded  "), ("3", None, None)]


@pytest.mark.parametrize("body", ["a,b,c\n1,2\n", "a,b,c\n1,2,3,4\n"])
def test_scan_rejects_wrong_field_counts(spark, tmp_path, body):
    path = write(f"{tmp_path}/bad.csv", body)
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_files.scan_csv(spark, path).collect()
    assert csv_files.scan_csv(spark, path, permissive=True).count() == 1


def test_missing_tokens_and_type_inference(spark, tmp_path):
    text = (
        "name,flag,small,price,text_tail,when\n"
        "NA,True,0,1.5,1,2020-01-01\n"
        "None,false,1,N/A,2,2020-01-02\n"
        "null,,1,2,x,2020-01-03\n"
        "ok,TRUE,-3,nan,4,2020-01-04\n"
    )
    path = write(f"{tmp_path}/types.csv", text)
    typed = {r.column_name: (r.ordinal, r.data_type, r.n_null) for r in csv_files.inferred_types(spark, "t", path).collect()}
    assert typed == {
        "name": (1, "STRING", 3),
        "flag": (2, "BOOLEAN", 1),
        "small": (3, "BIGINT", 0),
        "price": (4, "DOUBLE", 2),
        "text_tail": (5, "STRING", 0),
        "when": (6, "STRING", 0),
    }
    df, types, n = csv_files.read_typed_csv(spark, path)
    assert n == 4
    assert df.schema.simpleString() == "struct<name:string,flag:boolean,small:bigint,price:double,text_tail:string,when:string>"
    assert [r.flag for r in df.collect()] == [True, False, None, True]


def test_ingest_loads_audits_and_reloads(spark, tmp_path):
    landing, lake_root = f"{tmp_path}/landing", f"{tmp_path}/lake"
    write(f"{landing}/x/Genres.csv", 'id,name\n1,"A, b"\n2,None\n')
    write(f"{landing}/links.csv", "ignored\n")
    write(f"{landing}/y/application_genres.csv", "appid,genre_id\n1,1\n1,1\n")
    store = TableStore(spark, f"{tmp_path}/warehouse")
    tables = ["genres", "application_genres"]
    for _ in range(2):
        audit = [tuple(r) for r in lake.ingest(spark, landing, lake_root, store, tables).collect()]
        assert audit == [("genres", 2, 2), ("application_genres", 2, 2)]
        assert spark.table("raw_application_genres").count() == 2
    assert [tuple(r) for r in spark.table("raw_genres").orderBy("id").collect()] == [(1, "A, b"), (2, None)]
    with pytest.raises(FileNotFoundError, match="publishers"):
        lake.ingest(spark, landing, lake_root, store, ["genres", "publishers"])


def test_second_load_replaces_rows_and_schema(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/warehouse")
    old = spark.createDataFrame([(1,), (2,), (3,)], "a BIGINT")
    new = spark.createDataFrame([(5, "x")], "a BIGINT, b STRING")
    lake.write_raw(old, f"{tmp_path}/lake1", "t")
    lake.write_raw(new, f"{tmp_path}/lake2", "t")
    assert lake.load_raw(spark, f"{tmp_path}/lake1", "t", store) == 3
    assert lake.load_raw(spark, f"{tmp_path}/lake2", "t", store) == 1
    assert [tuple(r) for r in spark.table("raw_t").collect()] == [(5, "x")]


def test_documents_round_trip_through_csv(spark, medium_dir, tmp_path):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text", "lang")
    (
        docs.coalesce(1)
        .write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{tmp_path}/docs")
    )
    back = csv_files.scan_csv(spark, f"{tmp_path}/docs").selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text", "lang")
    assert back.count() == docs.count()
    assert back.exceptAll(docs).isEmpty() and docs.exceptAll(back).isEmpty()


def test_long_integers_are_never_rounded(spark, tmp_path):
    path = write(
        f"{tmp_path}/ids.csv",
        "id,longer,mixed\n1234567890123456789,1,1.5\n1234567890123456788,12345678901234567890,12345678901234567890\n",
    )
    typed, types, _ = csv_files.read_typed_csv(spark, path)
    assert [kind for _, kind, _ in types] == ["bigint", "string", "double"]  # the last column holds a decimal number
    assert sorted(r.id for r in typed.collect()) == [1234567890123456788, 1234567890123456789]


@pytest.mark.parametrize("body", ["a,b,c\n1,2,3\n4,5\n", "a,b,c\n1,2,3\n4,5,6,7\n"])
def test_field_counts_are_checked_whichever_columns_are_read(spark, tmp_path, body):
    df = csv_files.scan_csv(spark, write(f"{tmp_path}/short.csv", body), multi_line=False)
    with pytest.raises((Py4JJavaError, PySparkException)):
        df.select("a").collect()


def test_part_files_of_a_table_are_typed_and_loaded_together(spark, tmp_path):
    landing, lake_root = f"{tmp_path}/landing", f"{tmp_path}/lake"
    write(f"{landing}/prices/a.csv", 'id,price,note\n1,2,"x\ny"\n2,,\n')
    write(f"{landing}/prices/b.CSV", "id,price,note\n3,2.5,z\n")
    write(f"{landing}/prices/c.csv", "id,price,note\n")
    write(f"{landing}/prices/notes.txt", "ignored\n")
    store = TableStore(spark, f"{tmp_path}/warehouse")
    for _ in range(2):
        audit = lake.ingest_parts(spark, landing, lake_root, store, ["prices"])
        assert [tuple(r) for r in audit.collect()] == [("prices", 3, 3, 3)]
        stored = store.read("raw_prices")
        assert dict(stored.dtypes) == {"id": "bigint", "price": "double", "note": "string"}
        assert sorted(tuple(r) for r in stored.collect()) == [(1, 2.0, "x\ny"), (2, None, None), (3, 2.5, "z")]


@pytest.mark.parametrize("text", ["id,cost,note\n4,1,w\n", "id,price\n4,1\n", "id,price,note\n4,1\n", "id,price,note\n4,1,w,v\n"])
def test_a_part_file_that_does_not_fit_leaves_the_table_as_it_was(spark, tmp_path, text):
    landing, lake_root, store = f"{tmp_path}/landing", f"{tmp_path}/lake", TableStore(spark, f"{tmp_path}/warehouse")
    write(f"{landing}/prices/a.csv", "id,price,note\n1,2,x\n")
    lake.ingest_parts(spark, landing, lake_root, store, ["prices"])
    write(f"{landing}/prices/b.csv", text)
    with pytest.raises(ValueError, match="prices"):
        lake.ingest_parts(spark, landing, lake_root, store, ["prices"])
    with pytest.raises(FileNotFoundError, match="genres"):
        lake.ingest_parts(spark, landing, lake_root, store, ["genres"])
    assert store.read("raw_prices").count() == 1


def test_types_are_chosen_from_one_number_per_column(spark):
    rows = [("true", "1", "1", "+1", "-.5e3", "x", None), ("False", "99999999999999999999", "2.", "-2", "7", "1", None)]
    df = spark.createDataFrame(rows, "a STRING, b STRING, c STRING, d STRING, e STRING, f STRING, g STRING")
    flags = csv_files.type_flags(df)
    kinds = [(kind, nulls) for _, kind, nulls in csv_files.choose_types(df.columns, flags.first())]
    assert kinds == [("boolean", 0), ("string", 0), ("double", 0), ("bigint", 0), ("double", 0), ("string", 0), ("double", 2)]
    # No value is matched against the patterns more than once.
    assert flags._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 3 * len(df.columns)
