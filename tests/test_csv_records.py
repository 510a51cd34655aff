"""CSV files with line ends inside quotes, cut into many blocks, against a plain reader."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from catalog_analytics.sources.csv_files import scan_csv
from catalog_analytics.sources.csv_records import csv_records


@pytest.fixture
def small_blocks(spark):
    """Files are cut every 2,000 bytes."""
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key, value in zip(before, ("2000", "100"), strict=True):
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def written(rows, line_end="\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator=line_end).writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_several_tasks_read_one_file(spark, small_blocks, tmp_path, line_end):
    draw = random.Random(7)
    # Made-up fields; some records are longer than several blocks.
    rows = [(str(i), draw.choice(['a "quoted" word', "two\nlines", ",,", '"\n"', "x"]) * draw.choice([1, 1, 1, 3, 2000]), "é") for i in range(400)]
    (tmp_path / "one.csv").write_text("﻿" + written([("id", "a,b", "c`d"), *rows], line_end), newline="")
    found = scan_csv(spark, str(tmp_path / "one.csv"))
    assert found.columns == ["id", "a,b", "c`d"]
    assert sorted(map(tuple, found.collect())) == sorted(rows)
    records = csv_records(spark, str(tmp_path / "one.csv"))
    assert records.filter("first").count() == 1
    assert records.select(F.spark_partition_id()).distinct().count() > 20


def test_the_last_record_needs_no_line_end(spark, small_blocks, tmp_path):
    (tmp_path / "one.csv").write_text('a,b\n1,\n\n2,"x\ny"')
    assert sorted(map(tuple, scan_csv(spark, str(tmp_path / "one.csv")).collect())) == [("1", None), ("2", "x\ny")]
    (tmp_path / "two.csv").write_text("a,b\n")
    empty = scan_csv(spark, str(tmp_path / "two.csv"))
    assert empty.columns == ["a", "b"] and empty.count() == 0


@pytest.mark.parametrize("bad", ["3", "3,4,5", '3,"4'])
def test_a_wrong_field_count_fails(spark, small_blocks, tmp_path, bad):
    (tmp_path / "one.csv").write_text(written([("a", "b"), *[("1", "two\nlines")] * 1000]) + bad + "\n" + "1,2\n" * 2000)
    with pytest.raises(Exception, match="(?i)malformed|record"):
        scan_csv(spark, str(tmp_path / "one.csv")).collect()


def test_a_file_whose_blocks_hold_whole_records_is_joined_once(spark, small_blocks, tmp_path):
    (tmp_path / "one.csv").write_text(written([("a", "b"), *[("1", 'a "quoted", word')] * 1000]))
    records = csv_records(spark, str(tmp_path / "one.csv"))
    assert records.count() == 1001
    assert records._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_lines_without_open_quotes_are_records_as_they_are(spark, small_blocks, tmp_path):
    rows = [("id", "n"), *[(str(i), str(i % 7)) for i in range(3000)], ("id", "n")]
    (tmp_path / "one.csv").write_text("﻿" + written(rows, "\r\n"), newline="")
    records = csv_records(spark, str(tmp_path / "one.csv"))
    assert sorted(r.record for r in records.collect()) == sorted(",".join(row) for row in rows)
    assert [r.record for r in records.filter("first").collect()] == ["id,n"]
    # Only the first block goes through the step that joins lines.
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Union" in plan
