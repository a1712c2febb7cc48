"""Typed CSV reading fails loudly; writing and reading keeps values exactly."""

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import types as T

from ledgerloom.sources import csv
from ledgerloom.sources.csv import read_csv_typed, write_csv

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("d", T.DateType()),
    T.StructField("flag", T.BooleanType()), T.StructField("amt", T.DecimalType(18, 2)),
    T.StructField("ts", T.TimestampType()),
])


def _write_text(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_good_file_reads(spark):
    path = _write_text("id,d,flag,amt,ts\nA,2024-02-29,true,1.50,2024-01-01T10:00:00.000001Z\n")
    rows = read_csv_typed(spark, path, SCHEMA).collect()
    assert rows[0]["d"] == dt.date(2024, 2, 29)
    assert rows[0]["amt"] == decimal.Decimal("1.50")


@pytest.mark.parametrize("line", [
    "A,2024-02-30,true,1.00,2024-01-01T10:00:00Z",   # impossible date
    "A,2024-02-01,yes,1.00,2024-01-01T10:00:00Z",    # not a flag
])
def test_malformed_value_fails_naming_file(spark, line):
    path = _write_text("id,d,flag,amt,ts\n" + line + "\n")
    with pytest.raises(Exception) as err:
        read_csv_typed(spark, path, SCHEMA).count()
    assert "part-0.csv" in str(err.value)


def test_swapped_header_fails_naming_file(spark):
    path = _write_text("d,id,flag,amt,ts\n2024-02-01,A,true,1.00,2024-01-01T10:00:00Z\n")
    with pytest.raises(Exception) as err:
        read_csv_typed(spark, path, SCHEMA).collect()
    assert "part-0.csv" in str(err.value)


def test_text_survives_round_trip(spark):
    # Made-up values chosen to stress quoting, spacing and line breaks.
    texts = ['plain', 'a,b', 'say "hi"', 'tab\there', 'two\nlines', '  padded  ', 'Zoë Ça', '', None, 'NA']
    rows = [(t, dt.date(2024, 1, 1), True, decimal.Decimal("-2.05"),
             dt.datetime(2024, 1, 1, 3, 4, 5, 123456)) for t in texts]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "out")
    write_csv(df, path)
    back = read_csv_typed(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_large_tables_become_many_files(spark, tmp_path, monkeypatch):
    """A file with line breaks inside values is read by one task, so its size is bounded."""
    monkeypatch.setattr(csv, "FILE_ROWS", 2)
    rows = spark.range(5).coalesce(1).selectExpr("concat('a\n', id) AS id")
    write_csv(rows, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert sorted(read_csv_typed(spark, str(tmp_path / "out"), rows.schema).collect()) == sorted(rows.collect())
