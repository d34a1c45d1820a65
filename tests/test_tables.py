"""CSV input: columns in any order, line breaks inside of fields, damaged records set aside."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from scoreline.plans import medals
from scoreline.sources.tables import read_csv_records

KNOWN = StructType([StructField("id", StringType()), StructField("age", IntegerType()), StructField("born", DateType())])


def test_records_are_kept_or_set_aside(spark, scratch):
    # made-up records, some damaged on purpose
    text = 'age,id\n7,"a ""b""\nc"\n,""\nseven,"x\ny"\n7\n7,d,e\n8, f \n'
    Path(scratch, "list.csv").write_text(text)
    rows = read_csv_records(spark, f"{scratch}/list.csv", KNOWN)
    assert rows.columns == ["reason", "record", "age", "id"]
    assert [tuple(r) for r in rows.collect()] == [
        (None, None, 7, 'a "b"\nc'), (None, None, None, ""), ("bad_value", 'seven,"x\ny"', None, None), ("field_count", "7", None, None),
        ("field_count", "7,d,e", None, None), (None, None, 8, " f ")]


def test_unknown_columns_are_an_error(spark, scratch):
    Path(scratch, "list.csv").write_text("id,colour\na,red\n")
    with pytest.raises(ValueError, match="colour"):
        read_csv_records(spark, f"{scratch}/list.csv", KNOWN)


def test_years_with_different_columns_are_combined(spark, scratch):
    Path(scratch, "a.csv").write_text("id,name\na,Ann\n")
    Path(scratch, "b.csv").write_text("weight_kg,id\n70,b\nheavy,c\n")
    got = medals.run_file_intake(spark, {2012: f"{scratch}/a.csv", 2016: f"{scratch}/b.csv"}, f"{scratch}/out")
    assert {(r.year, r.reason, r.id, r.name, r.weight_kg) for r in got.collect()} == {
        (2012, None, "a", "Ann", None), (2016, None, "b", None, 70), (2016, "bad_value", None, None, None)}
