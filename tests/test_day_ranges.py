"""Replacing a range of days empties days without rows and leaves all others alone."""

from __future__ import annotations

import datetime as dt

from martlake import sinks

SCHEMA = "person string, date_ref date"


def _day(number: int) -> dt.date:
    return dt.date(2021, 3, number)


def _stored(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).collect())


def test_range_is_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "days")
    first = spark.createDataFrame([("a", _day(n)) for n in (1, 2, 3, 4)], SCHEMA)
    assert sinks.write_day_range(first, path, _day(1), _day(4)) == 4
    again = spark.createDataFrame([("b", _day(3))], SCHEMA)
    assert sinks.write_day_range(again, path, _day(2), _day(3)) == 1
    assert _stored(spark, path) == [("a", _day(1)), ("a", _day(4)), ("b", _day(3))]


def test_range_without_any_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "days")
    sinks.write_day_range(spark.createDataFrame([("a", _day(1)), ("a", _day(2))], SCHEMA), path, _day(1), _day(2))
    assert sinks.write_day_range(spark.createDataFrame([], SCHEMA), path, _day(2), _day(9)) == 0
    assert _stored(spark, path) == [("a", _day(1))]
