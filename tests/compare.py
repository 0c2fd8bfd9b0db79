"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.UTC).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    exact = tuple((v is None, repr(v)) for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def assert_same_rows(df: DataFrame, duck_rows, duck_columns, ordered: bool = False) -> None:
    """The Spark rows equal the DuckDB rows as multisets (or in order), columns by name.

    Rows are paired by sorting on their exact values first, then compared
    with a relative tolerance of 1e-9 on floats, which absorbs summation
    order.
    """
    assert df.columns == list(duck_columns), (df.columns, duck_columns)
    spark_rows = [tuple(_norm(v, 17) for v in r) for r in df.collect()]
    duck_rows = [tuple(_norm(v, 17) for v in r) for r in duck_rows]
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} Spark rows vs {len(duck_rows)} reference rows"
    if not ordered:
        spark_rows = sorted(spark_rows, key=_sort_key)
        duck_rows = sorted(duck_rows, key=_sort_key)
    bad = [(a, b) for a, b in zip(spark_rows, duck_rows) if not _close(a, b)]
    if bad:
        left, right = normalized(spark_rows, 9), normalized(duck_rows, 9)
        only_spark = list((left - right).elements())[:5]
        only_duck = list((right - left).elements())[:5]
        raise AssertionError(
            f"{len(bad)} rows differ;\nonly in Spark: {only_spark}\nonly in reference: {only_duck}"
        )
