"""Type normalization and the JSON-array reader."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import types as T

from martlake.operators.quality import normalize_types
from martlake.sources.documents import read_json_arrays


def test_outside_types_become_float_or_text(spark):
    schema = T.StructType(
        [
            T.StructField("s", T.StringType()),
            T.StructField("i", T.IntegerType()),
            T.StructField("d", T.DecimalType(10, 2)),
            T.StructField("b", T.BooleanType()),
            T.StructField("day", T.DateType()),
            T.StructField("tags", T.ArrayType(T.StringType())),
            T.StructField("t", T.TimestampType()),
        ]
    )
    row = ("x", 1, decimal.Decimal("1234567.89"), True, dt.date(2021, 3, 4), ["a", "b"], dt.datetime(2021, 3, 4, 10))
    out = normalize_types(spark.createDataFrame([row, (None,) * 7], schema))
    assert [f.dataType for f in out.schema.fields] == [
        T.StringType(), T.IntegerType(), T.FloatType(), T.StringType(), T.StringType(), T.StringType(), T.TimestampType()
    ]
    first, empty = out.collect()
    assert (first.b, first.day, first.tags) == ("true", "2021-03-04", '["a","b"]')
    assert abs(first.d - 1234567.875) < 1e-6
    assert all(v is None for v in empty)


def test_json_arrays_spread_over_lines_and_files(spark, tmp_path):
    # Made-up catalog records.
    (tmp_path / "a.json").write_text('[\n {"product_id": "g1", "weight": "10"},\n {"product_id": "g2"}\n]\n')
    (tmp_path / "b.json").write_text('[{"product_id": "g3", "weight": "0", "extra": 1}]')
    schema = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("weight", T.StringType())])
    rows = sorted(tuple(r) for r in read_json_arrays(spark, str(tmp_path), schema).collect())
    assert rows == [("g1", "10"), ("g2", None), ("g3", "0")]
