"""Positions, sequences and medians when one key holds a third of all rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martlake.operators.catalog import group_medians


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 'hot' has 1,000 of 3,000 rows; values repeat, order ids are unique.
    rng = random.Random(7)
    keys = ["hot"] * 1000 + [f"k{rng.randrange(200)}" for _ in range(2000)]
    rows = [(k, i, float(rng.randrange(50))) for i, k in enumerate(keys)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "k string, o long, v double"), pd.DataFrame(rows, columns=["k", "o", "v"])


def test_hot_key_is_split_across_partitions(skewed):
    df, _ = skewed
    parts = (
        df.repartitionByRange(8, "k", "o")
        .filter(F.col("k") == "hot")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert parts > 1


def test_group_medians_match_pandas(skewed):
    df, pdf = skewed
    got = {r.k: r.median_v for r in group_medians(df, "k", "v").collect()}
    expected = pdf.groupby("k")["v"].median().to_dict()
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)
