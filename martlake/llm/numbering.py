"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_within(df: DataFrame, group: str, order: list[str], name: str, purpose: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... within each value of ``group``, in ``order``.

    Rows are spread by ranges of (group, order), so a group that holds most
    rows is numbered by many tasks. The starting numbers are one row for each
    partition and group present in it, at most partitions plus groups; that
    table is broadcast, so ``group`` must have a bounded number of values.
    ``df`` may not have columns starting with ``_n_``.
    """
    keys: list[Column] = [F.col(group), *map(F.col, order)]
    rows = stored(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_n_id", F.monotonically_increasing_id()),
        purpose,
    ).withColumn("_n_part", F.shiftright("_n_id", _LOCAL_BITS))
    parts = rows.groupBy("_n_part", group).agg(F.min("_n_id").alias("_n_first"), F.count(F.lit(1)).alias("_n_rows"))
    earlier = Window.partitionBy(group).orderBy("_n_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_n_part", group, "_n_first", F.coalesce(F.sum("_n_rows").over(earlier), F.lit(0)).alias("_n_start"))
    return rows.join(F.broadcast(starts), ["_n_part", group]).select(
        *df.columns, (F.col("_n_id") - F.col("_n_first") + F.col("_n_start")).alias(name)
    )
