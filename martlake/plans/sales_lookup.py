"""Sales facts stored for lookups by seller, product or buyer.

One sort order serves one column only. Here the rows follow a space-filling
curve instead: the leading hash bits of the three columns are interleaved, so
rows that are close on the curve agree in the leading bits of all three. The
curve is cut into cells, one folder each. A lookup knows its column's bits of
the cell number, so Spark leaves out every other folder before it opens a
file: with ``bits`` bits a column, a lookup reads one in 2**bits of the cells.
Within them, Bloom filters skip the row groups without the value.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import sinks
from martlake.operators import sales
from martlake.plans.sales_reports import FACTS_SCHEMA, current_facts
from martlake.session import fresh_dir

LOOKUP_COLUMNS = ("seller_id", "product_id", "customer_unique_id")
CELL = "cell"
#: Hash bits of each column in a cell's number: 8 x 8 x 8 cells. A table of many terabytes wants one or two more.
CELL_BITS = 3
#: Hash bits of each column that order the rows within a cell.
CURVE_BITS = 12


_READ_SCHEMA = f"{FACTS_SCHEMA}, {CELL} int"


def _bit_place(column: int, bit: int, bits: int) -> int:
    """Where a column's ``bit``, 0 being its highest, lies in a number of ``bits`` bits a column."""
    return len(LOOKUP_COLUMNS) * (bits - bit) - 1 - column


def _own_bits(column: int, value: Column, bits: int) -> Column:
    """The part of a row's place on the curve that one column decides. NULL is a value like any other."""
    hashed = F.xxhash64(value)
    own = [
        F.shiftleft(F.shiftrightunsigned(hashed, 63 - bit).bitwiseAND(F.lit(1).cast("bigint")), _bit_place(column, bit, bits))
        for bit in range(bits)
    ]
    return reduce(Column.bitwiseOR, own)


def _place(bits: int) -> Column:
    return reduce(Column.bitwiseOR, [_own_bits(i, F.col(c), bits) for i, c in enumerate(LOOKUP_COLUMNS)])


def store_for_lookups(facts: DataFrame, path: str) -> int:
    """Replace the lookup table in ``path`` by ``facts``; return its rows.

    Rows of one place on the curve, such as a hot seller's, are split by
    order, so none needs to fit in one task.
    """
    placed = facts.withColumn(CELL, _place(CELL_BITS).cast("int")).withColumn("_curve", _place(CURVE_BITS))
    # Each row group keeps the smallest of twelve filter sizes, 1 MB and its halves, that fits its values.
    blooms = {"parquet.bloom.filter.adaptive.enabled": "true"}
    for column in LOOKUP_COLUMNS:
        blooms[f"parquet.bloom.filter.enabled#{column}"] = "true"
        blooms[f"parquet.bloom.filter.candidates.number#{column}"] = "12"
    return sinks.write_snapshot(placed, path, CELL, (CELL, "_curve", "order_id", "order_item_id"), **blooms)


def read_lookup_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored facts with their cells."""
    snapshot = sinks.snapshot_path(spark, path)
    if snapshot is None:
        raise FileNotFoundError(f"no sales facts were ever stored in {path}")
    return spark.read.schema(_READ_SCHEMA).parquet(snapshot)


def _sales_of(table: DataFrame, column: str, values: list[str]) -> DataFrame:
    """The stored facts whose ``column`` is one of ``values``, from the cells that may hold them."""
    number = LOOKUP_COLUMNS.index(column)
    mask = sum(1 << _bit_place(number, bit, CELL_BITS) for bit in range(CELL_BITS))
    asked = table.sparkSession.createDataFrame([(v,) for v in values], "value string")
    # At most 2**CELL_BITS different numbers, however many values are asked for.
    own = [r[0] for r in asked.select(_own_bits(number, F.col("value"), CELL_BITS)).distinct().collect()]
    in_cells = F.col(CELL).bitwiseAND(F.lit(mask)).isin(own)
    return table.filter(in_cells & F.col(column).isin(values)).select(F.lit(column).alias("looked_up"), *sales.FACT_COLUMNS)


def find_sales(spark: SparkSession, path: str, requests: Iterable[tuple[str, str]]) -> DataFrame:
    """All stored sales that answer ``requests``: pairs of a column of ``LOOKUP_COLUMNS`` and a value.

    ``looked_up`` names the column. A sale that answers requests on several
    columns appears once for each; a repeated request counts once. A value
    that does not occur, or is None, finds nothing.
    """
    table = read_lookup_table(spark, path)
    wanted = {c: set() for c in LOOKUP_COLUMNS}
    for column, value in requests:
        if column not in wanted:
            raise ValueError(f"sales are looked up by {', '.join(LOOKUP_COLUMNS)}, not by {column}")
        if value is not None:
            wanted[column].add(value)
    found = [_sales_of(table, c, sorted(values)) for c, values in wanted.items() if values]
    if not found:
        return table.limit(0).select(F.lit("").alias("looked_up"), *sales.FACT_COLUMNS)
    return reduce(DataFrame.unionByName, found)


def sales_facts_lookup(
    spark: SparkSession, root: str, requests: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """Store the sales facts for lookups and answer ``requests``, by default the least value of each column."""
    path = fresh_dir(spark, "sales-lookup")
    store_for_lookups(current_facts(spark, root), path)
    if requests is None:
        least = read_lookup_table(spark, path).agg(*[F.min(c).alias(c) for c in LOOKUP_COLUMNS]).first()
        requests = least.asDict().items()
    return find_sales(spark, path, requests)
