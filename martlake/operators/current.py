"""Current versions: keyed upserts where the latest update wins.

Landed tables carry every version of a row: an order lands as 'approved',
then again as 'delivered'; an account is re-sent with a corrected address.
The current table keeps, per key, the row with the greatest update time.

The choice is an aggregation, not a window: each key's rows reduce to the
greatest ``struct(order..., rest...)``, which Spark combines map-side before
the shuffle, so a key holding a third of all rows is reduced in every task
instead of sorted in one. Struct comparison is field by field with NULL
lowest, which gives a deterministic winner for equal update times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.prepare import TECH_UPDATE

WINNER = "_winner"


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (TECH_UPDATE,)) -> DataFrame:
    """One row per key: the greatest by ``order`` then by the remaining columns.

    Columns keep their input order. Rows with equal order values differ
    only in tie-breaking columns, compared in input order with NULL lowest.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias(WINNER))
        .select(*keys, *[F.col(f"{WINNER}.{c}").alias(c) for c in (*order, *rest)])
        .select(*df.columns)
    )


def upsert_latest(
    current: DataFrame | None,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (TECH_UPDATE,),
) -> DataFrame:
    """Merge ``updates`` into a keyed ``current`` table, the latest update winning.

    An update replaces the stored row when its order value is greater or
    equal. Applying files in any order, or one file twice, gives the same
    table, because the result is the greatest row per key over the union.
    """
    if current is None:
        return latest_by_key(updates, keys, order)
    merged = current.select(*updates.columns).unionByName(updates)
    return latest_by_key(merged, keys, order)


def _kept(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    if not columns:
        return df
    wanted = list(dict.fromkeys([*keys, TECH_UPDATE, *columns]))
    return df.select(*wanted)


def purchases_latest_version(prepared_purchases: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Current state of each order: its row with the greatest update time.

    Rows of one order landed at the same time are identical, so a report
    that needs only some ``columns`` can pick them before the aggregation;
    the scan then reads only those columns.
    """
    return latest_by_key(_kept(prepared_purchases, ["order_id"], columns), ["order_id"])


def accounts_latest_version(prepared_accounts: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Current address of each account: its row with the greatest update time (see ``columns`` above)."""
    return latest_by_key(_kept(prepared_accounts, ["customer_id"], columns), ["customer_id"])


# Tie-break order for order lines landed at the same time, greatest first.
ORDER_LINE_TIE_BREAK = (
    TECH_UPDATE,
    "price",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "freight_value",
)


def order_lines_merge(prepared_order_lines: DataFrame) -> DataFrame:
    """Current version of each (order, item number); lines without a number are left out."""
    numbered = prepared_order_lines.filter(F.col("order_item_id").isNotNull())
    return latest_by_key(numbered, ["order_id", "order_item_id"], ORDER_LINE_TIE_BREAK)
