"""Runnable sales reports over a landing root: the fact table, its subtotals, restatements and repeat rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake import sinks
from martlake.operators import sales
from martlake.plans.tables import Landing
from martlake.session import fresh_dir

FACTS_SCHEMA = (
    "order_id string, order_item_id int, order_status string, customer_unique_id string, customer_state string, "
    "seller_id string, product_id string, category string, price double, freight double, date_ref date"
)


def current_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every current order line with its order, buyer and category."""
    t = Landing(spark, root)
    return sales.sales_facts(
        t.current_order_lines(),
        t.current_purchases("customer_id", "order_status", "date_ref"),
        t.current_accounts("customer_unique_id", "customer_state"),
        t.prepared("goods"),
    )


def store_sales_facts(spark: SparkSession, root: str, path: str) -> int:
    """Replace the sales fact table in ``path``, one partition per day; return its rows.

    Readers (``read_sales_facts``) see the new table once it is whole.
    """
    return sinks.write_snapshot(current_facts(spark, root), path)


def read_sales_facts(spark: SparkSession, path: str) -> DataFrame:
    """The sales fact table in ``path`` as of its last whole write."""
    snapshot = sinks.snapshot_path(spark, path)
    if snapshot is None:
        raise FileNotFoundError(f"no sales facts were ever stored in {path}")
    return spark.read.schema(FACTS_SCHEMA).parquet(snapshot).select(*sales.FACT_COLUMNS)


def sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store the sales facts in a fresh table and read them back."""
    path = fresh_dir(spark, "sales-facts")
    store_sales_facts(spark, root, path)
    return read_sales_facts(spark, path)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, state and category with every subtotal."""
    return sales.sales_cube(current_facts(spark, root))


def revenue_restatements(spark: SparkSession, root: str, closing_day: int = 5) -> DataFrame:
    """What late and corrected data changed in each month after it closed."""
    t = Landing(spark, root)
    return sales.revenue_restatements(
        t.prepared("purchases"),
        t.prepared("order_lines"),
        t.current_purchases("date_ref"),
        t.current_order_lines(),
        closing_day,
    )


def category_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often a first order in each category is followed by another."""
    t = Landing(spark, root)
    return sales.category_repeat_rate(t.order_facts(), t.current_order_lines(), t.prepared("goods"))


def repeat_buyers_by_zip_region(spark: SparkSession, root: str, digits: int = 2) -> DataFrame:
    """How many buyers of each zip region order again."""
    t = Landing(spark, root)
    return sales.repeat_buyers_by_zip_region(t.order_facts(), t.current_accounts("customer_zip_code_prefix"), digits)
