"""Runnable revenue, catalog, seller and data-quality reports over a landing root.

Each function takes a session and the folder of landed tables and returns
the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.contracts import validate_contracts as validate_contract_table
from martlake.operators import catalog, graph, quality, revenue, sellers
from martlake.plans.tables import Landing
from martlake.sources.files import file_inventory as inventory_of
from martlake.sources.landing import RAW_TABLES


# Revenue and fulfilment.
def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return revenue.monthly_revenue(t.current_purchases("date_ref"), t.current_order_lines())


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    return revenue.order_status_funnel(Landing(spark, root).current_purchases("order_status", "date_ref"))


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return revenue.delivery_performance_by_state(t.current_purchases(*revenue.DELIVERY_COLUMNS), t.current_accounts("customer_state"))


def freight_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return revenue.freight_share_by_state(
        t.current_order_lines(), t.current_purchases("customer_id"), t.current_accounts("customer_state")
    )


def hourly_purchase_profile(spark: SparkSession, root: str) -> DataFrame:
    return revenue.hourly_purchase_profile(Landing(spark, root).current_purchases("order_purchase_timestamp", "date_ref"))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return revenue.basket_size_distribution(t.current_purchases("order_id"), t.current_order_lines())


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return revenue.approx_order_value_quantiles(t.current_purchases("date_ref"), t.current_order_lines())


def approx_distinct_persons_per_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_distinct_persons_per_month(Landing(spark, root).order_facts())


# Catalog.
def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return catalog.category_revenue(t.current_order_lines(), t.prepared("goods"))


def product_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return catalog.product_rank_in_category(t.current_order_lines(), t.prepared("goods"))


def goods_missing_details(spark: SparkSession, root: str) -> DataFrame:
    return catalog.goods_missing_details(Landing(spark, root).prepared("goods"))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return catalog.price_outliers(Landing(spark, root).current_order_lines())


def co_purchased_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.co_purchased_products(Landing(spark, root).current_order_lines())


def product_copurchase_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.product_copurchase_components(Landing(spark, root).current_order_lines())


# Sellers.
def seller_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_revenue_ranking(Landing(spark, root).current_order_lines())


def seller_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return sellers.seller_customer_reach(
        t.current_order_lines(), t.current_purchases("customer_id"), t.current_accounts("customer_unique_id", "customer_state")
    )


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return sellers.seller_delivery_performance(
        t.current_order_lines(), t.current_purchases(*revenue.DELIVERY_COLUMNS)
    )


def heavy_hitter_sellers(spark: SparkSession, root: str) -> DataFrame:
    return sellers.heavy_hitter_sellers(Landing(spark, root).prepared("order_lines"))


# Previews.
PREVIEW_ROWS = 20


def preview_rows(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` prepared purchases by order id (NULL last), then update time."""
    prepared = Landing(spark, root).prepared("purchases")
    order = [F.col("order_id").asc_nulls_last(), F.col("tech_update_date").asc()]
    return prepared.orderBy(*order).limit(n)


# Data quality.
def _landed(t: Landing) -> dict[str, DataFrame]:
    return {name: t.raw(name) for name in RAW_TABLES}


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory_of(_landed(Landing(spark, root)))


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return quality.data_freshness(_landed(t), t.prepared("purchases"))


def exact_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.exact_repeat_report(_landed(Landing(spark, root)))


def validate_contracts(spark: SparkSession, root: str) -> DataFrame:
    return validate_contract_table(Landing(spark, root).field_contracts)


def contract_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return quality.contract_audit({name: (t.prepared(name), t.contract(name)) for name in RAW_TABLES})


def quarantine_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return quality.quarantine_report(t.rejected("order_lines"), t.contract("order_lines"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return quality.quarantine_summary(quarantine_order_lines(spark, root), t.raw("order_lines"))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return quality.orphan_order_lines(t.current_order_lines(), t.raw("purchases"))


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return quality.orders_without_lines(t.current_purchases("order_status", "date_ref"), t.current_order_lines())


def unmatched_purchase_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return quality.unmatched_purchase_accounts(t.current_purchases("customer_id"), t.raw("accounts"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(Landing(spark, root).prepared("purchases"))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_status_history(Landing(spark, root).prepared("purchases"))


def accounts_address_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.accounts_address_history(Landing(spark, root).prepared("accounts"))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.city_name_variants(Landing(spark, root).prepared("accounts"))


def persons_with_multiple_addresses(spark: SparkSession, root: str) -> DataFrame:
    return quality.persons_with_multiple_addresses(Landing(spark, root).current_accounts())


def normalize_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.normalize_types(Landing(spark, root).field_contracts)


# Current versions, computed without writing.
def purchases_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).current_purchases()


def accounts_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).current_accounts()


def order_lines_merge(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).current_order_lines()
