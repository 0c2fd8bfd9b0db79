"""Runnable customer reports over a landing root.

Each function takes a session and the folder of landed tables and returns
the report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import sinks
from martlake.operators import addresses, customers, quality, shared_buyers, stats
from martlake.plans.tables import Landing
from martlake.session import fresh_dir, stored

# Default period of the daily-statistics backfill.
BACKFILL_FIRST_DAY = dt.date(2019, 1, 1)
BACKFILL_LAST_DAY = dt.date(2021, 12, 31)


def _model_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    landing = Landing(spark, root)
    return landing.prepared("purchases"), landing.prepared("accounts")


def orders_with_person(spark: SparkSession, root: str) -> DataFrame:
    """Every prepared purchase row with the person of each of its account rows."""
    return customers.orders_with_person(*_model_inputs(spark, root))


def orders_with_address_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Every current order with its account's owner and address as they were on the purchase day."""
    t = Landing(spark, root)
    history = quality.accounts_address_history(t.prepared("accounts"))
    return addresses.orders_with_address_at_purchase(t.current_purchases("customer_id", "date_ref"), history)


def orders_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Joined purchase rows per person, highest first."""
    return customers.orders_per_person(*_model_inputs(spark, root))


def repeat_persons(spark: SparkSession, root: str) -> DataFrame:
    """Persons with more than one joined purchase row."""
    return customers.repeat_persons(*_model_inputs(spark, root))


def repeat_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every account row of a repeat person."""
    return customers.repeat_customer_accounts(*_model_inputs(spark, root))


def repeat_customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct addresses of repeat persons."""
    return customers.repeat_customer_profiles(*_model_inputs(spark, root))


def repeat_customer_count(spark: SparkSession, root: str) -> DataFrame:
    """The headline figure: repeat (person, address) rows."""
    return customers.repeat_customer_count(*_model_inputs(spark, root))


def repeat_person_count(spark: SparkSession, root: str) -> DataFrame:
    """Repeat customers counted as people."""
    return customers.repeat_person_count(*_model_inputs(spark, root))


def daily_customer_stats(spark: SparkSession, root: str, day: str | dt.date | None = None) -> DataFrame:
    """Each buyer's statistics for one day, by default the last purchase day."""
    t = Landing(spark, root)
    if day is None:  # the last day of all orders, with a known person or not
        day = stats.last_purchase_day(t.current_purchases("date_ref"))
    return stats.daily_customer_stats(t.order_facts(), day)


def daily_customer_stats_range(
    spark: SparkSession,
    root: str,
    first: str | dt.date = BACKFILL_FIRST_DAY,
    last: str | dt.date = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Daily statistics of every day in a period."""
    return stats.daily_customer_stats_range(Landing(spark, root).order_facts(), first, last)


DAILY_STATS_SCHEMA = (
    "customer_unique_id string, date_ref date, nb_orders bigint, nb_items bigint, "
    "spending double, freight double, avg_order_value double"
)


def _read_daily(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_STATS_SCHEMA).parquet(path).select(*stats.DAILY_COLUMNS)


def store_daily_customer_stats(spark: SparkSession, root: str, path: str, day: str | dt.date | None = None) -> int:
    """Write one day's statistics into ``path`` as that day's partition, replacing that day only."""
    if day is None:
        day = Landing(spark, root).current_purchases("date_ref").agg(F.max("date_ref")).first()[0]
        if day is None:  # no dated order at all
            return sinks.write_partitions(daily_customer_stats(spark, root), path)
    return store_daily_customer_stats_range(spark, root, path, day, day)


def store_daily_customer_stats_range(
    spark: SparkSession,
    root: str,
    path: str,
    first: str | dt.date = BACKFILL_FIRST_DAY,
    last: str | dt.date = BACKFILL_LAST_DAY,
) -> int:
    """Backfill the statistics of ``[first, last]`` into ``path``, one partition per day.

    The range is replaced whole: a day that lost its orders is emptied. Days
    outside it keep their content, and rerunning a range gives the same rows.
    """
    first, last = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in (first, last))
    return sinks.write_day_range(daily_customer_stats_range(spark, root, first, last), path, first, last)


def daily_customer_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the last purchase day's statistics in a fresh table and read that day back."""
    path = fresh_dir(spark, "daily-customer-stats")
    store_daily_customer_stats(spark, root, path)
    return _read_daily(spark, path)


def daily_customer_stats_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the default period into a fresh table and read it back."""
    path = fresh_dir(spark, "daily-customer-stats")
    store_daily_customer_stats_range(spark, root, path)
    return _read_daily(spark, path)


def customer_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each person's whole purchase history."""
    return stats.customer_lifetime_stats(Landing(spark, root).order_facts())


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spending scores in fifths."""
    return stats.rfm_scores(stats.customer_lifetime_stats(Landing(spark, root).order_facts()))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention by month of first purchase."""
    return stats.cohort_retention(Landing(spark, root).order_facts())


def repeat_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new buyers who buy again."""
    return stats.repeat_rate_by_month(Landing(spark, root).order_facts())


def days_between_orders(spark: SparkSession, root: str) -> DataFrame:
    """Days since the same person's previous order, for each repeat order."""
    return stats.days_between_orders(Landing(spark, root).order_facts())


def top_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten biggest spenders over the default backfill period."""
    return stats.top_customers(daily_customer_stats_range(spark, root), n)


def buyers_shared_by_periods(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """Store a summary of each day's buyers, and compare periods (default: all months) from the summaries alone."""
    days = stored(shared_buyers.buyers_by_day(Landing(spark, root).order_facts()), "buyers-by-day")
    return shared_buyers.buyers_shared_by_periods(days, shared_buyers.month_pairs(days) if pairs is None else pairs)
