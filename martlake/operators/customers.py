"""Repeat customers: who buys more than once, and where they live.

An account (``customer_id``) belongs to a person (``customer_unique_id``);
a person may hold several accounts and an account may land several times.
The repeat-customer figures follow the stored model's semantics: orders are
counted as joined (purchase row, account row) pairs, so re-sent purchase
versions and repeated account rows multiply, and the headline count is of
distinct (person, address) rows.

Counting never materializes the join. Purchases are first counted per
account and accounts per (account, person); the two small aggregates are
joined and multiplied. A very active account shared by many orders is thus
reduced map-side before any shuffle instead of exploding in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON = "customer_unique_id"
ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def orders_with_person(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every purchase row joined to every account row of its account.

    Columns: the account's ``customer_unique_id``, then the purchase columns.
    NULL account ids match nothing; purchases without an account drop out.
    """
    owners = accounts.select("customer_id", PERSON)
    return purchases.join(owners, "customer_id", "inner").select(PERSON, *purchases.columns)


def joined_order_counts(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Joined purchase rows per person (NULL is a group), without sorting."""
    per_account = (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    per_owner = (
        accounts.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", PERSON)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_account.join(per_owner, "customer_id", "inner")
        .groupBy(PERSON)
        .agg(F.sum(F.col("_orders") * F.col("_rows")).alias("nb_orders"))
    )


def orders_per_person(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Joined purchase rows per person, highest count first, ties by person."""
    return joined_order_counts(purchases, accounts).orderBy(
        F.col("nb_orders").desc(), F.col(PERSON).asc_nulls_last()
    )


def repeat_persons(purchases: DataFrame, accounts: DataFrame, threshold: int = 1) -> DataFrame:
    """Persons with more than ``threshold`` joined purchase rows, the NULL group included."""
    counts = joined_order_counts(purchases, accounts)
    return counts.filter(F.col("nb_orders") > threshold).select(PERSON)


def repeat_customer_accounts(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account row of a repeat person, including accounts without orders."""
    repeaters = repeat_persons(purchases, accounts)
    return accounts.join(repeaters, PERSON, "left_semi").select(*accounts.columns)


def repeat_customer_profiles(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (person, zip prefix, city, state) of repeat persons, exact text."""
    return repeat_customer_accounts(purchases, accounts).select(PERSON, *ADDRESS).distinct()


def repeat_customer_count(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: repeat (person, address) rows, so a person counts once per address."""
    profiles = repeat_customer_profiles(purchases, accounts)
    return profiles.agg(F.count(F.lit(1)).alias("nb_repeaters"))


def repeat_person_count(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: repeat customers counted as people."""
    profiles = repeat_customer_profiles(purchases, accounts)
    return profiles.agg(F.count_distinct(PERSON).alias("nb_repeaters"))
