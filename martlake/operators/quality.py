"""Data-quality reports over landed and prepared tables.

Keys and date references are declared but never enforced on load; these
reports measure how the data breaks them, find rows that reference nothing,
and trace how rows were landed over time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.contracts import Contract
from martlake.functions.parsing import clean_status, utc_date
from martlake.functions.text import city_key, clean_state, padded_zip
from martlake.operators.prepare import BAD_FIELDS, DATE_REF, TECH_UPDATE
from martlake.sources.landing import FILE_TIME, SOURCE_FILE


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def data_freshness(landed: Mapping[str, DataFrame], prepared_purchases: DataFrame | None) -> DataFrame:
    """Per raw table: landed files, first and last landing times; newest business day of purchases."""
    parts = []
    for name, df in landed.items():
        summary = df.agg(
            F.count_distinct(SOURCE_FILE).alias("nb_files"),
            F.min(FILE_TIME).alias("first_landed_at"),
            F.max(FILE_TIME).alias("last_landed_at"),
        )
        if name == "purchases" and prepared_purchases is not None:
            newest = F.lit(prepared_purchases.select(F.max(DATE_REF)).scalar())
        else:
            newest = F.lit(None).cast("date")
        parts.append(summary.select(F.lit(name).alias("table_name"), "*", newest.alias("max_date_ref")))
    return _union_all(parts)


def exact_repeat_report(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows over all columns, and rows landed more than once.

    One grouped aggregation over all columns (NULLs equal) per table gives
    both counts in a single pass, combined map-side.
    """
    parts = []
    for name, df in landed.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        totals = copies.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("nb_rows"),
            F.count(F.lit(1)).alias("nb_distinct_rows"),
        )
        parts.append(
            totals.select(
                F.lit(name).alias("table_name"),
                "nb_rows",
                "nb_distinct_rows",
                (F.col("nb_rows") - F.col("nb_distinct_rows")).alias("repeated_rows"),
            )
        )
    return _union_all(parts)


def key_audit(name: str, prepared: DataFrame, contract: Contract) -> DataFrame:
    """One row: rows, rows with a NULL key part, repeated non-NULL keys, unparsable dates.

    Keys compare as exact text. ``bad_dates`` counts rows whose date
    reference text is present and not empty but gave no ``date_ref``.
    """
    keys = [F.col(k).cast("string") for k in contract.key_fields]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | k.isNull()
    field = contract.date_ref_field
    if field is not None:
        text = F.col(field).cast("string")
        bad_date = text.isNotNull() & (text != "") & F.col(DATE_REF).isNull()
    else:
        bad_date = F.lit(False)
    flagged = prepared.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], any_null.alias("_null"), bad_date.alias("_bad"))
    per_key = flagged.groupBy(*[f"_k{i}" for i in range(len(keys))], "_null").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_bad").alias("_bad")
    )
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("nb_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~F.col("_null") & (F.col("_rows") > 1)).cast("bigint").alias("duplicated_keys"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("bad_dates"),
    )


def contract_audit(prepared: Mapping[str, tuple[DataFrame, Contract]]) -> DataFrame:
    """``key_audit`` of every prepared table, one row per table."""
    return _union_all([key_audit(name, df, contract) for name, (df, contract) in prepared.items()])


def quarantine_report(rejected: DataFrame, contract: Contract) -> DataFrame:
    """Rejected rows as landed text, with their file and the fields that failed."""
    return rejected.select(*contract.field_names, SOURCE_FILE, BAD_FIELDS)


def quarantine_summary(quarantined: DataFrame, landed: DataFrame) -> DataFrame:
    """Rejected rows per (file, failing field) and their share of the file's rows."""
    per_field = (
        quarantined.select(SOURCE_FILE, F.explode(BAD_FIELDS).alias("field"))
        .groupBy(SOURCE_FILE, "field")
        .agg(F.count(F.lit(1)).alias("nb_rows"))
    )
    file_rows = landed.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("file_rows"))
    return per_field.join(file_rows, SOURCE_FILE).select(
        SOURCE_FILE, "field", "nb_rows", "file_rows", (F.col("nb_rows") / F.col("file_rows")).alias("share")
    )


def orphan_order_lines(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Current lines whose order never landed."""
    landed_orders = purchases.select("order_id")
    orphans = lines.join(landed_orders, "order_id", "left_anti")
    return orphans.select("order_id", "order_item_id", "seller_id", "price")


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders with no current line."""
    empty = orders.join(lines.select("order_id"), "order_id", "left_anti")
    return empty.select("order_id", "order_status", DATE_REF)


def unmatched_purchase_accounts(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current orders without an account id, or whose account never landed."""
    no_id = orders.filter(F.col("customer_id").isNull()).select(
        "order_id", "customer_id", F.lit("no_account_id").alias("reason")
    )
    unknown = (
        orders.filter(F.col("customer_id").isNotNull())
        .join(accounts.select("customer_id"), "customer_id", "left_anti")
        .select("order_id", "customer_id", F.lit("unknown_account").alias("reason"))
    )
    return no_id.unionByName(unknown)


def late_arrivals(prepared_purchases: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Orders first landed more than ``min_lag_days`` after their purchase day."""
    first = prepared_purchases.groupBy("order_id").agg(F.min(F.struct(TECH_UPDATE, DATE_REF)).alias("_first"))
    timed = first.select(
        "order_id",
        F.col(f"_first.{DATE_REF}").alias(DATE_REF),
        F.col(f"_first.{TECH_UPDATE}").alias("first_seen"),
    ).withColumn("lag_days", F.datediff(utc_date(F.col("first_seen")), F.col(DATE_REF)).cast("int"))
    return timed.filter(F.col(DATE_REF).isNotNull() & (F.col("lag_days") > min_lag_days))


def order_status_history(prepared_purchases: DataFrame) -> DataFrame:
    """Each order's cleaned status at every landing time, numbered in time order.

    A window per order is safe even for a hot one: it has one row for each
    landing time, however often the order landed then.
    """
    versions = prepared_purchases.groupBy("order_id", TECH_UPDATE).agg(
        F.any_value(clean_status(F.col("order_status"))).alias("order_status")
    )
    in_time = F.row_number().over(Window.partitionBy("order_id").orderBy(TECH_UPDATE))
    return versions.select("order_id", F.col(TECH_UPDATE).alias("changed_at"), in_time.alias("seq"), "order_status")


ADDRESS_FIELDS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def accounts_address_history(prepared_accounts: DataFrame) -> DataFrame:
    """Each account's address versions as validity intervals.

    A version is a maximal run of landings with the same person and address
    (exact text, NULLs equal); it is valid from its first landing to the next
    version's first landing. An account has one row for each landing time, so
    both windows stay small and share one shuffle.
    """
    landings = prepared_accounts.select("customer_id", TECH_UPDATE, *ADDRESS_FIELDS).dropDuplicates(
        ["customer_id", TECH_UPDATE]
    )
    in_time = Window.partitionBy("customer_id").orderBy(TECH_UPDATE)
    address = F.struct(*ADDRESS_FIELDS)
    starts = landings.withColumn("_before", F.lag(address).over(in_time)).filter(~address.eqNullSafe(F.col("_before")))
    next_start = F.lead(TECH_UPDATE).over(in_time)
    return starts.select(
        "customer_id", *ADDRESS_FIELDS, F.col(TECH_UPDATE).alias("valid_from"), next_start.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def city_name_variants(prepared_accounts: DataFrame) -> DataFrame:
    """Raw city spellings grouped by their normalized key.

    Rows are first counted per raw spelling, so the normalization runs once
    per distinct spelling rather than once per row.
    """
    spellings = (
        prepared_accounts.filter(F.col("customer_city").isNotNull())
        .groupBy("customer_city")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    keyed = spellings.withColumn("city_key", city_key(F.col("customer_city")))
    return keyed.groupBy("city_key").agg(
        F.array_sort(F.collect_list("customer_city")).alias("variants"),
        F.count(F.lit(1)).alias("nb_variants"),
        F.sum("_rows").alias("nb_rows"),
    )


def persons_with_multiple_addresses(current_accounts: DataFrame) -> DataFrame:
    """Persons whose current accounts point to more than one normalized address."""
    accounts = current_accounts.filter(F.col("customer_unique_id").isNotNull())
    cities = accounts.select("customer_city").distinct().withColumn("_city", city_key(F.col("customer_city")))
    normalized = accounts.join(cities, accounts["customer_city"].eqNullSafe(cities["customer_city"]), "left").select(
        "customer_unique_id",
        "customer_id",
        F.struct(
            padded_zip(F.col("customer_zip_code_prefix")).alias("zip"),
            F.col("_city").alias("city"),
            clean_state(F.col("customer_state")).alias("state"),
        ).alias("_address"),
    )
    per_person = normalized.groupBy("customer_unique_id").agg(
        F.count_distinct("_address").alias("nb_addresses"), F.count_distinct("customer_id").alias("nb_accounts")
    )
    return per_person.filter(F.col("nb_addresses") > 1)


# Spark types a contract can declare; anything else is normalized.
_CONTRACT_SPARK_TYPES = (T.StringType, T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.TimestampType)


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast a table to the contract types: decimals to float, any other outside type to text."""
    out = []
    for field in df.schema.fields:
        column = F.col(field.name)
        if isinstance(field.dataType, _CONTRACT_SPARK_TYPES):
            out.append(column)
        elif isinstance(field.dataType, T.DecimalType):
            out.append(column.cast("float").alias(field.name))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out.append(F.to_json(column).alias(field.name))
        else:
            out.append(column.cast("string").alias(field.name))
    return df.select(*out)
