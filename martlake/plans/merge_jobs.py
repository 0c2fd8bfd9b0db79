"""Jobs that keep current tables: full merges, incremental loads by file.

Each returns the current table read back from its last committed snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.current import ORDER_LINE_TIE_BREAK
from martlake.operators.prepare import DATE_REF, TECH_UPDATE
from martlake.plans.current_tables import CurrentTable, current_table_for, load_new_files, prepared_schema
from martlake.plans.tables import Landing
from martlake.session import fresh_dir
from martlake.sources.landing import FILE_TIME

# Default cutoff between the first and the second incremental run.
INCREMENTAL_CUTOFF = dt.datetime(2021, 1, 1, tzinfo=dt.UTC)


def _merge_all(
    spark: SparkSession, root: str, table: str, keys: list[str], order: tuple[str, ...] = (TECH_UPDATE,)
) -> DataFrame:
    landing = Landing(spark, root)
    contract = landing.contract(table)
    partition = DATE_REF if contract.date_ref_field else None
    target = CurrentTable(
        spark, fresh_dir(spark, f"current-{table}"), keys, prepared_schema(contract), order, partition
    )
    rows = landing.prepared(table)
    if table == "order_lines":
        rows = rows.filter(F.col("order_item_id").isNotNull())
    target.merge(rows)
    return target.read()


def purchases_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Merge all prepared purchases into a keyed current-orders table, stored by day."""
    return _merge_all(spark, root, "purchases", ["order_id"])


def accounts_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Merge all prepared accounts into a keyed current-accounts table."""
    return _merge_all(spark, root, "accounts", ["customer_id"])


def order_lines_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge all valid numbered order lines into a keyed current-lines table."""
    return _merge_all(spark, root, "order_lines", ["order_id", "order_item_id"], ORDER_LINE_TIE_BREAK)


def incremental_prepare_purchases(
    spark: SparkSession, root: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF
) -> DataFrame:
    """Load purchase files landed before ``cutoff``, then only the files not loaded yet."""
    landing = Landing(spark, root)
    contract = landing.contract("purchases")
    table = current_table_for(spark, fresh_dir(spark, "current-orders"), contract, ["order_id"])
    landed = landing.raw("purchases")
    load_new_files(table, landed.filter(F.col(FILE_TIME) < F.lit(cutoff)), contract)
    load_new_files(table, landed, contract)
    return table.read()
