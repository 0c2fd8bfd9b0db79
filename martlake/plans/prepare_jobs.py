"""Preparation jobs: landed rows to the prepared zone, rejects to the quarantine.

Zone layout below a warehouse folder::

    prepared/<table>/snapshots/<id>/   Parquet; by ``date_ref=`` day when the contract flags a date
    prepared/<table>/commits/          which snapshot is the table; written once that one is whole
    error/<table>/                     CSV with a header; replaced on every run, even when empty

The contract is checked before anything is read. The split into valid and
rejected rows depends only on each row; when the landed rows come from CSV
(where a pruned scan would not see malformed lines) the parsed rows are
persisted once and both writes read them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake import sinks
from martlake.contracts import Contract
from martlake.operators.prepare import DATE_REF, parse_landed, prepared_columns, rejected_rows, valid_rows
from martlake.plans.tables import Landing
from martlake.session import fresh_dir
from martlake.sources.landing import CORRUPT_COLUMN


@dataclass(frozen=True)
class PrepareReport:
    table: str
    valid_rows: int
    rejected_rows: int
    prepared_path: str
    quarantine_path: str


def prepared_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/prepared/{table}"


def quarantine_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/error/{table}"


def prepare_table(landed: DataFrame, contract: Contract, warehouse: str, table: str | None = None) -> PrepareReport:
    """Prepare one table into ``warehouse``; report valid and rejected rows."""
    table = table or contract.name
    parsed = parse_landed(landed, contract)
    persisted = CORRUPT_COLUMN in landed.columns
    if persisted:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = sinks.write_quarantine(rejected_rows(parsed, contract), quarantine_path(warehouse, table))
        valid = sinks.write_snapshot(valid_rows(parsed, contract), prepared_path(warehouse, table))
    finally:
        if persisted:
            parsed.unpersist()
    return PrepareReport(table, valid, rejected, prepared_path(warehouse, table), quarantine_path(warehouse, table))


def read_prepared(spark: SparkSession, warehouse: str, contract: Contract) -> DataFrame:
    """A prepared table as of its last whole write, read with its declared schema (so an empty table reads too)."""
    path = sinks.snapshot_path(spark, prepared_path(warehouse, contract.name))
    if path is None:
        raise FileNotFoundError(f"table {contract.name} was never prepared in {warehouse}")
    schema = contract.schema().add("tech_update_date", "timestamp")
    if contract.date_ref_field:
        schema = schema.add(DATE_REF, "date")
    return spark.read.schema(schema).parquet(path).select(*prepared_columns(contract))


def prepare_into(spark: SparkSession, root: str, table: str, warehouse: str) -> PrepareReport:
    landing = Landing(spark, root)
    return prepare_table(landing.raw(table), landing.contract(table), warehouse, table)


def _prepare_and_read(spark: SparkSession, root: str, table: str) -> DataFrame:
    warehouse = fresh_dir(spark, "warehouse")
    prepare_into(spark, root, table, warehouse)
    return read_prepared(spark, warehouse, Landing(spark, root).contract(table))


def prepare_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Prepare purchases into a fresh warehouse (by day) and read them back."""
    return _prepare_and_read(spark, root, "purchases")


def prepare_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Prepare accounts into a fresh warehouse (unpartitioned) and read them back."""
    return _prepare_and_read(spark, root, "accounts")


def prepare_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Prepare order lines, quarantining malformed rows, and read the valid rows back."""
    return _prepare_and_read(spark, root, "order_lines")


def prepare_goods(spark: SparkSession, root: str) -> DataFrame:
    """Prepare the product catalog into a fresh warehouse and read it back."""
    return _prepare_and_read(spark, root, "goods")


# Default day of the one-day read.
DAY_DEFAULT = dt.date(2020, 11, 27)
# Default period of the day-partition rebuild.
BACKFILL_FIRST_DAY = dt.date(2020, 1, 1)
BACKFILL_LAST_DAY = dt.date(2020, 3, 31)


def purchases_for_day(spark: SparkSession, root: str, day: dt.date = DAY_DEFAULT) -> DataFrame:
    """Prepared purchases of one business day, read from that day's partition only."""
    warehouse = fresh_dir(spark, "warehouse")
    prepare_into(spark, root, "purchases", warehouse)
    contract = Landing(spark, root).contract("purchases")
    return read_prepared(spark, warehouse, contract).filter(F.col(DATE_REF) == F.lit(day))


def rebuild_days(landed: DataFrame, contract: Contract, warehouse: str, first: dt.date, last: dt.date) -> int:
    """Re-prepare the rows of days ``[first, last]`` and replace exactly these days, emptied ones too."""
    if contract.date_ref_field is None:
        raise ValueError(f"contract {contract.name} has no date reference to rebuild by")
    parsed = parse_landed(landed, contract)
    in_range = valid_rows(parsed, contract).filter(F.col(DATE_REF).between(F.lit(first), F.lit(last)))
    table = prepared_path(warehouse, contract.name)
    path = sinks.snapshot_path(landed.sparkSession, table)
    if path is None:
        return sinks.write_snapshot(in_range, table)
    return sinks.write_day_range(in_range, path, first, last)


def purchases_day_backfill(
    spark: SparkSession, root: str, first: dt.date = BACKFILL_FIRST_DAY, last: dt.date = BACKFILL_LAST_DAY
) -> DataFrame:
    """Prepare purchases, rebuild the days of a period in place, and read that period back."""
    warehouse = fresh_dir(spark, "warehouse")
    prepare_into(spark, root, "purchases", warehouse)
    landing = Landing(spark, root)
    contract = landing.contract("purchases")
    rebuild_days(landing.raw("purchases"), contract, warehouse, first, last)
    return read_prepared(spark, warehouse, contract).filter(F.col(DATE_REF).between(F.lit(first), F.lit(last)))
