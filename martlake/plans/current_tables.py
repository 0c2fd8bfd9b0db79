"""Keyed current tables, merged run by run, that survive stops and reruns.

A current table keeps one row per key, the latest update winning
(``operators.current.upsert_latest``). A table with a date is stored by it,
and a merge rewrites only the days that it changes: those of the updates that
win, and those where their keys were stored before. Where a key is stored is
read from the table's key columns alone. See ``partition_store`` for how a
merge becomes visible at once.

Because the merge keeps the greatest row per key, loading a file twice, or
files in any order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.contracts import Contract
from martlake.operators.current import latest_by_key, upsert_latest
from martlake.operators.prepare import DATE_REF, TECH_UPDATE, prepare
from martlake.plans.partition_store import PartitionStore, newly_landed
from martlake.session import stored

_TABLE = "current"


@dataclass
class CurrentTable:
    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: T.StructType
    order: Sequence[str] = (TECH_UPDATE,)
    partition_column: str | None = None

    @property
    def store(self) -> PartitionStore:
        return PartitionStore(self.spark, self.path)

    def read(self) -> DataFrame:
        """The table as of the last commit; empty before the first merge."""
        return self.store.read(_TABLE, self.schema, self.partition_column)

    def loaded_files(self) -> DataFrame:
        """Landed files already merged: (source_file, file_modified_at)."""
        return self.store.loaded_files()

    def merge(self, rows: DataFrame, files: DataFrame | None = None) -> int:
        """Upsert ``rows`` and commit, recording ``files`` (source_file, file_modified_at); return the commit's number."""
        store, day = self.store, self.partition_column
        rows = rows.select(*self.schema.fieldNames())
        if day is None:
            merged = upsert_latest(self.read(), rows, self.keys, self.order)
            return store.commit(store.write(_TABLE, merged, None, [None]), files)
        # Joined by the keys they are grouped by, so the updates are shuffled once, and stored once.
        updates = latest_by_key(rows, self.keys, self.order)
        winning = stored(winning_updates(updates, self.read(), self.keys, self.order, day), "winning-updates")
        days = changed_days(winning, day)
        if not days:
            return store.commit([], files)
        before = store.read(_TABLE, self.schema, day, days)
        merged = upsert_latest(before, winning.select(*self.schema.fieldNames()), self.keys, self.order)
        return store.commit(store.write(_TABLE, merged, day, days), files)


def winning_updates(
    updates: DataFrame, current: DataFrame, keys: Sequence[str], order: Sequence[str], day: str
) -> DataFrame:
    """The updates no older than what is stored under their key, with ``_stored`` and ``_stored_day``: whether and on which day it is.

    Of ``current`` only the keys, the day and the columns of ``order`` are read.
    """
    known = current.select(
        *keys, F.struct(*order).alias("_stored_order"), F.lit(True).alias("_stored"), F.col(day).alias("_stored_day")
    )
    newer = F.col("_stored").isNull() | (F.struct(*order) >= F.col("_stored_order"))
    return updates.join(known, list(keys), "left").filter(newer).drop("_stored_order")


def changed_days(winning: DataFrame, day: str) -> set:
    """The days that winning updates move rows from or to."""
    left = winning.filter("_stored").select(F.col("_stored_day").alias("day"))
    return {r.day for r in winning.select(F.col(day).alias("day")).union(left).distinct().collect()}


def prepared_schema(contract: Contract) -> T.StructType:
    schema = contract.schema().add(TECH_UPDATE, "timestamp")
    if contract.date_ref_field:
        schema = schema.add(DATE_REF, "date")
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def current_table_for(spark: SparkSession, path: str, contract: Contract, keys: Sequence[str]) -> CurrentTable:
    """A current table of a contract's prepared rows, by day when the contract has a date."""
    return CurrentTable(
        spark,
        path,
        keys,
        prepared_schema(contract),
        partition_column=DATE_REF if contract.date_ref_field else None,
    )


def load_new_files(table: CurrentTable, landed: DataFrame, contract: Contract) -> int:
    """Merge the landed files not yet loaded into ``table``; return the commit number (0: nothing new).

    Rows are prepared with the same contract checks as the preparation job.
    Files are recognized by name and modification time, so a file landing
    again unchanged is not loaded twice.
    """
    files, rows = newly_landed(landed, table.loaded_files())
    if files.isEmpty():
        return 0
    return table.merge(prepare(rows, contract), files)
