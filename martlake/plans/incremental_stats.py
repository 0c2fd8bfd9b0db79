"""Daily customer statistics kept up to date from newly landed files alone.

Each run takes in the files that no earlier run has. New files can change
days long past: an order or a line lands late, a price is corrected, an order
turns out to be of another day or account, an account lands after its order
or gets another owner. A run finds the months concerned, rewrites their
orders and lines, computes their statistics again, and replaces the
statistics of those days that came out different.

Four tables are kept in one store, so a run becomes visible in all of them at
once, together with the files it took in: current ``orders`` by month,
current ``lines`` by the month of their order, ``accounts`` by the month they
landed in, and the ``statistics`` by day. Lines whose order is unknown or
undated wait under no month until it is known.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.parsing import month_start, utc_date
from martlake.operators import stats
from martlake.operators.current import ORDER_LINE_TIE_BREAK, latest_by_key, upsert_latest
from martlake.operators.orders import PERSON, order_facts
from martlake.operators.prepare import DATE_REF, TECH_UPDATE, prepare
from martlake.plans.partition_store import PartitionStore, newly_landed
from martlake.plans.tables import Landing
from martlake.session import fresh_dir, stored

RUN_TIMES = (dt.datetime(2021, 1, 1, tzinfo=dt.UTC), dt.datetime(2021, 7, 1, tzinfo=dt.UTC))

_TABLES = ("purchases", "order_lines", "accounts")
_LINE_KEYS = ("order_id", "order_item_id")
_MONTH = "month"


def _schema(columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_TEXT, _DATE, _TIME, _DOUBLE, _LONG = T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType(), T.LongType()
_ORDERS = _schema(
    {"order_id": _TEXT, "customer_id": _TEXT, "order_status": _TEXT, TECH_UPDATE: _TIME, DATE_REF: _DATE, _MONTH: _DATE}
)
_LINES = _schema(
    {
        "order_id": _TEXT,
        "order_item_id": T.IntegerType(),
        TECH_UPDATE: _TIME,
        "price": _DOUBLE,
        "product_id": _TEXT,
        "seller_id": _TEXT,
        "shipping_limit_date": _TIME,
        "freight_value": _TEXT,
        _MONTH: _DATE,
    }
)
_ACCOUNTS = _schema({"customer_id": _TEXT, PERSON: _TEXT, TECH_UPDATE: _TIME, _MONTH: _DATE})
_STATISTICS = _schema(
    {
        PERSON: _TEXT,
        DATE_REF: _DATE,
        "nb_orders": _LONG,
        "nb_items": _LONG,
        "spending": _DOUBLE,
        "freight": _DOUBLE,
        "avg_order_value": _DOUBLE,
    }
)


def read_statistics(store: PartitionStore) -> DataFrame:
    """The statistics after the last finished run, one row per person and day."""
    return store.read("statistics", _STATISTICS, DATE_REF)


def _latest_accounts(accounts: DataFrame) -> DataFrame:
    return latest_by_key(accounts.select("customer_id", TECH_UPDATE, PERSON), ["customer_id"])


def _with_new_owner(known: DataFrame, new: DataFrame) -> DataFrame:
    """Accounts (as hashes) that the new rows may give an owner, or another one: all but those known with this owner alone."""
    account, owner = F.xxhash64("customer_id").alias("account"), F.xxhash64(PERSON)
    before = known.groupBy(account).agg(F.min(owner).alias("_least"), F.max(owner).alias("_greatest"))
    same = F.col("_owner").eqNullSafe(F.col("_least")) & F.col("_owner").eqNullSafe(F.col("_greatest"))
    return new.select(account, owner.alias("_owner")).join(before, "account", "left").filter(~same).select("account")


def _months_concerned(
    known_orders: DataFrame, known_accounts: DataFrame, orders: DataFrame, lines: DataFrame, accounts: DataFrame
) -> set[dt.date | None]:
    """The months of the new orders, and of the known ones that new rows belong to.

    Ids are compared by their hashes, a quarter of their size. Two ids with
    one hash can only add a month, whose statistics then come out the same.
    """
    order, account = F.xxhash64("order_id").alias("order"), F.xxhash64("customer_id").alias("account")
    landed = orders.select(order).union(lines.select(order)).distinct()
    months = (
        orders.select(_MONTH)
        .union(known_orders.select(order, _MONTH).join(landed, "order", "left_semi").select(_MONTH))
        .union(
            known_orders.select(account, _MONTH)
            .join(_with_new_owner(known_accounts, accounts), "account", "left_semi")
            .select(_MONTH)
        )
    )
    return {r[0] for r in months.distinct().collect()}


def _placed(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines under the month of their order."""
    return lines.drop(_MONTH).join(orders.select("order_id", _MONTH), "order_id", "left").select(*_LINES.fieldNames())


def _different_days(before: DataFrame, after: DataFrame) -> set[dt.date]:
    """The days whose rows differ between two versions of the statistics."""

    def digests(rows: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(*stats.DAILY_COLUMNS).cast("decimal(38,0)")
        return rows.groupBy(DATE_REF).agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias(name))

    both = digests(before, "before").join(digests(after, "after"), DATE_REF, "full")
    return {r[0] for r in both.filter(~F.col("before").eqNullSafe(F.col("after"))).select(DATE_REF).collect()}


def update_statistics(landing: Landing, store: PartitionStore, before: dt.datetime | None = None) -> int:
    """Take in the landed files not taken in yet; return the commit's number (0: nothing new).

    ``before`` leaves out files modified at that time or later. A run that
    is stopped changes nothing; the next one does its work.
    """
    loaded = store.loaded_files()
    landed = {t: newly_landed(landing.raw(t), loaded, before) for t in _TABLES}
    files = landed["purchases"][0].unionByName(landed["order_lines"][0]).unionByName(landed["accounts"][0])
    if files.isEmpty():
        return 0
    new = {t: prepare(landed[t][1], landing.contract(t)) for t in _TABLES}
    nowhere = F.lit(None).cast("date")
    orders = new["purchases"].withColumn(_MONTH, month_start(F.col(DATE_REF))).select(*_ORDERS.fieldNames())
    lines = new["order_lines"].filter(F.col("order_item_id").isNotNull())
    lines = lines.withColumn(_MONTH, nowhere).select(*_LINES.fieldNames())
    accounts = new["accounts"].withColumn(_MONTH, month_start(utc_date(F.col(TECH_UPDATE)))).select(*_ACCOUNTS.fieldNames())

    known_orders = store.read("orders", _ORDERS, _MONTH)
    known_accounts = store.read("accounts", _ACCOUNTS, _MONTH)
    months = _months_concerned(known_orders, known_accounts, orders, lines, accounts) | {None}
    landed_months = {r[0] for r in accounts.select(_MONTH).distinct().collect()}

    # New rows are merged on their way into the store, and all that follows reads them there.
    known_accounts = store.read("accounts", _ACCOUNTS, _MONTH, landed_months)
    accounts = upsert_latest(known_accounts, accounts, ["customer_id", _MONTH])
    changes = store.write("accounts", accounts, _MONTH, landed_months, gather=False)
    orders = upsert_latest(store.read("orders", _ORDERS, _MONTH, months), orders, ["order_id"])
    changes += store.write("orders", orders, _MONTH, months, gather=False)
    orders = store.read("orders", _ORDERS, _MONTH, months, changes)
    # Which line wins does not depend on the month it was stored under.
    known_lines = store.read("lines", _LINES, _MONTH, months).withColumn(_MONTH, nowhere)
    lines = upsert_latest(known_lines, lines, _LINE_KEYS, ORDER_LINE_TIE_BREAK)
    changes += store.write("lines", _placed(lines, orders), _MONTH, months, gather=False)
    lines = store.read("lines", _LINES, _MONTH, months, changes)

    accounts = store.read("accounts", _ACCOUNTS, _MONTH, changes=changes)
    facts = order_facts(orders, lines, _latest_accounts(accounts))
    statistics = stored(
        stats.daily_customer_stats_of(facts.filter(F.col(DATE_REF).isNotNull())), "statistics-of-changed-months"
    )
    days = {day for day in store.versions("statistics") if day.replace(day=1) in months}
    different = _different_days(store.read("statistics", _STATISTICS, DATE_REF, days), statistics)
    changes += store.write("statistics", statistics.filter(F.col(DATE_REF).isin(*different)), DATE_REF, different)
    return store.commit(changes, files)


def daily_incremental_run(
    spark: SparkSession, root: str, run_times: Sequence[dt.datetime] = RUN_TIMES
) -> DataFrame:
    """Run once for each time, as if it were then, and once more for all that has landed since; return the statistics."""
    landing = Landing(spark, root)
    store = PartitionStore(spark, fresh_dir(spark, "daily-statistics"))
    for before in (*run_times, None):
        update_statistics(landing, store, before)
    return read_statistics(store)
