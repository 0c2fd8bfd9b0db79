"""Statistics kept up to date by files equal those computed from all files at once, and only changed days are rewritten."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq

from martlake.operators.orders import order_facts
from martlake.plans.incremental_stats import update_statistics
from martlake.plans.partition_store import PartitionStore, newly_landed
from martlake.plans.tables import Landing
from martlake.session import shared_dir
from tests.conftest import data_dir


class MadeUpLanding(Landing):
    """Landed rows made up for the tests, under the contracts of the clean sample."""

    def __init__(self, spark, tables):
        super().__init__(spark, data_dir("sf0.001"))
        self.tables = tables

    def raw(self, name):
        schema = super().raw(name).schema
        rows = [
            {**fields, "source_file": f"{name}-{day}", "file_modified_at": dt.datetime(2021, 5, day, 1)}
            for day, fields in self.tables.get(name, [])
        ]
        return self.spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def order(number, day, account, status="approved"):
    return {"order_id": f"o{number}", "customer_id": account, "order_purchase_timestamp": day, "order_status": status}


def line(number, price, item="1"):
    return {"order_id": f"o{number}", "order_item_id": item, "price": price, "freight_value": "1.10"}


def account(name, person):
    return {"customer_id": name, "customer_unique_id": person}


def test_each_order_and_line_is_written_once(spark, tmp_path):
    def files_with_orders():
        folders = (tmp_path, Path(shared_dir(spark).removeprefix("file:")))
        files = {file for folder in folders for file in folder.rglob("*.parquet")}
        return {file for file in files if "order_id" in pq.read_schema(file).names}

    before = files_with_orders()
    landing = Landing(spark, data_dir("sf0.001"))
    update_statistics(landing, PartitionStore(spark, str(tmp_path / "statistics")))
    written = sum(pq.read_metadata(file).num_rows for file in files_with_orders() - before)
    assert written == landing.current_purchases().count() + landing.current_order_lines().count()


def test_landed_rows_are_not_shuffled_to_find_the_new_ones(spark, tmp_path, capsys):
    rows = spark.range(200_000).selectExpr(
        "id", "concat('orders-', id % 3) source_file", "timestamp_seconds(id % 3) file_modified_at"
    )
    rows.write.parquet(str(tmp_path / "landed"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "20KB")  # far below the landed rows, above the list of their three files
    try:
        store = PartitionStore(spark, str(tmp_path / "store"))
        _, new = newly_landed(spark.read.parquet(str(tmp_path / "landed")), store.loaded_files())
        new.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert new.count() == 200_000
    finally:
        spark.conf.set(threshold, usual)
