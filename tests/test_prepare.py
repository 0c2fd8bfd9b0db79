"""Preparing landed rows: the valid/rejected split, stamping, CSV drops and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlake.contracts import Contract, Field
from martlake.operators.prepare import chain, parse_landed, rejected_rows, stamp_update_time, valid_rows, when
from martlake.plans.prepare_jobs import prepare_table, prepared_path, quarantine_path, read_prepared
from martlake.sinks import snapshot_path, write_snapshot
from martlake.sources.files import list_files
from martlake.sources.landing import read_csv_drop

ITEMS = Contract(
    "order_lines",
    (
        Field("order_id", "string", True),
        Field("order_item_id", "int"),
        Field("product_id", "string"),
        Field("seller_id", "string"),
        Field("shipping_limit_date", "timestamp"),
        Field("price", "double"),
        Field("freight_value", "string"),
    ),
)

# A made-up CSV drop with malformed lines: a word for a number, a missing price,
# a word for a date, a short line, a line with a surplus field and a quoted comma.
ITEMS_CSV = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,g1,s1,2021-03-08 10:00:00,19.9,4.50
o1,2,g2,s1,2021-03-08 10:00:00,,free
o2,one,g1,s1,2021-03-08 10:00:00,19.9,4.50
o3,1,g1,s1,soon,19.9,4.50
o4,1,g1
o5,1,g1,s1,2021-03-08 10:00:00,19.9,4.50,surplus
o6,1,"g,3",s2,2021-03-09 11:00:00,5.0,1.00
"""

PINNED_MS = 1_600_000_000_123


@pytest.fixture()
def items_drop(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    path = folder / "items.csv"
    path.write_text(ITEMS_CSV)
    os.utime(path, ns=(PINNED_MS * 1_000_000, PINNED_MS * 1_000_000))
    return str(folder)


def test_csv_drop_split_holds_whatever_columns_are_read(spark, items_drop):
    landed = read_csv_drop(spark, items_drop, ITEMS).persist()
    parsed = parse_landed(landed, ITEMS)
    valid = [r.order_id for r in valid_rows(parsed, ITEMS).select("order_id").collect()]
    rejected = [r.order_id for r in rejected_rows(parsed, ITEMS).select("order_id").collect()]
    assert sorted(valid) == ["o1", "o1", "o6"]
    assert sorted(rejected) == ["o2", "o3", "o4", "o5"]
    bad = {r.order_id: r.bad_fields for r in rejected_rows(parsed, ITEMS).collect()}
    assert bad["o2"] == ["order_item_id"] and bad["o3"] == ["shipping_limit_date"]
    assert "error_column" in bad["o4"] and "error_column" in bad["o5"]
    assert valid_rows(parsed, ITEMS).count() + rejected_rows(parsed, ITEMS).count() == landed.count()


def test_file_time_stamps_rows_and_is_listed(spark, items_drop):
    landed = read_csv_drop(spark, items_drop, ITEMS)
    stamped = valid_rows(parse_landed(landed, ITEMS), ITEMS)
    stamps = {r.ms for r in stamped.select(F.unix_millis("tech_update_date").alias("ms")).collect()}
    assert stamps == {PINNED_MS}
    listing = list_files(spark, items_drop).collect()
    assert [(os.path.basename(r.file_information_filename), r.file_information_update_time) for r in listing] == [
        ("items.csv", PINNED_MS)
    ]


def test_own_update_time_wins_over_file_time(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2020, 1, 1)), ("b", None)], "k string, tech_update_date timestamp"
    ).withColumn("file_modified_at", F.lit(dt.datetime(2021, 1, 1)))
    got = {r.k: r.tech_update_date for r in stamp_update_time(df).collect()}
    assert got == {"a": dt.datetime(2020, 1, 1), "b": dt.datetime(2021, 1, 1)}


def test_transform_chain_skips_disabled_steps(spark):
    df = spark.range(3)
    steps = chain(
        lambda d: d.withColumn("x", F.col("id") + 1),
        when(False, lambda d: d.withColumn("y", F.lit(1))),
        lambda d: d.withColumn("z", F.col("x") * 2),
    )
    assert steps(df).columns == ["id", "x", "z"]
    assert chain()(df).collect() == df.collect()


def test_prepare_twice_then_clean_input_leaves_no_stale_rejects(spark, items_drop, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    for _ in range(2):
        report = prepare_table(read_csv_drop(spark, items_drop, ITEMS), ITEMS, warehouse)
        assert (report.valid_rows, report.rejected_rows) == (3, 4)
    clean = tmp_path / "clean"
    clean.mkdir()
    (clean / "items.csv").write_text("\n".join(ITEMS_CSV.splitlines()[:2] + [ITEMS_CSV.splitlines()[-1]]) + "\n")
    report = prepare_table(read_csv_drop(spark, str(clean), ITEMS), ITEMS, warehouse)
    assert (report.valid_rows, report.rejected_rows) == (2, 0)
    quarantine = spark.read.option("header", True).csv(quarantine_path(warehouse, "order_lines"))
    assert quarantine.count() == 0
    assert read_prepared(spark, warehouse, ITEMS).count() == 2


def test_prepared_purchases_are_stored_by_day_and_pruned(spark, tmp_path):
    from tests.conftest import data_dir
    from martlake.plans.prepare_jobs import prepare_into
    from martlake.plans.tables import Landing

    root = data_dir("sf0.001")
    warehouse = str(tmp_path / "wh")
    report = prepare_into(spark, root, "purchases", warehouse)
    assert report.valid_rows == spark.read.parquet(f"{root}/purchases.parquet").count()
    contract = Landing(spark, root).contract("purchases")
    day = Landing(spark, root).prepared("purchases").select(F.max("date_ref")).first()[0]
    one_day = read_prepared(spark, warehouse, contract).filter(F.col("date_ref") == day)
    one_day.createOrReplaceTempView("one_day_of_purchases")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM one_day_of_purchases").first()[0]
    assert "PartitionFilters: [isnotnull(date_ref" in plan
    assert one_day.count() > 0
    folders = os.listdir(snapshot_path(spark, prepared_path(warehouse, "purchases")))
    assert "date_ref=__HIVE_DEFAULT_PARTITION__" in folders


def test_a_write_that_stops_halfway_leaves_the_table_whole(spark, tmp_path):
    table = str(tmp_path / "numbers")
    assert snapshot_path(spark, table) is None
    assert write_snapshot(spark.range(10), table) == 10
    # Made up for the test: one row fails after others of its write are stored.
    failing = spark.range(0, 20, numPartitions=4).select(
        F.when(F.col("id") == 19, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(failing, table)
    assert spark.read.parquet(snapshot_path(spark, table)).count() == 10
    assert write_snapshot(spark.range(3), table) == 3
    assert spark.read.parquet(snapshot_path(spark, table)).count() == 3
