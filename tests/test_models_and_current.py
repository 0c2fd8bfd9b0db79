"""Stored SQL models, the warehouse refresh and keyed current tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from martlake import sinks
from martlake.operators.current import latest_by_key, upsert_latest
from martlake.plans.current_tables import current_table_for, load_new_files
from martlake.plans.models import Model, ModelError, ModelRun, Step, run_model
from martlake.plans.tables import Landing
from martlake.plans.warehouse import refresh
from tests.conftest import data_dir


def test_model_steps_see_earlier_steps_and_views_are_restored(spark, tmp_path):
    spark.range(2).createOrReplaceTempView("base")
    model = Model(
        "m",
        ("base",),
        (
            Step("doubled", "TMP", "SELECT id * 2 AS x FROM base"),
            Step("total", "FINAL", "SELECT sum(x) AS s FROM doubled"),
        ),
    )
    run = run_model(spark, model, {"base": spark.range(5)}, str(tmp_path / "out"))
    assert run.outputs["total"].first().s == 20
    assert run.exported == {"total": 1}
    assert spark.table("base").count() == 2
    assert not spark.catalog.tableExists("doubled")
    exported = spark.read.option("header", True).csv(str(tmp_path / "out" / "m" / "total"))
    assert exported.first().s == "20"


def test_a_reused_step_name_replaces_its_view(spark):
    steps = (
        Step("a", "TMP", "SELECT 1 AS x"),
        Step("a", "TMP", "SELECT x + 1 AS x FROM a"),
        Step("b", "FINAL", "SELECT x * 10 AS x FROM a"),
    )
    assert run_model(spark, Model("m", (), steps), {}).outputs["b"].first().x == 20


def test_a_failing_step_leaves_the_reports_before_it(spark, tmp_path):
    steps = (Step("good", "FINAL", "SELECT 1 AS x"), Step("bad", "FINAL", "SELECT y FROM good"))
    run = ModelRun("m")
    with pytest.raises(AnalysisException):
        run_model(spark, Model("m", (), steps), {}, str(tmp_path / "out"), run)
    assert run.exported == {"good": 1}


def test_step_type_case_matters_and_fails_before_writing(spark, tmp_path):
    model = Model("m", (), (Step("a", "TMP", "SELECT 1 AS x"), Step("b", "final", "SELECT 2 AS y")))
    with pytest.raises(ModelError):
        run_model(spark, model, {}, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_warehouse_refresh_reports_each_table_and_report(spark, tmp_path):
    log = {o.object: (o.kind, o.status, o.nb_rows) for o in refresh(spark, data_dir("sf0.001"), str(tmp_path / "wh"))}
    for table in ("accounts", "purchases", "order_lines", "goods"):
        assert log[table][1] == "ok"
    assert log["repeat_buyers.repeat_owner_total"] == ("report", "ok", 1)
    assert log["seller_daily.seller_day_revenue"][1] == "ok"
    assert log["category_mix.category_revenue"] == ("report", "failed", None)


def test_broken_contract_skips_the_models_that_read_it(spark, tmp_path):
    log = {o.object: o.status for o in refresh(spark, data_dir("odd"), str(tmp_path / "wh"))}
    assert log["accounts"] == "failed" and log["goods"] == "failed"
    assert log["purchases"] == "ok" and log["order_lines"] == "ok"
    assert log["repeat_buyers.orders_per_owner"] == "skipped"
    assert log["seller_daily.seller_day_revenue"] == "ok"


def test_latest_by_key_breaks_ties_greatest_first_nulls_lowest(spark):
    t = dt.datetime(2021, 1, 1)
    rows = [("o1", 1, t, 5.0), ("o1", 1, t, None), ("o1", 1, t - dt.timedelta(days=1), 9.0), ("o2", 1, t, None)]
    df = spark.createDataFrame(rows, "order_id string, item int, tech_update_date timestamp, price double")
    got = {r.order_id: r.price for r in latest_by_key(df, ["order_id", "item"], ["tech_update_date", "price"]).collect()}
    assert got == {"o1": 5.0, "o2": None}


def test_upsert_is_order_free_and_idempotent(spark):
    t = dt.datetime(2021, 1, 1)
    a = spark.createDataFrame([("o1", t, "approved"), ("o2", t, "created")], "order_id string, tech_update_date timestamp, s string")
    b = spark.createDataFrame([("o1", t + dt.timedelta(days=3), "delivered")], "order_id string, tech_update_date timestamp, s string")
    one = sorted(upsert_latest(upsert_latest(None, a, ["order_id"]), b, ["order_id"]).collect())
    other = sorted(upsert_latest(upsert_latest(None, b, ["order_id"]), a, ["order_id"]).collect())
    again = sorted(upsert_latest(upsert_latest(None, a, ["order_id"]).unionByName(b), b, ["order_id"]).collect())
    assert one == other == again
    assert {r.order_id: r.s for r in one} == {"o1": "delivered", "o2": "created"}


def test_incremental_load_survives_a_stop_before_commit(spark, tmp_path):
    root = data_dir("sf0.001")
    landing = Landing(spark, root)
    contract = landing.contract("purchases")
    landed = landing.raw("purchases")
    cutoff = F.lit(dt.datetime(2020, 6, 1, tzinfo=dt.UTC))
    table = current_table_for(spark, str(tmp_path / "current"), contract, ["order_id"])
    assert load_new_files(table, landed.filter(F.col("file_modified_at") < cutoff), contract) == 1
    # A stopped second run: its days are written but never committed.
    rows = landing.prepared("purchases").filter(F.col("tech_update_date") >= cutoff)
    days = {r[0] for r in rows.select("date_ref").distinct().collect()}
    table.store.write("current", rows, "date_ref", days)
    assert load_new_files(table, landed, contract) == 2
    assert load_new_files(table, landed, contract) == 0
    expected = sorted(landing.current_purchases().collect())
    assert sorted(table.read().select(*landing.current_purchases().columns).collect()) == expected
    assert table.loaded_files().count() == landed.select("source_file").distinct().count()


def test_a_report_is_sorted_before_one_task_writes_its_file(spark, tmp_path, monkeypatch, capsys):
    ready = sinks._csv_ready
    monkeypatch.setattr(sinks, "_csv_ready", lambda df: (df.explain(), ready(df))[1])
    rows = spark.range(5000).repartition(7).orderBy(F.desc("id"))
    for number, report in enumerate((rows, sinks.finished(rows, "test-report"))):
        path = tmp_path / str(number)
        assert sinks.write_report(report, str(path)) == 5000
        plan = capsys.readouterr().out
        assert "Coalesce 1" in plan and "Sort" not in plan
        (file,) = path.glob("*.csv")
        assert file.read_text().split() == ["id", *map(str, range(4999, -1, -1))]
