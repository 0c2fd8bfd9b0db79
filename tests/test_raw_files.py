"""A refresh from CSV drops and JSON definitions, all made up for the test."""

from __future__ import annotations

import csv
import json

import pytest

from martlake.plans import warehouse
from martlake.plans.models import Model, Step, nb_readers, run_model
from martlake.plans.raw_files import RawFiles

CONTRACTS = {
    "accounts": [("customer_id", "string", True, False), ("customer_city", "string", False, False)],
    "purchases": [("order_id", "string", True, False), ("bought", "string", False, True), ("note", "string", False, False)],
    "order_lines": [("order_id", "string", True, False), ("price", "double", False, False)],
}
ROWS = {
    "accounts": [("a", ' São "Paulo", centro '), ("b", "")],
    "purchases": [("o1", "2021-3-4 10:56", "x"), ("o2", "n/a", "y"), ("o3", "2021-03-05", None)],
    "order_lines": [("o1", "1.5"), ("o2", "n/a"), ("o3", "2,5")],
}
STEPS = [
    ("picked", "TMP", "SELECT * FROM purchases WHERE date_ref IS NOT NULL"),
    ("picked", "TMP", "SELECT * FROM picked WHERE note = 'x'"),
    ("picked_rows", "FINAL", "SELECT order_id FROM picked"),
    ("cities", "FINAL", "SELECT customer_id, customer_city FROM accounts ORDER BY customer_id DESC"),
]


@pytest.fixture
def raw_folder(tmp_path):
    folder = tmp_path / "landing"
    for table, fields in CONTRACTS.items():
        (folder / "raw" / table / "20210306").mkdir(parents=True)
        with open(folder / "raw" / table / "20210306" / f"{table}-001.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([[f"any name {i}" for i in range(len(fields))], *ROWS[table]])
        (folder / "contracts").mkdir(exist_ok=True)
        names = ("Name", "Type", "IsPrimaryKey", "IsDateRef")
        (folder / "contracts" / f"{table}.json").write_text(json.dumps([dict(zip(names, f, strict=True)) for f in fields]))
    for model, sources in {"picking": ["accounts", "purchases"], "stocking": ["goods"]}.items():
        (folder / "models" / model).mkdir(parents=True)
        steps = [dict(zip(("table_name", "table_type", "request"), s, strict=True)) for s in STEPS]
        (folder / "models" / model / "steps.json").write_text(json.dumps(steps))
        (folder / "models" / model / "sources.json").write_text(json.dumps([{"source_name": s} for s in sources]))
    return str(folder)


def test_refresh_from_raw_files(spark, raw_folder, tmp_path):
    target = tmp_path / "warehouse"
    done = warehouse.refresh_from(RawFiles(spark, raw_folder), str(target))
    assert {o.object: (o.status, o.nb_rows) for o in done.log} == {
        "accounts": ("ok", 2),
        "purchases": ("ok", 3),
        "order_lines": ("ok", 1),
        "goods": ("failed", None),
        "picking.picked_rows": ("ok", 1),
        "picking.cities": ("ok", 2),
        "stocking.picked_rows": ("skipped", None),
        "stocking.cities": ("skipped", None),
    }
    assert {r.customer_id: r.customer_city for r in done.previews["accounts"].collect()} == {"a": ROWS["accounts"][0][1], "b": None}
    reports = list((target / "business" / "picking" / "cities").glob("*.csv"))
    assert len(reports) == 1
    assert reports[0].read_text(encoding="utf-8").splitlines()[:2] == ["customer_id,customer_city", "b,"]
    assert sorted(r.bad_fields for r in spark.read.option("header", True).csv(str(target / "error" / "order_lines")).collect()) == [
        "price", "price"
    ]

    shown = warehouse.first_rows(spark, done.previews, ["picking.cities", "picking.picked", "goods", "stocking.cities"])
    assert [tuple(r) for r in shown.orderBy("object", "row_no").collect()] == [
        ("picking.cities", 1, ["customer_id", "customer_city"], ["b", None]),
        ("picking.cities", 2, ["customer_id", "customer_city"], ["a", ROWS["accounts"][0][1]]),
        ("picking.picked", 1, ["order_id", "bought", "note", "tech_update_date", "date_ref"],
         ["o1", "2021-3-4 10:56", "x", shown.filter("object = 'picking.picked'").first().column_values[3], "2021-03-04"]),
    ]


def test_command_fails_when_anything_failed(spark, raw_folder, tmp_path):
    assert warehouse.main(["--raw-files", raw_folder, str(tmp_path / "warehouse")]) == 1


def test_steps_that_others_share_are_computed_once(spark):
    steps = [
        Step("numbers", "TMP", "SELECT id FROM range(30)"),
        Step("even", "TMP", "SELECT id FROM numbers WHERE id % 2 = 0"),
        Step("both", "TMP", "SELECT * FROM Numbers JOIN even USING (id)"),
        Step("numbers", "TMP", "SELECT id + 1 AS id FROM numbers"),
        Step("last", "TMP", "SELECT * FROM numbers"),
    ]
    model = Model("m", (), tuple(steps))
    assert [nb_readers(model, i) for i in range(5)] == [3, 1, 0, 1, 0]
    run = run_model(spark, model, {})
    assert run.outputs["both"].inputFiles()  # reads what the first step stored
    assert sorted(r.id for r in run.outputs["last"].collect()) == list(range(1, 31))
