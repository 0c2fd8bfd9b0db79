"""The warehouse refresh: prepare every raw table, then run every stored model.

Each table and each model runs in isolation: a failure is recorded and the
rest go on. A model whose source failed to prepare is skipped rather than run
on stale data; a model with a step type other than ``TMP`` or ``FINAL``
fails before anything is written. The run log has one row per table and per
reported step; ``main`` exits non-zero when anything failed.

Run it with::

    spark-submit --py-files martlake.zip martlake/plans/warehouse.py [--raw-files] <landing folder> <warehouse folder>
    python -m martlake.plans.warehouse [--raw-files] <landing folder> <warehouse folder>

With ``--raw-files`` the landing folder holds CSV drops and JSON definitions
(see ``raw_files``) instead of Parquet tables.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.plans.models import STEP_TYPES, Model, ModelRun, load_model, load_models, model_catalog, run_model
from martlake.plans.prepare_jobs import prepare_into, prepare_table, read_prepared
from martlake.plans.raw_files import RawFiles
from martlake.plans.tables import Landing
from martlake.session import fresh_dir
from martlake.sources.landing import RAW_TABLES

PREVIEW_ROWS = 20
LOG_SCHEMA = "object string, kind string, status string, nb_rows bigint"


@dataclass(frozen=True)
class Outcome:
    object: str
    kind: str
    status: str
    nb_rows: int | None


def _reported_steps(model: Model) -> list[str]:
    return [s.name for s in model.steps if s.step_type == "FINAL" or s.step_type not in STEP_TYPES]


@dataclass
class Refresh:
    """What a refresh did, and the first rows of all that it made."""

    log: list[Outcome]
    previews: dict[str, DataFrame]


def refresh_from(landing: Landing, warehouse: str) -> Refresh:
    """Prepare the four raw tables of a landing into ``warehouse``, then run every stored model."""
    spark = landing.spark
    log: list[Outcome] = []
    previews: dict[str, DataFrame] = {}
    ready: dict[str, DataFrame] = {}
    for table in RAW_TABLES:
        try:
            report = prepare_table(landing.raw(table), landing.contract(table), warehouse, table)
            ready[table] = read_prepared(spark, warehouse, landing.contract(table))
        except Exception as exc:  # one table's failure must not stop the others
            print(f"table {table} failed: {exc}", file=sys.stderr)
            log.append(Outcome(table, "table", "failed", None))
        else:
            previews[table] = ready[table]
            log.append(Outcome(table, "table", "ok", report.valid_rows))
    for model in landing.models():
        reported = _reported_steps(model)
        if model.invalid_steps():
            log.extend(Outcome(f"{model.name}.{s}", "report", "failed", None) for s in reported)
            continue
        if not set(model.sources) <= ready.keys():
            log.extend(Outcome(f"{model.name}.{s}", "report", "skipped", None) for s in reported)
            continue
        run = ModelRun(model.name)
        try:
            run_model(spark, model, {s: ready[s] for s in model.sources}, f"{warehouse.rstrip('/')}/business", run)
        except Exception as exc:  # one model's failure must not stop the others
            print(f"model {model.name} failed: {exc}", file=sys.stderr)
        else:
            previews.update({f"{model.name}.{step}": rows for step, rows in run.ordered.items()})
        for s in reported:
            status = "ok" if s in run.exported else "failed"
            log.append(Outcome(f"{model.name}.{s}", "report", status, run.exported.get(s)))
    return Refresh(log, previews)


def refresh(spark: SparkSession, root: str, warehouse: str) -> list[Outcome]:
    """Refresh ``warehouse`` from a folder of landed Parquet tables and return the run log."""
    return refresh_from(Landing(spark, root), warehouse).log


def log_table(spark: SparkSession, log: list[Outcome]) -> DataFrame:
    return spark.createDataFrame([(o.object, o.kind, o.status, o.nb_rows) for o in log], LOG_SCHEMA)


def first_rows(spark: SparkSession, previews: dict[str, DataFrame], objects: Collection[str] | None = None) -> DataFrame:
    """The first ``PREVIEW_ROWS`` rows of each object (default: of all), one row per shown row, values as text."""
    shown = []
    for name, rows in previews.items():
        if objects is None or name in objects:
            text = rows.select(F.array(*[F.col(f"`{c}`").cast("string") for c in rows.columns])).limit(PREVIEW_ROWS)
            shown += [(name, number, rows.columns, values) for number, (values,) in enumerate(text.collect(), 1)]
    return spark.createDataFrame(
        shown, "object string, row_no int, column_names array<string>, column_values array<string>"
    )


def warehouse_previews(spark: SparkSession, root: str, objects: Collection[str] | None = None) -> DataFrame:
    """Refresh a fresh warehouse and show the first rows of its tables and model steps.

    ``objects`` names prepared tables, and steps as ``model.step``. What
    fails or is skipped shows nothing.
    """
    done = refresh_from(Landing(spark, root), fresh_dir(spark, "warehouse"))
    return first_rows(spark, done.previews, objects)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a fresh warehouse from the landing root and return the run log."""
    return log_table(spark, refresh(spark, root, fresh_dir(spark, "warehouse")))


def _run_stored_model(spark: SparkSession, root: str, name: str) -> tuple[str, dict[str, DataFrame]]:
    landing = Landing(spark, root)
    model = load_model(landing.model_steps, name).check()
    warehouse = fresh_dir(spark, "warehouse")
    for table in model.sources:
        prepare_into(spark, root, table, warehouse)
    sources = {s: read_prepared(spark, warehouse, landing.contract(s)) for s in model.sources}
    run = run_model(spark, model, sources, f"{warehouse}/business")
    return warehouse, run.outputs


def repeat_buyers_model(spark: SparkSession, root: str) -> DataFrame:
    """Run the stored repeat-buyer model; return its last step, the headline count."""
    _, outputs = _run_stored_model(spark, root, "repeat_buyers")
    return list(outputs.values())[-1]


def seller_day_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the stored seller_daily model; return its exported report."""
    _, outputs = _run_stored_model(spark, root, "seller_daily")
    return list(outputs.values())[-1]


def sql_model_run(spark: SparkSession, root: str) -> DataFrame:
    """Run every stored model over freshly prepared tables; one row per step.

    Columns: ``model_name``, ``step_no``, ``step_name``, ``step_type``,
    ``status`` (exported, view or failed) and ``nb_rows`` of each exported
    report.
    """
    landing = Landing(spark, root)
    warehouse = fresh_dir(spark, "warehouse")
    prepared: set[str] = set()
    rows = []
    for model in load_models(landing.model_steps):
        run = ModelRun(model.name)
        try:
            model.check()
            for table in model.sources:
                if table not in prepared:
                    prepare_into(spark, root, table, warehouse)
                    prepared.add(table)
            sources = {s: read_prepared(spark, warehouse, landing.contract(s)) for s in model.sources}
            run_model(spark, model, sources, f"{warehouse}/business", run)
        except Exception as exc:  # one model's failure must not stop the others
            print(f"model {model.name} failed: {exc}", file=sys.stderr)
        for s in model.steps:
            done = "exported" if s.name in run.exported else "view" if s.name in run.outputs else "failed"
            status = "failed" if done == "view" and s.step_type == "FINAL" else done
            rows.append((model.name, s.number, s.name, s.step_type, status, run.exported.get(s.name)))
    schema = "model_name string, step_no int, step_name string, step_type string, status string, nb_rows bigint"
    return spark.createDataFrame(rows, schema)


def stored_model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stored models with their FINAL steps and whether each is valid."""
    return model_catalog(Landing(spark, root).model_steps)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martlake.plans.warehouse", description="Refresh a warehouse.")
    parser.add_argument("--raw-files", action="store_true", help="read CSV drops and JSON definitions")
    parser.add_argument("landing")
    parser.add_argument("warehouse")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("warehouse-refresh").getOrCreate()
    landing = (RawFiles if args.raw_files else Landing)(spark, args.landing)
    log = refresh_from(landing, args.warehouse).log
    for o in log:
        print(f"{o.kind:7} {o.object:40} {o.status:8} {'' if o.nb_rows is None else o.nb_rows}")
    return 0 if all(o.status == "ok" for o in log) else 1


if __name__ == "__main__":
    sys.exit(main())
