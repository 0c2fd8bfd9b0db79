"""Stored SQL models.

A model is an ordered list of named SQL steps over named source tables. Each
step becomes a temporary view that later steps can read; steps typed
``FINAL`` are exported as reports, steps typed ``TMP`` only feed later steps.
Any other step type (``final`` included: case matters) fails the model
before anything is written. After a run the model's views are dropped and
views it had shadowed are restored, so one model never reads another's
leftovers.

Models are stored one row per step in a ``model_steps`` table
(``model_name``, ``step_no``, ``step_name``, ``step_type``, ``request``,
``sources``) or as JSON arrays (``read_model_json``).
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake import sinks

STEP_TYPES = ("TMP", "FINAL")


class ModelError(ValueError):
    """A model definition is unusable; nothing was run or written."""


@dataclass(frozen=True)
class Step:
    name: str
    step_type: str
    request: str
    number: int | None = None


@dataclass(frozen=True)
class Model:
    name: str
    sources: tuple[str, ...]
    steps: tuple[Step, ...]

    def invalid_steps(self) -> list[Step]:
        return [s for s in self.steps if s.step_type not in STEP_TYPES]

    def check(self) -> Model:
        bad = self.invalid_steps()
        if bad:
            raise ModelError(f"model {self.name}: step types must be TMP or FINAL, got {[s.step_type for s in bad]}")
        return self


@dataclass
class ModelRun:
    model: str
    outputs: dict[str, DataFrame] = field(default_factory=dict)
    exported: dict[str, int] = field(default_factory=dict)
    #: Each step's rows in the order of its request.
    ordered: dict[str, DataFrame] = field(default_factory=dict)


def model_catalog(model_steps: DataFrame) -> DataFrame:
    """One row per stored model: sources, step count, FINAL steps in order, validity."""
    ordered_finals = F.transform(
        F.array_sort(
            F.collect_list(F.when(F.col("step_type") == "FINAL", F.struct("step_no", "step_name")))
        ),
        lambda s: s["step_name"],
    )
    return model_steps.groupBy("model_name").agg(
        F.first("sources").alias("sources"),
        F.count(F.lit(1)).cast("int").alias("nb_steps"),
        ordered_finals.alias("final_steps"),
        (
            F.every(F.col("step_type").isin(*STEP_TYPES))
            & (F.count_distinct("step_no") == F.count(F.lit(1)))
        ).alias("valid"),
    )


def load_models(model_steps: DataFrame) -> list[Model]:
    """Read stored model definitions (a few rows per model) in step order."""
    rows = model_steps.orderBy("model_name", "step_no").collect()
    grouped: dict[str, list] = {}
    for r in rows:
        grouped.setdefault(r.model_name, []).append(r)
    return [
        Model(
            name,
            tuple(steps[0].sources or ()),
            tuple(Step(s.step_name, s.step_type, s.request, s.step_no) for s in steps),
        )
        for name, steps in grouped.items()
    ]


def load_model(model_steps: DataFrame, name: str) -> Model:
    found = [m for m in load_models(model_steps.filter(F.col("model_name") == name))]
    if not found:
        raise ModelError(f"no stored model named {name}")
    return found[0]


_JSON_STEP = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("request", T.StringType()),
    ]
)
_JSON_SOURCE = T.StructType([T.StructField("source_name", T.StringType())])


def read_model_json(spark: SparkSession, name: str, steps_path: str, sources_path: str) -> Model:
    """A model stored as two JSON arrays: steps ``{table_name, table_type, request}``, sources ``{source_name}``."""
    steps = spark.read.schema(_JSON_STEP).option("multiLine", True).json(steps_path).collect()
    sources = spark.read.schema(_JSON_SOURCE).option("multiLine", True).json(sources_path).collect()
    return Model(
        name,
        tuple(s.source_name for s in sources),
        tuple(Step(s.table_name, s.table_type, s.request, i) for i, s in enumerate(steps, 1)),
    )


def _existing_view(spark: SparkSession, name: str) -> DataFrame | None:
    if any(t.name == name and t.isTemporary for t in spark.catalog.listTables()):
        return spark.table(name)
    return None


def nb_readers(model: Model, number: int) -> int:
    """How many later steps name the step at a position, until one takes over its name."""
    name = re.compile(rf"\b{re.escape(model.steps[number].name)}\b", re.IGNORECASE)
    readers = 0
    for step in model.steps[number + 1 :]:
        readers += bool(name.search(step.request))
        if step.name.lower() == model.steps[number].name.lower():
            break
    return readers


def run_model(
    spark: SparkSession,
    model: Model,
    sources: Mapping[str, DataFrame],
    export_dir: str | None = None,
    run: ModelRun | None = None,
) -> ModelRun:
    """Run a model's steps in order over ``sources``; export FINAL steps under ``export_dir``.

    Returns the DataFrame of every step (their plans are resolved, so they
    stay usable after the views are dropped) and the rows of each export. A
    step that reuses a name replaces that view for the steps after it. A step
    that is exported, or that several others read, is computed once and
    stored. A ``run`` that is passed in is filled step by step, so after a
    failure it tells which steps were done.
    """
    model.check()
    missing = [s for s in model.sources if s not in sources]
    if missing:
        raise ModelError(f"model {model.name}: sources {missing} not given")
    names = list(dict.fromkeys([*model.sources, *(s.name for s in model.steps)]))
    shadowed = {n: _existing_view(spark, n) for n in names}
    run = ModelRun(model.name) if run is None else run
    try:
        for name in model.sources:
            sources[name].createOrReplaceTempView(name)
        for number, step in enumerate(model.steps):
            df = ordered = spark.sql(step.request)
            export = step.step_type == "FINAL" and export_dir is not None
            if export or nb_readers(model, number) > 1:
                rows = sinks.finished(df, "model-step")
                df, ordered = rows.drop(sinks.ROW_ORDER), rows.orderBy(sinks.ROW_ORDER).drop(sinks.ROW_ORDER)
            df.createOrReplaceTempView(step.name)
            run.outputs[step.name], run.ordered[step.name] = df, ordered
            if export:
                run.exported[step.name] = sinks.write_report(rows, f"{export_dir.rstrip('/')}/{model.name}/{step.name}")
    finally:
        for name in names:
            spark.catalog.dropTempView(name)
            if shadowed[name] is not None:
                shadowed[name].createOrReplaceTempView(name)
    return run
