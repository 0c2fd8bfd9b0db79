"""Writers for the prepared zone, the quarantine and exported reports.

Row counts are taken with ``DataFrame.observe`` during the write itself, so
reporting what was written costs no second pass over the data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.operators.prepare import DATE_REF
from martlake.session import shared_dir, stored

ROW_ORDER = "_row_order"


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    """The rows counted by a write that has succeeded."""
    try:
        return int(obs.get.get("rows", 0))
    except Py4JJavaError:  # Spark saw beforehand that there are no rows, and took the counting out of the plan
        return 0


def write_prepared(
    df: DataFrame, path: str, partition_column: str | None = DATE_REF, order: tuple[str, ...] = (), **options: str
) -> int:
    """Replace a prepared table in full; return the rows written.

    A table with a ``date_ref`` column is stored one folder per day, NULL
    days in the default partition. Rows are rebalanced on the day first, so
    a day is written by few tasks (few files) yet a very large day is still
    split by adaptive execution. With an ``order``, which starts with the
    partition column, files hold successive ranges of the rows in that order.
    ``options`` go to the Parquet writer.
    """
    if order:  # rows are counted after they are ranged: finding the ranges reads some of them twice
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    observed, obs = _observed(df, "prepared")
    if order:
        observed.write.mode("overwrite").options(**options).partitionBy(partition_column or []).parquet(path)
    elif partition_column and partition_column in df.columns:
        (
            observed.hint("rebalance", partition_column)
            .write.mode("overwrite")
            .options(**options)
            .partitionBy(partition_column)
            .parquet(path)
        )
    else:
        observed.write.mode("overwrite").options(**options).parquet(path)
    return _rows(obs)


def _last_snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    try:
        log = spark.read.schema("seq bigint, snapshot string").parquet(f"{path}/commits")
    except AnalysisException:  # nothing committed yet
        return 0, None
    last = log.agg(F.max("seq"), F.max_by("snapshot", "seq")).first()
    return last[0] or 0, last[1]


def snapshot_path(spark: SparkSession, path: str) -> str | None:
    """The folder of the last finished snapshot of a table, or None before the first."""
    path = path.rstrip("/")
    _, name = _last_snapshot(spark, path)
    return None if name is None else f"{path}/snapshots/{name}"


def write_snapshot(
    df: DataFrame, path: str, partition_column: str | None = DATE_REF, order: tuple[str, ...] = (), **options: str
) -> int:
    """Replace a table by a new snapshot, which readers see only once it is whole; return the rows written.

    A run that stops halfway leaves the table as it was. Earlier snapshots
    stay until whoever owns the folder removes them. One run at a time may
    write a table. ``order`` and ``options`` are those of ``write_prepared``.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    seq, _ = _last_snapshot(spark, path)
    name = uuid.uuid4().hex
    rows = write_prepared(df, f"{path}/snapshots/{name}", partition_column, order, **options)
    commit = spark.range(1).select(F.lit(seq + 1).cast("bigint").alias("seq"), F.lit(name).alias("snapshot"))
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return rows


def _day_files(df: DataFrame, path: str, first: dt.date, last: dt.date, day: str) -> dict[dt.date, str]:
    """For each stored day of a range, the name of one of its files. Reads no data columns."""
    try:
        table = df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException:  # no table yet
        return {}
    in_range = table.filter(F.col(day).between(F.lit(first), F.lit(last)))
    return dict(in_range.groupBy(day).agg(F.max("_metadata.file_name")).toLocalIterator())


def write_day_range(df: DataFrame, path: str, first: dt.date, last: dt.date, partition_column: str = DATE_REF) -> int:
    """Replace the days ``[first, last]`` of a stored table by the rows of ``df``; return the rows written.

    ``df`` holds rows of these days only. A stored day that has none in
    ``df`` is emptied; days outside the range stay as they are.
    """
    before = _day_files(df, path, first, last, partition_column)
    rows = write_partitions(df, path, partition_column)
    after = _day_files(df, path, first, last, partition_column) if before else {}
    empty = df.drop(partition_column).limit(0)
    for day, file in before.items():
        if after.get(day) == file:  # not rewritten, so it has no rows any more
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_column}={day}")
    return rows


def write_partitions(df: DataFrame, path: str, partition_column: str = DATE_REF) -> int:
    """Overwrite only the partitions present in ``df``; return the rows written."""
    observed, obs = _observed(df, "partitions")
    (
        observed.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )
    return _rows(obs)


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            c = F.array_join(c, ",").alias(field.name)
        elif isinstance(field.dataType, (T.MapType, T.StructType)):
            c = F.to_json(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def write_quarantine(df: DataFrame, path: str) -> int:
    """Replace the quarantine with the rejected rows, as CSV with a header, even when empty.

    Spaces are kept as landed, so a reader sees the exact rejected text.
    """
    observed, obs = _observed(_csv_ready(df), "quarantine")
    (
        observed.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return _rows(obs)


def finished(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed and stored in parallel, with ``ROW_ORDER``, a column that keeps the order of its rows."""
    return stored(df.withColumn(ROW_ORDER, F.monotonically_increasing_id()), purpose)


def write_report(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Replace an exported report, CSV with a header; return its rows.

    ``single_file`` gathers the rows into one file in their current order.
    The report is finished in parallel first, sorting included, so the task
    that writes the file only copies rows, part after part, and holds none;
    ``df`` may come from ``finished`` already. Reports too large for one file
    pass ``False``.
    """
    if single_file:
        shared_dir(df.sparkSession)  # the checkpoint goes there; unlike stored files, its parts are read in their order
        rows = df.orderBy(ROW_ORDER).drop(ROW_ORDER) if ROW_ORDER in df.columns else df
        df = rows.checkpoint().coalesce(1)
    observed, obs = _observed(_csv_ready(df), "report")
    observed.write.mode("overwrite").option("header", True).csv(path)
    return _rows(obs)
