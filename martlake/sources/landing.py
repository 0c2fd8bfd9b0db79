"""Landed raw tables.

A landed table holds every declared field as text, exactly as it arrived,
plus ``source_file`` (the landed file) and ``file_modified_at`` (that file's
modification time). Landed tables come either as Parquet snapshots of the
landing zone or straight from CSV drops (``read_csv_drop``); both give the
same shape, so every job downstream reads one kind of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.contracts import Contract

# The four raw tables of the marketplace and the contract of each.
RAW_TABLES = ("accounts", "purchases", "order_lines", "goods")

SOURCE_FILE = "source_file"
FILE_TIME = "file_modified_at"
CORRUPT_COLUMN = "error_column"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed raw table from a Parquet snapshot of the landing zone."""
    return read_table(spark, root, name)


def read_csv_drop(
    spark: SparkSession,
    directory: str,
    contract: Contract,
    *,
    recursive: bool = False,
    enforce_schema: bool = True,
    escape: str = "\\",
) -> DataFrame:
    """Read CSV drops with a header, binding columns to the contract by position.

    Every field is read as text, so typing and rejection happen in one place
    (``operators.prepare``). Lines with too few or too many fields keep their
    raw text in ``error_column``. ``escape`` comes before a quote inside a
    quoted field; files that double such quotes need ``'"'``. The landed file and its modification time
    come from the file source's own metadata column, so no listing of the
    folder has to be joined back. The result is persisted by the caller
    before it is split, because a CSV scan that prunes columns would not see
    malformed lines.
    """
    schema = contract.text_schema().add(CORRUPT_COLUMN, "string")
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("enforceSchema", enforce_schema)
        .option("recursiveFileLookup", recursive)
        .option("escape", escape)
        .csv(directory)
    )
    return raw.select(
        *contract.field_names,
        CORRUPT_COLUMN,
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_modification_time").alias(FILE_TIME),
    )
