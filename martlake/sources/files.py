"""Listings of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.landing import FILE_TIME, SOURCE_FILE


def list_files(spark: SparkSession, directory: str, pattern: str | None = None) -> DataFrame:
    """Every data file below a folder, with its modification time in epoch ms.

    Uses the binary-file source for its listing only: the ``content`` column
    is never selected, so no file is read. The listing runs in parallel on
    the executors for large folders. Names starting with ``_`` or ``.`` and
    empty files are not data files and are not listed.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(directory).select(
        F.col("path").alias("file_information_filename"),
        F.unix_millis(F.col("modificationTime")).alias("file_information_update_time"),
    )


def file_inventory(landed: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, landed file): its time in epoch ms and its row count.

    ``landed`` maps each raw table's name to its landed rows. Counting is a
    grouped aggregation with map-side combining, so a file with a third of
    all rows costs no more than any other.
    """
    parts = [
        df.groupBy(SOURCE_FILE)
        .agg(F.max(FILE_TIME).alias("file_time"), F.count(F.lit(1)).alias("nb_rows"))
        .select(
            F.lit(name).alias("table_name"),
            F.col(SOURCE_FILE).alias("file_name"),
            F.unix_millis("file_time").alias("update_time_ms"),
            "nb_rows",
        )
        for name, df in landed.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
