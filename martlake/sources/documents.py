"""JSON documents that hold arrays of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType, recursive: bool = True) -> DataFrame:
    """One row per element of the JSON array in each file, fields picked by name.

    Each file is one JSON document (an array of objects, possibly spread
    over many lines); files are read in parallel, one task per file or more.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("recursiveFileLookup", recursive)
        .json(path)
    )
