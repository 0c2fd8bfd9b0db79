"""Tables stored by date, of which a run replaces only the dates it changes.

A store holds one or more tables below a folder::

    data/<table>/version=<id>/<column>=<date>/   dates that one run wrote, Parquet
    commits/                                     one small Parquet file per run: the version that
                                                 each changed date now has, and the landed files
                                                 that the run took in

A run writes its dates under a version of its own, then appends its commit.
Only the commit makes them visible, for all tables of the store at once: a
run stopped before it leaves the tables as they were and its files not taken
in, and the next run takes them in again. Dates that a run does not change
keep their files. Versions that no date uses any more stay until whoever
owns the folder removes them. One run at a time may write to a store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.session import stored
from martlake.sources.landing import FILE_TIME, SOURCE_FILE

COMMIT_SCHEMA = (
    f"seq bigint, table_name string, stored_date date, version string, {SOURCE_FILE} string, {FILE_TIME} timestamp"
)
FILES_SCHEMA = f"{SOURCE_FILE} string, {FILE_TIME} timestamp"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
# Ids of random letters and digits take about half the room that they take with the default, snappy.
_COMPRESSION = "zstd"

#: A date of a table (NULL for rows without one, and for tables not stored by date) and its version, None when emptied.
Change = tuple[str, dt.date | None, str | None]


@dataclass(frozen=True)
class PartitionStore:
    spark: SparkSession
    path: str

    def _folder(self, table: str, version: str | None = None) -> str:
        root = f"{self.path.rstrip('/')}/data/{table}"
        return root if version is None else f"{root}/version={version}"

    def log(self) -> DataFrame:
        """Every commit so far: a row for each changed date, and one for each landed file taken in."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path.rstrip('/')}/commits")
        except AnalysisException:  # nothing committed yet
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def loaded_files(self) -> DataFrame:
        """Landed files taken in by finished runs: (source_file, file_modified_at)."""
        return self.log().filter(F.col(SOURCE_FILE).isNotNull()).select(SOURCE_FILE, FILE_TIME).distinct()

    def last_commit(self) -> int:
        return self.log().agg(F.max("seq")).first()[0] or 0

    def versions(self, table: str) -> dict[dt.date | None, str]:
        """The version of each stored date of a table, one entry for each date."""
        changed = self.log().filter(F.col("table_name") == table)
        latest = changed.groupBy("stored_date").agg(F.max(F.struct("seq", "version")).alias("last"))
        return {r.stored_date: r.last.version for r in latest.collect() if r.last.version is not None}

    def read(
        self,
        table: str,
        schema: T.StructType,
        column: str | None = None,
        dates: Collection[dt.date | None] | None = None,
        changes: Sequence[Change] = (),
    ) -> DataFrame:
        """A table as of the last commit; of a table stored by ``column``, only the given ``dates`` if there are any given.

        ``changes`` are what ``write`` returned and no commit has yet: the table is read as it will be with them.
        """
        written = {date: version for name, date, version in changes if name == table}
        versions = {date: version for date, version in (self.versions(table) | written).items() if version is not None}
        paths = [
            self._folder(table, version)
            + ("" if column is None else f"/{column}={_NO_DATE if date is None else date.isoformat()}")
            for date, version in versions.items()
            if dates is None or date in dates
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._folder(table))
        return reader.parquet(*paths).select(*schema.fieldNames())

    def write(
        self, table: str, rows: DataFrame, column: str | None, dates: Collection[dt.date | None], gather: bool = True
    ) -> list[Change]:
        """Write the new content of ``dates`` (all rows of each) and return the changes to commit.

        A date without rows is emptied. The rows of a date are gathered first,
        which gives it few files but shuffles the table once more. Without
        ``gather`` every task writes a file for each of its dates; that suits
        a table of few and large dates, such as months.
        """
        version = uuid.uuid4().hex
        folder = self._folder(table, version)
        if column is None:
            rows.write.parquet(folder, compression=_COMPRESSION)
            return [(table, None, version)]
        rows = rows.hint("rebalance", column) if gather else rows
        rows.write.partitionBy(column).parquet(folder, compression=_COMPRESSION)
        written = {r[0] for r in self.spark.read.schema(rows.schema).parquet(folder).select(column).distinct().collect()}
        if not written <= set(dates):
            raise ValueError(f"{table}: rows outside the dates to be replaced")
        return [(table, date, version if date in written else None) for date in dates]

    def commit(self, changes: list[Change], files: DataFrame | None = None) -> int:
        """Make changes visible, and mark landed ``files`` (source_file, file_modified_at) as taken in; return the commit's number."""
        seq = self.last_commit() + 1
        rows = self.spark.createDataFrame(changes, "table_name string, stored_date date, version string")
        if files is not None:
            rows = rows.unionByName(files.select(SOURCE_FILE, F.col(FILE_TIME).cast("timestamp")), allowMissingColumns=True)
        # A first row without a date or a file, so that a run that changed nothing has its number too.
        rows = self.spark.createDataFrame([(seq,)], "seq bigint").unionByName(
            rows.withColumn("seq", F.lit(seq).cast("bigint")), allowMissingColumns=True
        )
        columns = T.StructType.fromDDL(COMMIT_SCHEMA)
        present = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in columns]
        rows.select(*present).coalesce(1).write.mode("append").parquet(f"{self.path.rstrip('/')}/commits")
        return seq


def newly_landed(
    landed: DataFrame, loaded_files: DataFrame, before: dt.datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """The landed files not taken in yet, and their rows.

    The files are listed first, reading no other column. The range of their
    times then limits the scan of the rows. ``before`` leaves out files
    modified at that time or later.
    """
    listed = landed.select(SOURCE_FILE, FILE_TIME).distinct()
    if before is not None:
        listed = listed.filter(F.col(FILE_TIME) < F.lit(before))
    # Stored, because the log of loaded files is appended to before the list is used for the last time. Read back,
    # its size is known: a short list is sent to the landed rows, which are then not shuffled to be joined with it.
    files = stored(listed.join(loaded_files, [SOURCE_FILE, FILE_TIME], "left_anti"), "landed-files")
    first, last = files.agg(F.min(F.unix_micros(FILE_TIME)), F.max(F.unix_micros(FILE_TIME))).first()
    if first is None:
        return files, landed.limit(0)
    in_range = F.col(FILE_TIME).between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    return files, landed.filter(in_range).join(files, [SOURCE_FILE, FILE_TIME], "left_semi")
