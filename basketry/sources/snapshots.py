"""Result sinks: JSON records, result snapshots and small versioned tables.

A versioned table is a folder of immutable versions ``v=<n>`` plus a JSON log
of committed versions. Writing a new version never touches the one being
read, so a job can read a table, merge into it and publish the result; a
version that failed half-way is never in the log and so never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("note", T.StringType()),
])


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object string per row (``json``); null fields are left out."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json"))


def result_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the latest snapshot at ``path`` (JSON records) and read it back.

    The previous snapshot is replaced; a failed write raises. The read uses the
    written schema, so every column keeps its type and nulls stay null.
    """
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(LOG_SCHEMA).json(path).limit(1).collect()
        return True
    except AnalysisException:
        return False


class VersionedTable:
    """A Parquet table whose every write is a new, atomically published version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = self.path + "/_log"

    def _log(self) -> DataFrame | None:
        if not _exists(self.spark, self.log_path):
            return None
        return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)

    def latest_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def read(self) -> DataFrame | None:
        version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def notes(self) -> DataFrame | None:
        """The log of committed versions with the note each commit carried."""
        return self._log()

    def write(self, df: DataFrame, note: str = "") -> int:
        """Publish ``df`` as the next version and return its number."""
        version = (self.latest_version() or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        entry = self.spark.createDataFrame([(version, note)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log_path)
        return version
