"""Stored tables clustered by a key, so that joins and groupings on that key need no shuffle."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.snapshots import LOG_SCHEMA, _exists


class ClusteredTable:
    """A bucketed Parquet table that every write replaces as a whole.

    A write goes to a folder of its own and is logged only once it is complete, so a failed one
    leaves the table as it was. Buckets are known to Spark's catalog alone; a session that hasn't
    seen the latest version yet declares it from the log.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int | None = None):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.log_path = self.path + "/_log"

    def _latest(self) -> tuple[int, dict] | None:
        if not _exists(self.spark, self.log_path):
            return None
        row = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).orderBy(F.desc("version")).first()
        return (row["version"], json.loads(row["note"])) if row else None

    def _name(self, folder: str) -> str:
        return "clustered_" + hashlib.sha256(f"{self.path}/{folder}".encode()).hexdigest()[:24]

    def write(self, df: DataFrame) -> int:
        """Publish ``df`` as the table's only content and return the version's number."""
        latest = self._latest()
        version, folder = (latest[0] if latest else 0) + 1, f"data-{uuid.uuid4().hex}"
        clustered = df.repartition(self.buckets, self.key).write.bucketBy(self.buckets, self.key).sortBy(self.key)
        clustered.format("parquet").option("path", f"{self.path}/{folder}").saveAsTable(self._name(folder))
        entry = self.spark.createDataFrame([(version, json.dumps({"folder": folder, "buckets": self.buckets}))], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log_path)
        return version

    def read(self) -> DataFrame | None:
        """The latest complete version, None before the first."""
        latest = self._latest()
        if latest is None:
            return None
        folder, buckets = latest[1]["folder"], latest[1]["buckets"]
        name, location = self._name(folder), f"{self.path}/{folder}"
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(location).schema)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
        return self.spark.table(name)
