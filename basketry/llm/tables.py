"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.session import store_root


#: With this on, Spark deletes a job's shuffle files when the job ends, not when the driver next collects garbage.
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder so that their lineage ends there.

    A later job rereads the files, on whatever executors are left, so the shuffles that led to
    them are deleted at once.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(store_root(spark))
    before = spark.conf.get(_DELETE_SHUFFLES, "false")
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # the setting counts for frames made while it is on
    finally:
        spark.conf.set(_DELETE_SHUFFLES, before)
