"""Streaming jobs over order lines arriving as appended Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.operators import mining
from basketry.operators.mining import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_SUPPORT
from basketry.schemas import ORDER_LINES
from basketry.sources.snapshots import VersionedTable


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines as a stream of Parquet files, oldest file first."""
    reader = spark.readStream.schema(ORDER_LINES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_batch(spark: SparkSession, sink_dir: str) -> DataFrame:
    stored = spark.read.parquet(sink_dir)
    last = stored.agg(F.max("batch")).scalar()
    return stored.where(F.col("batch") == last).drop("batch")


def running_product_sales(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running line counts per product name, kept as streaming state.

    Lines join the static catalogue and are counted per name in a stateful
    aggregation; the state has one row per name. In complete mode every batch
    emits the whole table, written as ``batch=<id>`` with overwrite.
    """
    named = line_stream(spark, source_dir, max_files_per_trigger).where(F.col("product_id").isNotNull()).join(
        products.select("product_id", "product_name"), "product_id"
    )
    totals = named.groupBy("product_name").agg(F.count(F.lit(1)).alias("sales"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint_dir, available_now)


def read_product_sales(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest complete sales table written by ``running_product_sales``."""
    return _latest_batch(spark, sink_dir).select("product_name", F.col("sales").cast("long").alias("sales"))


def collect_lines(
    spark: SparkSession,
    source_dir: str,
    lines_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add arriving order lines to a stored table, one ``batch=<id>`` folder each, so that a replay replaces itself."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{lines_dir}/batch={batch_id}")

    return _start(line_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(keep), checkpoint_dir, available_now)


def refresh_rules(
    spark: SparkSession,
    lines_dir: str,
    products: DataFrame,
    rules_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Replace the stored rule table by the rules of all lines that ``collect_lines`` has kept so far.

    Run it after the stream or on a schedule beside it. Baskets are built from all
    lines, since one order's lines may arrive in different batches. Few first baskets
    never reach the miner on their own, and a table without rules replaces an older one.
    """
    baskets = mining.build_baskets(spark.read.schema(ORDER_LINES).parquet(lines_dir), products, numbered=True)
    table = VersionedTable(spark, rules_dir)
    table.write(mining.association_rules(baskets, min_support, min_confidence))
    return table.read()
