"""Streaming jobs over cart requests arriving as appended Parquet files.

Requests are read in arrival order. Event time is ``requested_at``. Re-sent
copies are identical rows and are dropped by a stateful de-duplication. By
default it remembers every request id, so that no late row is lost and the state
grows with the requests. Where ``lateness`` bounds how late they can arrive, ids
are forgotten once the watermark, which trails by that much, has passed them.

Results are written per micro-batch into ``<sink>/batch=<id>`` with overwrite,
so a batch replayed after a restart replaces its own output instead of adding
to it; together with the checkpoint this gives exactly-once results. The
``read_*`` functions assemble the final table from the stored batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.columns import parse_item_list, seconds_between
from basketry.operators import recommend
from basketry.operators.customers import request_sessions
from basketry.schemas import CART_REQUESTS
from basketry.session import ensure_checkpoint_dir

LATE_AFTER_SECONDS = 600.0


def request_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cart requests as a stream of Parquet files, oldest file first."""
    reader = spark.readStream.schema(CART_REQUESTS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_requests(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each request_id once across all batches, however late it or its copies arrive.

    The ids seen stay in the query's state. Where ``lateness`` bounds how late requests can
    be, older ids are forgotten, and requests that come later still are dropped.
    """
    if lateness:
        return stream.withWatermark("requested_at", lateness).dropDuplicates(["request_id", "requested_at"])
    return stream.dropDuplicates(["request_id"])


def _start(writer, checkpoint_dir: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_writer(sink_dir: str, fn):
    def write(batch: DataFrame, batch_id: int) -> None:
        fn(batch).write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    return write


def ingest_requests(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    lateness: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct request once to a clean Parquet table (exactly-once file sink)."""
    clean = distinct_requests(request_stream(spark, source_dir, max_files_per_trigger), lateness)
    writer = clean.writeStream.format("parquet").outputMode("append").option("path", sink_dir)
    return _start(writer, checkpoint_dir, available_now)


def read_ingested_requests(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The clean requests table written by ``ingest_requests``."""
    return spark.read.schema(CART_REQUESTS).parquet(sink_dir)


def _hourly(batch: DataFrame) -> DataFrame:
    late = seconds_between(F.col("requested_at"), F.col("received_at")) > F.lit(LATE_AFTER_SECONDS)
    return batch.groupBy(F.window("requested_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(late, 1)).alias("n_late"),
    )


def count_requests_per_hour(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    lateness: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-batch counts of distinct requests (and late ones) per UTC hour of request time.

    Each distinct request reaches exactly one batch, so the hourly totals are
    the sums of the batch counts however late a request arrived; no window has
    to wait for the watermark to close before it is counted.
    """
    clean = distinct_requests(request_stream(spark, source_dir, max_files_per_trigger), lateness)
    writer = clean.writeStream.foreachBatch(_batch_writer(sink_dir, _hourly))
    return _start(writer, checkpoint_dir, available_now)


def _hourly_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    return (
        spark.read.parquet(sink_dir)
        .groupBy("window_start")
        .agg(F.sum("n_requests").cast("long").alias("n_requests"), F.sum("n_late").cast("long").alias("n_late"))
    )


def read_requests_per_hour(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Hourly request counts: window_start, window_end, n_requests."""
    return _hourly_totals(spark, sink_dir).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_requests"
    )


def read_late_requests_by_hour(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Hourly request counts with the number that arrived late."""
    return _hourly_totals(spark, sink_dir).select("window_start", "n_requests", "n_late")


def track_sessions(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    gap_seconds: float = 1800.0,
    lateness: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-user request sessions, kept current as requests arrive.

    Each batch's distinct requests are added to a stored request history, and
    the sessions of the users that batch touched are recomputed from their
    history, so a late request that falls between two sessions merges them.
    The sessions are written per batch; a user's latest batch holds their
    current sessions. A gap of more than ``gap_seconds`` starts a new session.
    """
    clean = distinct_requests(
        request_stream(spark, source_dir, max_files_per_trigger).where(F.col("user_id").isNotNull()), lateness
    ).select("user_id", "request_id", "requested_at")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/requests/batch={batch_id}")
        history = spark.read.parquet(f"{sink_dir}/requests").drop("batch")
        touched = batch.select("user_id").distinct()
        mine = history.join(touched, "user_id", "left_semi")
        request_sessions(mine, gap_seconds).write.mode("overwrite").parquet(f"{sink_dir}/sessions/batch={batch_id}")

    writer = clean.writeStream.foreachBatch(process)
    return _start(writer, checkpoint_dir, available_now)


def read_sessions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current sessions: for each user, those of the latest batch that touched them."""
    stored = spark.read.parquet(f"{sink_dir}/sessions")
    latest = stored.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return stored.join(latest, ["user_id", "batch"]).select(
        "user_id", "session_start", "session_end", F.col("n_requests").cast("long").alias("n_requests")
    )


def suggest_for_requests(
    spark: SparkSession,
    source_dir: str,
    rules: DataFrame | Callable[[DataFrame], DataFrame],
    sink_dir: str,
    checkpoint_dir: str,
    k: int = 5,
    lateness: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Suggestions for each distinct request as it arrives.

    ``rules`` is a fixed rule table, or a function that returns the rules that
    a batch's carts (``cart_id``, ``items``) can match.
    """
    clean = distinct_requests(request_stream(spark, source_dir, max_files_per_trigger), lateness)

    def suggest(batch: DataFrame) -> DataFrame:
        carts = batch.select(F.col("request_id").alias("cart_id"), parse_item_list(F.col("cart_text")).alias("items"))
        if isinstance(rules, DataFrame):
            usable = rules
        else:
            # Mining for the carts reads them several times; the batch must run once.
            ensure_checkpoint_dir(spark)
            carts = carts.checkpoint(eager=True)
            usable = rules(carts)
        return recommend.recommend_products(carts, usable, k).select(F.col("cart_id").alias("request_id"), "suggestion")

    writer = clean.writeStream.foreachBatch(_batch_writer(sink_dir, suggest))
    return _start(writer, checkpoint_dir, available_now)


def read_suggestions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All suggestions written by ``suggest_for_requests``."""
    return spark.read.parquet(sink_dir).select("request_id", "suggestion")
