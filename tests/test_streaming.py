"""Streaming jobs: replayed in arrival order, stopped half-way and restarted from their checkpoint."""

from __future__ import annotations

import datetime
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from basketry.operators import customers, mining, quality, recommend, sales
from basketry.schemas import CART_REQUESTS
from basketry.sources.tables import ShopTables
from basketry.streaming import lines as line_jobs
from basketry.streaming import requests as req_jobs
from compare import assert_same_rows
from fixtures import letter_rules, tiny_shop


def land(df, order_col, folder, n_files):
    """Write ``df`` as ``n_files`` files of consecutive ``order_col`` ranges, oldest first by mtime."""
    staging = folder + "_staging"
    df.repartitionByRange(n_files, order_col).sortWithinPartitions(order_col).write.parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    os.makedirs(folder, exist_ok=True)
    return files


def release(files, folder, start):
    """Make files visible to the stream one after another, in order."""
    base = time.time() - 1000
    for i, path in enumerate(files):
        target = os.path.join(folder, os.path.basename(path))
        os.link(path, target)
        os.utime(target, (base + start + i, base + start + i))


@pytest.fixture(scope="module")
def requests_table(spark, sf0001):
    return ShopTables(spark, sf0001).cart_requests


def _two_runs(run, files, source):
    release(files[:2], source, 0)
    run().awaitTermination()
    release(files[2:], source, 2)
    run().awaitTermination()


def test_ingest_survives_restart_and_drops_copies(spark, requests_table, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    files = land(requests_table, "received_at", source, 4)
    sink, ckpt = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ckpt")
    _two_runs(lambda: req_jobs.ingest_requests(spark, source, sink, ckpt, max_files_per_trigger=1), files, source)
    got = req_jobs.read_ingested_requests(spark, sink)
    assert_same_rows(got.collect(), quality.dedupe_cart_requests(requests_table).collect())


def test_hourly_counts_survive_restart(spark, requests_table, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    files = land(requests_table, "received_at", source, 4)
    sink, ckpt = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ckpt")
    _two_runs(lambda: req_jobs.count_requests_per_hour(spark, source, sink, ckpt, max_files_per_trigger=1), files, source)
    distinct = quality.dedupe_cart_requests(requests_table)
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > 600_000_000
    want = distinct.groupBy(F.date_trunc("hour", "requested_at").alias("w")).agg(
        F.count(F.lit(1)), F.count(F.when(late, 1))
    ).collect()
    assert_same_rows(req_jobs.read_late_requests_by_hour(spark, sink).collect(), want)
    per_hour = req_jobs.read_requests_per_hour(spark, sink)
    assert per_hour.agg(F.sum("n_requests")).first()[0] == distinct.count()


def test_sessions_match_batch_sessionisation(spark, requests_table, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    files = land(requests_table, "received_at", source, 4)
    sink, ckpt = os.path.join(scratch_dir, "sessions"), os.path.join(scratch_dir, "ckpt")
    _two_runs(lambda: req_jobs.track_sessions(spark, source, sink, ckpt, max_files_per_trigger=1), files, source)
    distinct = quality.dedupe_cart_requests(requests_table).where("user_id IS NOT NULL")
    want = customers.request_sessions(distinct.select("user_id", "request_id", "requested_at"))
    assert_same_rows(req_jobs.read_sessions(spark, sink).collect(), want.collect())


def test_session_gap_of_exactly_thirty_minutes_stays(spark):
    rows = [(1, 1, "2026-03-02 10:00:00"), (2, 1, "2026-03-02 10:30:00"), (3, 1, "2026-03-02 11:00:00.000001"),
            (4, 2, "2026-03-02 10:00:00")]
    df = spark.createDataFrame(rows, "request_id long, user_id long, t string").select(
        "request_id", "user_id", F.to_timestamp("t").alias("requested_at")
    )
    got = sorted((r.user_id, r.n_requests) for r in customers.request_sessions(df).collect())
    assert got == [(1, 1), (1, 2), (2, 1)]


def test_late_request_merges_two_sessions(spark, scratch_dir):
    # Made-up requests: the third arrives last but falls between the first two sessions.
    rows = [
        (1, 7, "2026-03-02 10:00:00", "2026-03-02 10:00:01", "A"),
        (2, 7, "2026-03-02 10:50:00", "2026-03-02 10:50:01", "A"),
        (3, 7, "2026-03-02 10:25:00", "2026-03-02 12:00:00", "A"),
    ]
    df = spark.createDataFrame(rows, "request_id long, user_id long, a string, b string, cart_text string").select(
        "request_id", "user_id", F.to_timestamp("a").alias("requested_at"), F.to_timestamp("b").alias("received_at"), "cart_text"
    )
    source = os.path.join(scratch_dir, "landing")
    files = land(df, "received_at", source, 2)
    sink, ckpt = os.path.join(scratch_dir, "sessions"), os.path.join(scratch_dir, "ckpt")
    release(files[:1], source, 0)
    req_jobs.track_sessions(spark, source, sink, ckpt).awaitTermination()
    assert req_jobs.read_sessions(spark, sink).count() == 2
    release(files[1:], source, 1)
    req_jobs.track_sessions(spark, source, sink, ckpt).awaitTermination()
    assert [r.n_requests for r in req_jobs.read_sessions(spark, sink).collect()] == [3]


def test_suggestion_stream_handles_each_request_once(spark, scratch_dir):
    # Made-up cart requests, one of them re-sent.
    rows = [(1, 1, "2026-03-02 10:00:00", "A, B"), (2, 2, "2026-03-02 10:01:00", "Z,A"),
            (1, 1, "2026-03-02 10:00:00", "A, B"), (3, 3, "2026-03-02 11:00:00", "a")]
    df = spark.createDataFrame(rows, "request_id long, user_id long, a string, cart_text string").select(
        "request_id", "user_id", F.to_timestamp("a").alias("requested_at"), F.to_timestamp("a").alias("received_at"), "cart_text"
    )
    source = os.path.join(scratch_dir, "landing")
    files = land(df, "received_at", source, 2)
    sink, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    rules = letter_rules(spark)
    release(files[:1], source, 0)
    req_jobs.suggest_for_requests(spark, source, rules, sink, ckpt).awaitTermination()
    release(files[1:], source, 1)
    req_jobs.suggest_for_requests(spark, source, rules, sink, ckpt).awaitTermination()
    got = req_jobs.read_suggestions(spark, sink).collect()
    assert_same_rows(got, [(1, "C"), (1, "D"), (2, "B"), (2, "C"), (2, "E"), (2, "F")])


def test_product_sales_stream_matches_batch(spark, sf0001, scratch_dir):
    t = ShopTables(spark, sf0001)
    source = os.path.join(scratch_dir, "landing")
    files = land(t.lines(), "order_id", source, 4)
    sink, ckpt = os.path.join(scratch_dir, "sales"), os.path.join(scratch_dir, "ckpt")
    _two_runs(lambda: line_jobs.running_product_sales(spark, source, t.products, sink, ckpt, max_files_per_trigger=1), files, source)
    want = sales.product_sales(t.lines(), t.products)
    assert_same_rows(line_jobs.read_product_sales(spark, sink).collect(), want.collect())


def test_rules_refresh_stream_matches_batch_rules(spark, scratch_dir):
    products, _, _, train = tiny_shop(spark)
    source = os.path.join(scratch_dir, "landing")
    # Cut by line position so order 2's and order 3's lines land in different files.
    files = land(train, "add_to_cart_order", source, 3)
    kept, out, ckpt = (os.path.join(scratch_dir, x) for x in ("lines", "rules", "ckpt"))
    run = lambda: line_jobs.collect_lines(spark, source, kept, ckpt, max_files_per_trigger=1).awaitTermination()
    release(files[:1], source, 0)
    run()
    line_jobs.refresh_rules(spark, kept, products, out, 0.5, 0.4)
    release(files[1:], source, 1)
    run()
    want = mining.association_rules(mining.build_baskets(train, products), 0.5, 0.4)
    assert_same_rows(line_jobs.refresh_rules(spark, kept, products, out, 0.5, 0.4).collect(), want.collect())
    assert line_jobs.refresh_rules(spark, kept, products, out, 1.0, 1.0).count() == 0


def test_suggestion_stream_mines_rules_for_each_batch(spark, scratch_dir):
    rows = [(1, "A"), (2, "A,B"), (3, "D")]
    t0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    requests = spark.createDataFrame([(i, 1, t0, t0, text) for i, text in rows], CART_REQUESTS)
    source, sink, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    requests.write.parquet(source)
    rules = letter_rules(spark)
    req_jobs.suggest_for_requests(spark, source, lambda carts: rules, sink, ckpt).awaitTermination()
    carts = spark.createDataFrame([(i, text.split(",")) for i, text in rows], "cart_id long, items array<string>")
    want = recommend.recommend_products(carts, rules, 5)
    assert_same_rows(req_jobs.read_suggestions(spark, sink).collect(), want.select("cart_id", "suggestion").collect())


def test_sessions_split_by_bucket_match_a_plain_scan(spark):
    import random

    rng = random.Random(7)
    rows, rid = [], 0
    # Made-up request times: one very active user and a few quiet ones, gaps around the 30-minute edge.
    for user, n in ((1, 3000), (2, 40), (3, 5)):
        t = 1_772_409_600_000_000
        for _ in range(n):
            t += rng.choice([1_000_000, 1_799_999_999, 1_800_000_000, 1_800_000_001, 7_200_000_000, 60_000_000])
            rid += 1
            rows.append((rid, user, t))
    df = spark.createDataFrame(rows, "request_id long, user_id long, t long").select(
        "request_id", "user_id", F.timestamp_micros("t").alias("requested_at")
    )
    want = []
    for user in (1, 2, 3):
        times = sorted(t for _, u, t in rows if u == user)
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev > 1_800_000_000:
                want.append((user, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        want.append((user, start, prev, count))
    got = [
        (r.user_id, r.s, r.e, r.n_requests)
        for r in customers.request_sessions(df)
        .select("user_id", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"), "n_requests")
        .collect()
    ]
    assert sorted(got) == sorted(want)


def test_requests_ten_hours_late_are_kept_once(spark, scratch_dir):
    from datetime import datetime, timedelta

    from basketry.schemas import CART_REQUESTS
    from basketry.streaming.requests import ingest_requests, read_ingested_requests

    noon = datetime(2026, 3, 2, 12)
    batches = [[(1, noon)], [(2, noon - timedelta(hours=10)), (1, noon)], [(2, noon - timedelta(hours=10))]]
    for batch in batches:
        values = {"user_id": 1, "cart_text": "Banana"}
        rows = [tuple({**values, "request_id": i, "requested_at": at, "received_at": noon}[f.name] for f in CART_REQUESTS.fields) for i, at in batch]
        spark.createDataFrame(rows, CART_REQUESTS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        ingest_requests(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    assert sorted(r.request_id for r in read_ingested_requests(spark, f"{scratch_dir}/out").collect()) == [1, 2]
