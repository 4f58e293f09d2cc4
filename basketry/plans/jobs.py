"""Jobs that store results for later use, and the approximate reports.

Stored tables live under the session's shared store (see
``basketry.session.store_root``), in a folder per job and per input folder,
so runs over different inputs never reuse each other's results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import approx, facts, quality, recommend, sales
from basketry.operators.mining import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_SUPPORT
from basketry.operators.order_lines import line_tasks
from basketry.plans.carts import request_rules
from basketry.plans.mining import stored_train_rules
from basketry.schemas import ORDER_LINES
from basketry.session import job_dir
from basketry.sources.clustered import ClusteredTable
from basketry.sources.snapshots import VersionedTable, result_snapshot as _snapshot, to_json_records as _to_json
from basketry.sources.tables import ShopTables, read_table


def ingest_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both line tables, schema-checked, tagged with their source, stored as one curated table."""
    prior = read_table(spark, tables_dir, "order_products_prior")
    train = read_table(spark, tables_dir, "order_products_train")
    cols = [f.name for f in ORDER_LINES.fields]
    curated = prior.select(*cols).withColumn("eval_set", F.lit("prior")).unionByName(
        train.select(*cols).withColumn("eval_set", F.lit("train"))
    )
    out = out_dir or job_dir(spark, "curated_lines", tables_dir)
    curated.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bad lines with their reason; clean and quarantined lines are stored in one pass, in folders of their own."""
    t = ShopTables(spark, tables_dir)
    lines = quality.classify_lines(t.lines(), t.products, t.orders)
    lines = lines.withColumn("state", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    out = out_dir or job_dir(spark, "classified_lines", tables_dir)
    lines.write.mode("overwrite").partitionBy("state").parquet(out)
    return spark.read.schema(lines.schema).parquet(out).where("state = 'quarantine'").select("order_id", "product_id", "reason")


def line_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing-row counts per check; lines failing a line check are stored apart."""
    t = ShopTables(spark, tables_dir)
    out = out_dir or job_dir(spark, "line_quality", tables_dir)
    _, bad = quality.quarantine_bad_lines(t.lines(), t.products, t.orders)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return quality.line_quality_report(t.prior, t.train, t.orders, t.products)


def to_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders-by-hour report as one JSON object string per row."""
    return _to_json(sales.orders_by_hour(ShopTables(spark, tables_dir).orders))


def result_snapshot(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the orders-by-weekday report as the latest snapshot and read it back."""
    report = sales.orders_by_weekday(ShopTables(spark, tables_dir).orders)
    return _snapshot(report, path or job_dir(spark, "latest_snapshot", tables_dir))


def _seven_reports(t: ShopTables) -> dict[str, DataFrame]:
    lines = t.lines()
    return {
        "top_products": sales.top_products(lines, t.products, 10),
        "orders_by_hour": sales.orders_by_hour(t.orders),
        "top_products_per_aisle": sales.top_products_per_aisle(lines, t.products),
        "orders_by_weekday": sales.orders_by_weekday(t.orders),
        "order_size_distribution": sales.order_size_distribution(lines),
        "top_product_in_aisle": sales.top_product_in_aisle(lines, t.products, 24),
        "user_purchases": sales.user_purchases(t.orders, lines, t.products, "1"),
    }


def sales_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the seven fixed reports, store each as a JSON snapshot, return all rows.

    Each snapshot is overwritten on rerun; a failed write fails the job.
    The returned rows are read back from the stored snapshots.
    """
    t = ShopTables(spark, tables_dir)
    out = out_dir or job_dir(spark, "sales_reports", tables_dir)
    result = None
    for name, report in _seven_reports(t).items():
        path = f"{out}/{name}"
        _to_json(report).write.mode("overwrite").text(path)
        stored = spark.read.text(path).select(F.lit(name).alias("report"), F.col("value").alias("row_json"))
        result = stored if result is None else result.unionByName(stored)
    return result


def fit_or_load_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    refresh: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Train rules from the stored model when current, else fitted and stored."""
    return stored_train_rules(spark, tables_dir, min_support, min_confidence, refresh, store_dir)


def rule_training_job(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """Mine the train baskets at the default thresholds and store the model for later jobs."""
    return fit_or_load_rules(spark, tables_dir, DEFAULT_MIN_SUPPORT, DEFAULT_MIN_CONFIDENCE, refresh)


def cart_suggestions_job(spark: SparkSession, tables_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Suggestions for every stored cart request, upserted by request_id into a stored table.

    Requests of this run replace any suggestions stored for them before, so a
    rerun over the same requests leaves the table unchanged. The table keeps what
    earlier requests got; returned are the suggestions for the present ones.
    """
    carts = recommend.parse_carts(ShopTables(spark, tables_dir).cart_requests)
    rules = request_rules(spark, tables_dir)
    fresh = recommend.recommend_products(carts, rules, k).select(F.col("cart_id").alias("request_id"), "suggestion")
    table = VersionedTable(spark, out_dir or job_dir(spark, "cart_suggestions", tables_dir))
    stored = table.read()
    handled = carts.select(F.col("cart_id").alias("request_id"))
    if stored is not None:
        fresh = stored.join(handled, "request_id", "left_anti").unionByName(fresh)
    table.write(fresh, note="cart requests of " + tables_dir)
    return table.read().join(handled, "request_id", "left_semi")


def user_profiles_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user's purchases per product name, stored range-partitioned and sorted by user.

    Files and row groups then cover disjoint user ranges, so reading one user
    prunes to the file holding them through the Parquet min/max statistics.
    """
    t = ShopTables(spark, tables_dir)
    profiles = sales.user_purchases(t.orders, t.lines(), t.products, None, ordered=False)
    out = out_dir or job_dir(spark, "user_profiles", tables_dir)
    n_files = max(1, spark.sparkContext.defaultParallelism)
    (
        profiles.repartitionByRange(n_files, "user_id")
        .sortWithinPartitions("user_id", "product_name")
        .write.mode("overwrite")
        .parquet(out)
    )
    return spark.read.parquet(out)


def read_user_profile(spark: SparkSession, profiles_dir: str, user_id: int) -> DataFrame:
    """One user's stored purchase counts (a pushed-down filter on the sorted table)."""
    return spark.read.parquet(profiles_dir).where(F.col("user_id") == F.lit(int(user_id)))


def order_facts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All order lines, cleaned and joined, in one stored table clustered by order_id.

    Reports read it in place of the exports: nothing is left to join, and grouping by order
    needs no shuffle.
    """
    t = ShopTables(spark, tables_dir)
    lines = t.tagged_lines()
    # As many buckets as the lines were dealt to, so that storing them needs no further shuffle.
    table = ClusteredTable(spark, out_dir or job_dir(spark, "order_facts", tables_dir), "order_id", line_tasks(lines))
    table.write(facts.order_facts(lines, t.orders, t.products, t.aisles, t.departments))
    return table.read()


def approx_top_products(spark: SparkSession, tables_dir: str, n: int = 10, eps: float = 0.0001) -> DataFrame:
    """The best-selling names within a count error of ``eps`` times the lines."""
    t = ShopTables(spark, tables_dir)
    return approx.approx_top_products(t.lines(), t.products, n, eps)


def approx_buyers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per name, within a small relative error."""
    t = ShopTables(spark, tables_dir)
    return approx.approx_buyers_per_product(t.orders, t.lines(), t.products)


def approx_order_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of order size within a rank error."""
    return approx.approx_order_size_quantiles(ShopTables(spark, tables_dir).lines())


def approx_request_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of request delay within a rank error, plus the largest delay."""
    return approx.approx_request_delay_quantiles(ShopTables(spark, tables_dir).cart_requests)


# Reference SQL (DuckDB dialect) over views named after the tables.

LINE_QUALITY_REPORT_SQL = """
WITH l AS (SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
           UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_train)
SELECT 'null_product_id' AS "check", count(*) FILTER (WHERE product_id IS NULL) AS n_rows FROM l
UNION ALL SELECT 'unknown_product', count(*) FROM l WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'orphan_line', count(*) FROM l WHERE order_id NOT IN (SELECT order_id FROM grocery_orders)
UNION ALL SELECT 'repeated_line', coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM l GROUP BY ALL_COLUMNS_PLACEHOLDER)
UNION ALL SELECT 'repeated_order', coalesce(sum(k - 1), 0) FROM (SELECT count(*) AS k FROM grocery_orders GROUP BY order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order)
UNION ALL SELECT 'order_without_lines', count(*) FROM (
    SELECT DISTINCT order_id, eval_set FROM grocery_orders o WHERE
      (eval_set = 'prior' AND order_id NOT IN (SELECT order_id FROM order_products_prior)) OR
      (eval_set = 'train' AND order_id NOT IN (SELECT order_id FROM order_products_train)))
""".replace("ALL_COLUMNS_PLACEHOLDER", "order_id, product_id, add_to_cart_order, reordered")

QUARANTINE_BAD_LINES_SQL = """
WITH l AS (SELECT order_id, product_id FROM order_products_prior UNION ALL SELECT order_id, product_id FROM order_products_train)
SELECT order_id, product_id,
       CASE WHEN product_id IS NULL THEN 'null_product_id'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            ELSE 'orphan_line' END AS reason
FROM l
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
   OR order_id NOT IN (SELECT order_id FROM grocery_orders)
"""

INGEST_ORDER_LINES_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS eval_set FROM order_products_prior
UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered, 'train' FROM order_products_train
"""

USER_PROFILES_JOB_SQL = """
SELECT o.user_id, p.product_name, count(p.product_name) AS purchases
FROM grocery_orders o
JOIN (SELECT order_id, product_id FROM order_products_prior UNION ALL SELECT order_id, product_id FROM order_products_train) l USING (order_id)
JOIN products p USING (product_id) GROUP BY 1, 2
"""

ORDER_FACTS_SQL = """
WITH l AS (SELECT DISTINCT 'prior' AS eval_set, * FROM order_products_prior UNION ALL SELECT DISTINCT 'train', * FROM order_products_train),
o AS (SELECT DISTINCT * FROM grocery_orders)
SELECT l.eval_set, l.order_id, add_to_cart_order, l.product_id, reordered, user_id, order_number, order_dow, order_hour_of_day,
       days_since_prior_order, product_name, p.aisle_id, aisle, p.department_id, department
FROM l LEFT JOIN o ON l.order_id = o.order_id LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id LEFT JOIN departments d ON p.department_id = d.department_id
"""


def merge_sales_batch(spark: SparkSession, table_dir: str, batch_lines: DataFrame, products: DataFrame, batch_name: str) -> DataFrame:
    """Upsert one batch of order lines into the stored per-name sales table at ``table_dir``.

    Every merged batch is recorded in the table's log under ``batch_name``; a
    batch already recorded is not merged again, so a repeated merge changes
    nothing.
    """
    table = VersionedTable(spark, table_dir)
    log = table.notes()
    if log is not None and log.where(F.col("note") == batch_name).limit(1).count() > 0:
        return table.read()
    merged = sales.merge_sales(table.read(), sales.product_sales(batch_lines, products))
    table.write(merged, note=batch_name)
    return table.read()


def reorder_prediction(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    """Reorder probabilities for the test customers' previously bought products."""
    from basketry.operators.prediction import reorder_prediction as predict

    t = ShopTables(spark, tables_dir)
    return predict(t.orders, t.prior, t.train, t.products, threshold)


def reorder_prediction_holdout(
    spark: SparkSession, tables_dir: str, holdout_share: float = 0.2, threshold: float = 0.2
) -> DataFrame:
    """Held-out quality of the reorder model: AUC and F1 on users kept out of fitting."""
    from basketry.operators.prediction import holdout_metrics

    t = ShopTables(spark, tables_dir)
    return holdout_metrics(t.orders, t.prior, t.train, t.products, holdout_share, threshold)
