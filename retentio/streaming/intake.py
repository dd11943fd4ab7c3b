"""Order intake: keep every loaded order version in one table, and its newest versions in a view.

New rows are appended to a plain table by Spark's own writer. The view on it
shows one row per ``order_id``, the version with the greatest ``ingested_at``.
Appending the same rows again changes nothing there, and neither does their
order. So a streaming job that replays an unfinished micro-batch after a
restart still applies each row once in effect.

``compact_orders`` is an ordinary job to run now and then, while no stream is
running: it rewrites the table with the newest versions only.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.operators import staging
from retentio.sources import catalog
from retentio.sources.raw import RAW_SCHEMAS, RawTables

ORDER_COLUMNS = list(staging.ORDER_COLUMNS)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per order id: the one with the greatest ``ingested_at``."""
    w = Window.partitionBy("order_id").orderBy(F.desc("ingested_at"))
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*ORDER_COLUMNS)


def versions_table(name: str) -> str:
    """The table behind the view ``name``."""
    return f"{name}_versions"


def read_versions(spark: SparkSession, database: str, name: str, root: str | None = None) -> DataFrame | None:
    """Every stored order version, not yet reduced to the newest; None before the first load."""
    location = catalog.latest_version(spark, database, versions_table(name), root)
    return None if location is None else spark.read.schema(RAW_SCHEMAS["raw_orders"]).parquet(location)


def read_current(spark: SparkSession, database: str, name: str, root: str | None = None) -> DataFrame | None:
    """The newest version of every stored order; None before the first load."""
    rows = read_versions(spark, database, name, root)
    return None if rows is None else latest_versions(rows)


def upsert_orders(batch: DataFrame, database: str, name: str, root: str | None = None) -> DataFrame:
    """Add the order versions of ``batch`` to the table behind ``database.name``; returns the current orders.

    Costs the batch, not the table. A stopped append leaves no rows behind,
    and a repeated one only copies, which the view collapses.
    """
    spark, table = batch.sparkSession, versions_table(name)
    catalog.append(batch.select(*ORDER_COLUMNS), database, table, root)
    columns = ", ".join(ORDER_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS _rn "
        f"FROM `{database}`.`{table}`) WHERE _rn = 1"
    )
    return read_current(spark, database, name, root)


def compact_orders(spark: SparkSession, database: str, name: str, root: str | None = None) -> DataFrame:
    """Rewrite the table behind ``database.name`` with the newest versions only; the view shows the same rows."""
    catalog.publish(read_current(spark, database, name, root), database, versions_table(name), root)
    return read_current(spark, database, name, root)


def source_key(folder: str) -> str:
    """A short stable name for a source folder, used to keep per-source targets apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]


def order_upsert(spark: SparkSession, folder: str, database: str = "orders",
                 root: str | None = None) -> DataFrame:
    """Bring the folder's current-orders table up to date with its raw orders.

    Only versions newer than the stored one of their order, or of unknown
    orders, are added. A rerun without new rows therefore adds nothing.
    """
    raw = RawTables(spark, folder).orders
    name = f"current_orders_{source_key(folder)}"
    stored = read_versions(spark, database, name, root)
    if stored is None:
        return upsert_orders(raw, database, name, root)
    newest = stored.groupBy("order_id").agg(F.max("ingested_at").alias("_stored_at"))
    unseen = raw.join(newest, "order_id", "left").where(
        F.col("_stored_at").isNull() | (F.col("ingested_at") > F.col("_stored_at"))
    ).select(*ORDER_COLUMNS)
    if unseen.isEmpty():
        return read_current(spark, database, name, root)
    return upsert_orders(unseen, database, name, root)


def order_stream(spark: SparkSession, source: str, pattern: str = "raw_orders*.parquet") -> DataFrame:
    """Order files arriving in ``source`` as a stream, read with the declared schema.

    A match may be a file or a folder of part files, as Spark writes large tables.
    """
    return (
        spark.readStream.schema(RAW_SCHEMAS["raw_orders"])
        .option("maxFilesPerTrigger", 64)
        .parquet(f"{source.rstrip('/')}/{pattern}")
    )


def run_intake(spark: SparkSession, source: str, database: str, name: str, checkpoint: str,
               root: str | None = None, pattern: str = "raw_orders*.parquet") -> DataFrame:
    """Process every order file available in ``source`` into ``database.name`` and stop.

    Restarting with the same checkpoint resumes after the last committed
    micro-batch; files already applied are not read again.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_orders(batch, database, name, root)

    q = (
        order_stream(spark, source, pattern).writeStream
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_current(spark, database, name, root)


def order_intake_stream(spark: SparkSession, folder: str, database: str = "orders") -> DataFrame:
    """Stream the folder's order files into a current-orders table, restartable from a checkpoint."""
    key = source_key(folder)
    checkpoint = f"{catalog.checkpoint_root(spark)}/order_intake_{key}"
    return run_intake(spark, folder, database, f"stream_current_orders_{key}", checkpoint)


def daily_counts(current: DataFrame, customers: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Kept orders and distinct persons per purchase day (optionally only for ``days``)."""
    kept = staging.kept_orders(current).where(F.col("order_date").isNotNull())
    if days is not None:
        kept = kept.join(days, kept["order_date"] == days["_day"], "left_semi")
    j = kept.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    return j.groupBy(F.col("order_date").alias("day")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
    )


def run_daily_stream(spark: SparkSession, source: str, customers: DataFrame, database: str,
                     name: str, checkpoint: str, root: str | None = None,
                     pattern: str = "raw_orders*.parquet") -> DataFrame:
    """Keep per-day order and person counts up to date as order versions stream in.

    Each micro-batch merges into a current-orders table, then recomputes only
    the days its orders touched, before and after the merge: a late version
    moves its order to a new day, a canceled one removes it from its day.
    """
    orders_name = f"{name}_orders"

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_orders(batch, database, orders_name, root)
        versions = read_versions(spark, database, orders_name, root).withColumn("_day", X.text_to_date("order_purchase_timestamp"))
        touched = (
            versions.join(batch.select("order_id").distinct(), "order_id", "left_semi")
            .where(F.col("_day").isNotNull()).select("_day").distinct()
        )
        # Only orders that some version places on a touched day can count there.
        concerned = versions.join(touched, "_day", "left_semi").select("order_id").distinct()
        fresh = daily_counts(latest_versions(versions.join(concerned, "order_id", "left_semi")), customers, touched)
        previous = catalog.open_table(spark, database, name, root)
        if previous is not None:
            kept = previous.join(touched, previous["day"] == touched["_day"], "left_anti")
            fresh = kept.unionByName(fresh)
        catalog.publish(fresh, database, name, root)

    q = (
        order_stream(spark, source, pattern).writeStream
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return catalog.open_table(spark, database, name, root)


def daily_orders_stream(spark: SparkSession, folder: str, database: str = "orders") -> DataFrame:
    """Streaming daily counts of kept orders and persons for the folder's order files."""
    key = source_key(folder)
    checkpoint = f"{catalog.checkpoint_root(spark)}/daily_orders_{key}"
    customers = staging.clean_customers(RawTables(spark, folder).customers)
    return run_daily_stream(spark, folder, customers, database, f"daily_orders_{key}", checkpoint)


DAILY_ORDERS_STREAM_SQL = staging.with_staging("""
SELECT o.order_date AS day, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT c.customer_unique_id) AS customers
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL
GROUP BY 1
""")

ORDER_UPSERT_SQL = staging.with_staging("""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       ingested_at
FROM cur_orders
""")
