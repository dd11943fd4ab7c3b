"""Visits from a stream of user events, and which of them led to a purchase.

Events are appended to one table as they arrive. Visits are worked out from
that table, so events may be late by any time: a late one lands in its visit,
or joins two visits into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.sources import catalog
from retentio.streaming.intake import source_key

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def visits(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits of each user: a pause of ``pause_minutes`` or more between two events starts a new one.

    Identical rows count once; events without a time or user are left out. No
    task needs all events of a very active user: they are compared within a
    day, and a table with one row for each day tells what came before.
    """
    moments = (
        events.where("ts IS NOT NULL AND user_id IS NOT NULL").distinct()
        .groupBy("user_id", F.to_date("ts").alias("day"), "ts")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    )
    days = Window.partitionBy("user_id").orderBy("day")
    within = Window.partitionBy("user_id", "day").orderBy("ts")
    before = moments.groupBy("user_id", "day").agg(F.max("ts").alias("last")).select("user_id", "day", F.lag("last").over(days).alias("last_before"))
    previous = F.coalesce(F.lag("ts").over(within), F.col("last_before"))
    starts = F.when(previous.isNull() | (F.col("ts") >= previous + F.make_dt_interval(mins=F.lit(pause_minutes))), F.col("ts"))
    marked = moments.join(before, ["user_id", "day"]).withColumn("start", starts)
    earlier_days = days.rowsBetween(Window.unboundedPreceding, -1)
    open_visit = marked.groupBy("user_id", "day").agg(F.max("start").alias("start")).select(
        "user_id", "day", F.max("start").over(earlier_days).alias("open_start")
    )
    begun = F.max("start").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        marked.withColumn("begun", begun).join(open_visit, ["user_id", "day"])
        .groupBy("user_id", F.coalesce("begun", "open_start").alias("visit_start"))
        .agg(F.max("ts").alias("visit_end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
        .withColumn("converted", F.col("purchases") > 0)
    )


def run_event_intake(spark: SparkSession, source: str, database: str, name: str, checkpoint: str,
                     pattern: str = "events*.parquet") -> DataFrame:
    """Append every new event file of ``source`` to ``database.name`` and stop; returns all events so far.

    A restart with the same checkpoint resumes after the last finished batch.
    A batch that is repeated after a stop adds copies, which ``visits`` ignores.
    """
    query = (
        spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 64).parquet(f"{source.rstrip('/')}/{pattern}")
        .writeStream.foreachBatch(lambda batch, _: catalog.append(batch, database, name))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return catalog.open_table(spark, database, name)


def visit_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and purchases of all users, after taking in the event files of ``folder`` as a stream."""
    key = source_key(folder)
    return visits(run_event_intake(spark, folder, "events", f"events_{key}", f"{catalog.checkpoint_root(spark)}/events_{key}"))


VISIT_CONVERSION_SQL = """
WITH seen AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE AS same_visit FROM seen
),
numbered AS (
    SELECT *, count(*) FILTER (same_visit IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(*) FILTER (event_type = 'purchase') > 0 AS converted
FROM numbered GROUP BY user_id, visit
"""
