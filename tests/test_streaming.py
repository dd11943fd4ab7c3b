"""Order intake: upserts and streams end equal to the batch definition, across restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from retentio.operators import staging
from retentio.sources.raw import read_raw
from retentio.streaming import intake
from tests.conftest import assert_same_rows, duck_over


def _split_orders(spark, folder: str, parts: int) -> tuple[str, list]:
    """Write the raw orders as ``parts`` files, newest loads first, into a new folder."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_raw(spark, folder, "raw_orders")
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.desc("ingested_at"), "order_id")))
    pdf = ranked.toPandas()
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out, f"part_{i}")
        paths.append(p)
        chunk = pdf[pdf["_part"] == i].drop(columns=["_part"])
        spark.createDataFrame(chunk, schema=raw.schema).coalesce(1).write.parquet(p)
    return out, paths


def _stage(paths, into: str, upto: int):
    for p in paths[:upto]:
        name = os.path.basename(p)
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(into, f"raw_orders_{name}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_upsert_is_idempotent_and_newest_wins(spark, sf001):
    raw = read_raw(spark, sf001, "raw_orders")
    name = "upsert_" + intake.source_key(sf001 + "/idem")
    newest = raw.where(F.year("ingested_at") >= 2023)
    older = raw.where(F.year("ingested_at") < 2023)
    intake.upsert_orders(newest, "test_orders", name)
    intake.upsert_orders(older, "test_orders", name)
    intake.upsert_orders(newest, "test_orders", name)
    out = intake.upsert_orders(older, "test_orders", name)
    expected = duck_over(sf001).execute(intake.ORDER_UPSERT_SQL).fetchall()
    assert_same_rows(out.select(*intake.ORDER_COLUMNS), expected)


def test_stream_restarts_without_loss_or_repeat(spark, sf001):
    _, paths = _split_orders(spark, sf001, 5)
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    name = "stream_" + intake.source_key(source)
    _stage(paths, source, 2)
    intake.run_intake(spark, source, "test_orders", name, checkpoint)
    _stage(paths, source, 5)
    out = intake.run_intake(spark, source, "test_orders", name, checkpoint)
    again = intake.run_intake(spark, source, "test_orders", name, checkpoint)
    expected = duck_over(sf001).execute(intake.ORDER_UPSERT_SQL).fetchall()
    assert_same_rows(out, expected)
    assert_same_rows(again, expected)


def test_daily_stream_moves_late_and_canceled_orders(spark, sf001):
    _, paths = _split_orders(spark, sf001, 4)
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    name = "daily_" + intake.source_key(source)
    customers = staging.clean_customers(read_raw(spark, sf001, "raw_customers"))
    _stage(paths, source, 1)
    intake.run_daily_stream(spark, source, customers, "test_orders", name, checkpoint)
    _stage(paths, source, 4)
    out = intake.run_daily_stream(spark, source, customers, "test_orders", name, checkpoint)
    expected = duck_over(sf001).execute(intake.DAILY_ORDERS_STREAM_SQL).fetchall()
    assert_same_rows(out, expected)


def test_compaction_and_replayed_batches(spark, sf001):
    raw = read_raw(spark, sf001, "raw_orders")
    name = "compact_" + intake.source_key(sf001 + "/compact")
    expected = duck_over(sf001).execute(intake.ORDER_UPSERT_SQL).fetchall()
    parts = [raw.where(F.pmod(F.xxhash64("order_id", "ingested_at"), F.lit(5)) == i) for i in range(5)]
    for i, part in enumerate(parts):
        intake.upsert_orders(part, "test_orders", name)
        if i % 2:
            intake.compact_orders(spark, "test_orders", name)
    assert_same_rows(intake.upsert_orders(parts[3], "test_orders", name), expected)
    assert_same_rows(spark.table(f"test_orders.{name}"), expected)
    assert intake.read_versions(spark, "test_orders", name).count() > len(expected)
    assert_same_rows(intake.compact_orders(spark, "test_orders", name), expected)
    assert intake.read_versions(spark, "test_orders", name).count() == len(expected)
    assert_same_rows(spark.table(f"test_orders.{name}"), expected)


def test_a_stopped_append_adds_nothing(spark, sf001):
    raw = read_raw(spark, sf001, "raw_orders")
    name = "stopped_" + intake.source_key(sf001 + "/stopped")
    before = intake.upsert_orders(raw.where("order_id < '8'"), "test_orders", name).count()
    failing = raw.where("order_id >= '8'").withColumn("order_status", F.when(F.col("order_id") > "f", F.raise_error(F.lit("stop"))).otherwise("x"))
    with pytest.raises(Exception, match="stop"):
        intake.upsert_orders(failing, "test_orders", name)
    assert intake.read_versions(spark, "test_orders", name).where("order_id >= '8'").count() == 0
    assert intake.read_current(spark, "test_orders", name).count() == before


def test_rows_added_to_a_loaded_folder_arrive_once(spark, sf001):
    raw = read_raw(spark, sf001, "raw_orders")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = raw.where(F.pmod(F.xxhash64("order_id"), F.lit(4)) == 0)
    raw.join(late, ["order_id", "ingested_at"], "left_anti").select(*raw.columns).write.parquet(f"{folder}/raw_orders.parquet")
    first = intake.order_upsert(spark, folder).count()
    late.write.mode("append").parquet(f"{folder}/raw_orders.parquet")
    out = intake.order_upsert(spark, folder)
    expected = duck_over(sf001).execute(intake.ORDER_UPSERT_SQL).fetchall()
    assert first < len(expected)
    assert_same_rows(out, expected)
    name = f"current_orders_{intake.source_key(folder)}"
    stored = intake.read_versions(spark, "orders", name).count()
    assert_same_rows(intake.order_upsert(spark, folder), expected)
    assert intake.read_versions(spark, "orders", name).count() == stored


def test_streams_read_a_table_stored_as_a_folder(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_raw(spark, sf001, "raw_orders").repartition(3).write.parquet(f"{folder}/raw_orders.parquet")
    shutil.copy(f"{sf001}/raw_customers.parquet", folder)
    duck = duck_over(sf001)
    for _ in range(2):  # the second run restarts from the checkpoint
        assert_same_rows(intake.order_intake_stream(spark, folder), duck.execute(intake.ORDER_UPSERT_SQL).fetchall())
        assert_same_rows(intake.daily_orders_stream(spark, folder), duck.execute(intake.DAILY_ORDERS_STREAM_SQL).fetchall())


@pytest.mark.parametrize("compacted", [True, False])
def test_an_order_that_changes_its_day_leaves_the_old_one(spark, compacted):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    customers = spark.createDataFrame([("c1", "p1")], "customer_id string, customer_unique_id string")
    schema = intake.RAW_SCHEMAS["raw_orders"]
    name = "moved_" + intake.source_key(source)
    for day, loaded in ((1, "2023-01-02"), (5, "2023-01-06")):
        row = spark.createDataFrame([("o1", "c1", "delivered", f"2023-01-0{day} 10:00:00")], "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
        row = row.withColumn("ingested_at", F.lit(loaded).cast("timestamp"))
        full = row.select(*(F.col(f.name) if f.name in row.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        full.write.parquet(f"{source}/raw_orders_{day}.parquet")
        out = intake.run_daily_stream(spark, source, customers, "test_orders", name, f"{source}/checkpoint")
        if compacted:
            intake.compact_orders(spark, "test_orders", f"{name}_orders")
    assert [(str(r["day"]), r["orders"]) for r in out.collect()] == [("2023-01-05", 1)]
