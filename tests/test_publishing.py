"""Published tables: replaced whole, interrupted writes ignored, reruns identical."""

from __future__ import annotations

import os
import tempfile

import pytest

from retentio.plans import publishing
from retentio.sources import catalog, export
from retentio.sources.raw import RawTables
from tests.conftest import normalized_rows


def test_rerun_gives_identical_marts(spark, sf001):
    raw = RawTables(spark, sf001)
    first = {r["mart"]: r["rows"] for r in publishing.publish_marts(spark, raw, "test_marts").collect()}
    tables1 = {n: normalized_rows(spark.table(f"test_marts.{n}").collect()) for n in first}
    second = {r["mart"]: r["rows"] for r in publishing.publish_marts(spark, raw, "test_marts").collect()}
    tables2 = {n: normalized_rows(spark.table(f"test_marts.{n}").collect()) for n in first}
    assert first == second
    assert tables1 == tables2
    assert set(first) == set(publishing.MART_NAMES)


def test_uncommitted_version_is_ignored(spark):
    v = catalog.publish(spark.range(3), "test_db", "t")
    folder = catalog.table_folder(spark, "test_db", "t")
    half = os.path.join(folder.removeprefix("file:"), "v99999999999999999999-interrupted")
    os.makedirs(half)
    open(os.path.join(half, "part-0.parquet"), "w").close()
    assert catalog.latest_version(spark, "test_db", "t") == v
    assert catalog.open_table(spark, "test_db", "t").count() == 3


def test_failed_load_keeps_previous_table(spark, sf001):
    export.manifest_ingest(spark, {"raw_sellers": f"{sf001}/raw_sellers.parquet"}, "test_raw")
    before = spark.table("test_raw.raw_sellers").count()
    missing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/absent.parquet"
    with pytest.raises(Exception):
        export.manifest_ingest(spark, {"raw_sellers": missing}, "test_raw")
    assert spark.table("test_raw.raw_sellers").count() == before


def test_staging_views_follow_a_reload(spark, sf001, odd):
    export.manifest_ingest(spark, export.export_manifest(sf001), "test_reload_raw")
    publishing.publish_views(spark, "test_reload_raw", "test_staging")
    small = spark.table("test_staging.stg_orders").count()
    export.manifest_ingest(spark, export.export_manifest(odd), "test_reload_raw")
    assert spark.table("test_staging.stg_orders").count() != small


def test_views_equal_dataframe_staging(spark, sf001):
    from retentio.operators import staging

    export.manifest_ingest(spark, export.export_manifest(sf001), "test_view_raw")
    publishing.publish_views(spark, "test_view_raw", "test_view_staging")
    raw = RawTables(spark, sf001)
    frames = {
        "stg_customers": staging.clean_customers(raw.customers),
        "stg_orders": staging.clean_orders(raw.orders),
        "stg_order_items": staging.clean_order_items(raw.items),
        "stg_order_payments": staging.clean_payments(raw.payments),
        "stg_ad_spend": staging.clean_ad_spend(raw.ad_spend),
    }
    for name, df in frames.items():
        view = spark.table(f"test_view_staging.{name}")
        assert normalized_rows(view.collect()) == normalized_rows(df.collect()), name


def test_intermediate_views_equal_their_jobs(spark, odd):
    from retentio.plans import jobs

    counts = {row["view"]: row["rows"] for row in jobs.publish_intermediate_views(spark, odd).collect()}
    frames = {
        "int_customer_order_history": jobs.customer_order_history(spark, odd),
        "int_channel_daily_performance": jobs.channel_daily_performance(spark, odd),
    }
    assert set(counts) == set(frames)
    for name, df in frames.items():
        view = spark.table(f"staging.{name}")
        assert view.dtypes == df.dtypes
        rows = df.collect()
        assert counts[name] == len(rows)
        assert normalized_rows(view.collect()) == normalized_rows(rows), name


def test_order_history_view_numbers_within_days(spark):
    """The partitions of the numbering window hold a day of a person at most; earlier days come from counts."""
    plan = spark.table("staging.int_customer_order_history")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "row_number()" in line and "windowspecdefinition" in line]
    numbering = [w for w in windows if "customer_id" in w.split("windowspecdefinition(")[1]]
    assert numbering and all("order_date" in w.split("windowspecdefinition(")[1].split(" ASC")[0] for w in numbering)


def test_mart_sql_reuses_until_rebuild(spark, sf001):
    raw = RawTables(spark, sf001)
    publishing.publish_marts(spark, raw)
    sql = "SELECT count(*) AS n FROM marts.mart_market_performance"
    a = publishing.mart_sql_query(spark, sql)
    assert publishing.mart_sql_query(spark, sql) is a
    publishing.publish_marts(spark, raw)
    b = publishing.mart_sql_query(spark, sql)
    assert b is not a
    assert a.collect() == b.collect()


def test_new_columns_reach_the_catalog(spark):
    catalog.publish(spark.range(3), "test_db", "evolving")
    catalog.publish(spark.range(4).withColumnRenamed("id", "n").selectExpr("n", "n * 2 AS twice"),
                    "test_db", "evolving")
    assert spark.table("test_db.evolving").columns == ["n", "twice"]
    assert spark.table("test_db.evolving").count() == 4


def test_quarantine_tables_split_current_orders(spark, odd):
    from pyspark.sql import functions as F

    from retentio.operators import staging

    verdicts = publishing.write_order_quarantine(RawTables(spark, odd), database="test_quality")
    valid = spark.table("test_quality.valid_orders")
    held = spark.table("test_quality.quarantined_orders")
    current = staging.current_orders(RawTables(spark, odd).orders).count()
    assert valid.count() + held.count() == current == verdicts.count()
    assert held.where(F.size("reasons") == 0).count() == 0
    assert valid.join(held, "order_id").count() == 0


def test_full_refresh_rerun_is_identical(spark, sf001):
    first = normalized_rows(publishing.full_refresh(spark, sf001).collect())
    marts1 = {n: normalized_rows(spark.table(f"marts.{n}").collect()) for n in publishing.MART_NAMES}
    second = normalized_rows(publishing.full_refresh(spark, sf001).collect())
    marts2 = {n: normalized_rows(spark.table(f"marts.{n}").collect()) for n in publishing.MART_NAMES}
    assert first == second and len(first) == 18
    assert marts1 == marts2
    assert spark.table("quality.column_checks").count() == 19


def test_mart_queries_reuse_results_until_files_change(spark, sf001):
    import shutil
    import tempfile

    from retentio.plans import jobs

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("raw_customers", "raw_orders", "raw_order_items", "raw_ad_spend"):
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    first = jobs.mart_sql_query(spark, folder)
    assert jobs.mart_sql_query(spark, folder) is first
    orders = sum(r["orders"] for r in first.collect())
    half = spark.read.parquet(f"{sf001}/raw_orders.parquet").where("substring(order_id, 1, 1) < '8'").toPandas()
    half.to_parquet(f"{folder}/raw_orders.parquet", index=False, coerce_timestamps="us")
    changed = jobs.mart_sql_query(spark, folder)
    assert changed is not first
    assert sum(r["orders"] for r in changed.collect()) < orders
