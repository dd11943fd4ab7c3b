"""Plan shapes that matter at scale, and invariants that tie the marts together."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentio.operators import history, markets, retention
from retentio.plans import jobs
from retentio.sources.raw import RawTables
from tests.conftest import normalized_rows

FACT_LEVEL_JOBS = [
    "customer_order_history", "_cohort_retention", "_market_performance", "_repeat_purchase_rate",
    "customer_lifetime_value", "product_performance", "seller_performance", "order_distance",
    "payment_reconciliation", "review_dedup", "top_products_per_state", "person_state_history",
]


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_LEVEL_JOBS)
def test_no_python_and_no_single_partition_shuffle(spark, sf001, name):
    plan = _final_plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.clean_orders(spark, sf001).select("order_id", "status")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("order_approved_at" not in line for line in scan)
    items = jobs.order_revenue(spark, sf001)
    plan = items._jdf.queryExecution().executedPlan().toString()
    assert "shipping_limit_date" not in plan


def test_cohort_invariants(spark, sf001):
    raw = RawTables(spark, sf001)
    facts = history.order_facts(raw.orders, raw.customers, raw.items)
    ret = retention.cohort_retention(facts)
    offset0 = ret.where("months_since_first_purchase = 0").agg(F.sum("active_customers")).first()[0]
    known = facts.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id").distinct().count()
    assert offset0 == known
    sizes = {r["cohort_month"]: r["active_customers"] for r in ret.where("months_since_first_purchase = 0").collect()}
    assert all(r["active_customers"] <= sizes[r["cohort_month"]] for r in ret.collect())


def test_market_revenue_reconciles_with_history(spark, sf001):
    raw = RawTables(spark, sf001)
    mf = markets.market_order_facts(raw.orders, raw.customers, raw.items)
    market_total = markets.market_performance(mf).agg(F.sum("total_revenue")).first()[0]
    facts = history.order_facts(raw.orders, raw.customers, raw.items)
    with_state = facts.join(mf.select("order_id"), "order_id", "left_semi")
    history_total = with_state.agg(F.sum("order_revenue")).first()[0]
    assert Decimal(market_total) == Decimal(history_total)


def test_repartitioning_changes_nothing(spark, sf001):
    raw = RawTables(spark, sf001)
    shuffled = RawTables(spark, overrides={
        t: raw.table(t).repartition(13, F.rand(seed=3)) for t in ("raw_orders", "raw_customers", "raw_order_items")
    })
    a = retention.cohort_retention(history.order_facts(raw.orders, raw.customers, raw.items))
    b = retention.cohort_retention(history.order_facts(shuffled.orders, shuffled.customers, shuffled.items))
    assert normalized_rows(a.collect()) == normalized_rows(b.collect())
    h1 = history.customer_order_history(raw.orders, raw.customers, raw.items)
    h2 = history.customer_order_history(shuffled.orders, shuffled.customers, shuffled.items)
    assert normalized_rows(h1.collect()) == normalized_rows(h2.collect())


def test_sequence_number_shuffles_its_input_once(spark, sf001):
    plan = _final_plan(jobs.customer_order_history(spark, sf001))
    assert "ReusedExchange" in plan


def test_top_k_per_state_limits_before_the_shuffle(spark, sf001):
    plan = _final_plan(jobs.top_products_per_state(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
