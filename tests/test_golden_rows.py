"""Hand-worked edge cases: a tiny made-up export with every awkward case, and its expected marts.

The rows below are invented for the test: canceled and NULL statuses, two
orders of one person on the same day, orders without lines, orders whose
customer row is missing, a person who moves between states, a purchase on
the last day of a month, NULL freight, zero spend and zero clicks, an
unknown channel and exact half-cent ratios.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from retentio.operators import channels, customers, history, markets, retention, staging
from retentio.sources.raw import RAW_SCHEMAS
from tests.conftest import normalized_rows

LOADED = dt.datetime(2019, 1, 1)


def _frame(spark, name, columns, rows):
    schema = RAW_SCHEMAS[name]
    full = [tuple(dict(zip(columns, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def raw(spark):
    cust = _frame(spark, "raw_customers", ["customer_id", "customer_unique_id", "customer_city", "customer_state"], [
        ("c1", "u1", "santos", "SP"), ("c2", "u1", "niteroi", "RJ"), ("c3", "u2", "santos", "SP"),
        ("c4", "u2", "santos", "SP"), ("c5", "u3", "santos", "SP"), ("c6", "u3", "santos", "SP"),
        ("c7", "u4", None, "ZZ"), ("c8", "u5", "nowhere", None), ("c9", "u4", "nowhere", "ZZ"),
    ])
    orders = _frame(spark, "raw_orders",
                    ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                     "order_estimated_delivery_date", "ingested_at"], [
        ("o1", "c1", "delivered", "2018-01-31 23:00:00", "2018-02-10 00:00:00", LOADED),
        ("o2", "c2", "shipped", "2018-02-01 01:00:00", "2018-02-10 00:00:00", LOADED),
        ("o3", "c3", "delivered", "2018-01-10 18:00:00", "2018-02-10 00:00:00", LOADED),
        ("o4", "c4", "unavailable", "2018-01-10 09:00:00", "2018-02-10 00:00:00", LOADED),
        ("o5", "c5", "canceled", "2017-12-05 12:00:00", "2018-02-10 00:00:00", LOADED),
        ("o6", "c6", "delivered", "2018-03-15 12:00:00", "2018-04-10 00:00:00", LOADED),
        ("o7", "c7", "invoiced", "2018-02-20 12:00:00", "2018-03-10 00:00:00", LOADED),
        ("o8", "c8", "delivered", "2018-01-05 12:00:00", "2018-02-10 00:00:00", LOADED),
        ("o9", "c9", None, "2018-03-01 12:00:00", "2018-04-10 00:00:00", LOADED),
        ("oa", "cx", "delivered", "2018-01-02 12:00:00", "2018-02-10 00:00:00", LOADED),
        ("ob", "cy", "lost", "2018-02-02 12:00:00", "2018-03-10 00:00:00", LOADED),
    ])
    items = _frame(spark, "raw_order_items", ["order_id", "order_item_id", "product_id", "seller_id",
                                              "shipping_limit_date", "price", "freight_value"], [
        ("o1", 1, "p", "s", "x", D("100.00"), D("10.00")), ("o1", 2, "p", "s", "x", D("50.00"), D("5.01")),
        ("o2", 1, "p", "s", "x", D("40.00"), D("0.00")), ("o3", 1, "p", "s", "x", D("30.00"), D("5.00")),
        ("o5", 1, "p", "s", "x", D("999.00"), D("1.00")), ("o6", 1, "p", "s", "x", D("20.00"), D("2.00")),
        ("o6", 2, "p", "s", "x", D("70.00"), None), ("o8", 1, "p", "s", "x", D("10.00"), D("1.00")),
        ("oa", 1, "p", "s", "x", D("8.00"), D("1.00")),
    ])
    spend = _frame(spark, "raw_ad_spend", ["date", "channel", "market", "spend_amount", "impressions", "clicks"], [
        ("2022-01-01", "organic", "US", D("100.00"), 1000, 50),
        ("2022-01-02", "organic", "US", D("50.25"), 500, 0),
        ("2022-01-01", "organic", "EU", D("0.00"), 0, 0),
        ("2022-01-01", "tiktok", "EU", D("10.05"), 200, 10),
        ("2022-01-01", "podcast", "UK", D("20.00"), 100, 3),
    ])
    return {"customers": cust, "orders": orders, "items": items, "ad_spend": spend}


def _facts(raw):
    return history.order_facts(raw["orders"], raw["customers"], raw["items"])


def _rows(df):
    return normalized_rows(df.collect())


def test_history(raw):
    got = history.customer_order_history(raw["orders"], raw["customers"], raw["items"])
    d = dt.date
    assert _rows(got) == normalized_rows([
        ("u1", "o1", d(2018, 1, 31), "delivered", 1, D("165.01")),
        ("u1", "o2", d(2018, 2, 1), "shipped", 2, D("40.00")),
        ("u2", "o3", d(2018, 1, 10), "delivered", 1, D("35.00")),
        ("u2", "o4", d(2018, 1, 10), "unavailable", 2, D("0.00")),
        ("u3", "o6", d(2018, 3, 15), "delivered", 1, D("22.00")),
        ("u4", "o7", d(2018, 2, 20), "invoiced", 1, D("0.00")),
        ("u5", "o8", d(2018, 1, 5), "delivered", 1, D("11.00")),
        (None, "oa", d(2018, 1, 2), "delivered", 1, D("9.00")),
        (None, "ob", d(2018, 2, 2), "lost", 2, D("0.00")),
    ])


def test_repeat_purchase_rate(raw):
    facts = _facts(raw)
    home = customers.customer_home_state(staging.clean_customers(raw["customers"]))
    got = customers.repeat_purchase_rate(customers.customer_lifetime_value(facts), home)
    assert _rows(got) == normalized_rows([
        (None, 1, 1, D("100.00"), D("10.00")),
        ("São Paulo", 3, 2, D("66.67"), D("87.34")),
        ("ZZ", 1, 0, D("0.00"), D("0.00")),
    ])


def test_cohort_retention(raw):
    got = retention.cohort_retention(_facts(raw))
    d = dt.date
    assert _rows(got) == normalized_rows([
        (d(2018, 1, 1), 0, 3), (d(2018, 1, 1), 1, 1), (d(2018, 2, 1), 0, 1), (d(2018, 3, 1), 0, 1),
    ])


def _market(raw):
    return markets.market_performance(markets.market_order_facts(raw["orders"], raw["customers"], raw["items"]))


def test_market_performance(raw):
    d = dt.date
    assert _rows(_market(raw)) == normalized_rows([
        ("São Paulo", d(2018, 1, 1), 3, 2, D("200.01"), D("100.01")),
        ("ZZ", d(2018, 2, 1), 1, 1, None, None),
        ("Rio de Janeiro", d(2018, 2, 1), 1, 1, D("40.00"), D("40.00")),
        ("São Paulo", d(2018, 3, 1), 1, 1, D("22.00"), D("22.00")),
    ])


def test_channel_return_on_spend(raw):
    daily = channels.channel_daily_performance(staging.clean_ad_spend(raw["ad_spend"]))
    got = channels.channel_return_on_spend(daily)
    assert _rows(got) == normalized_rows([
        ("organic", "EU", D("0.00"), 0, 0, D("0.00"), None, None),
        ("organic", "US", D("150.25"), 50, 1500, D("631.05"), D("4.20"), D("3.01")),
        ("podcast", "UK", D("20.00"), 3, 100, D("40.00"), D("2.00"), D("6.67")),
        ("tiktok", "EU", D("10.05"), 10, 200, D("18.09"), D("1.80"), D("1.01")),
    ])


def test_overview_cards_round_half_to_even(raw):
    got = markets.overview_kpis(markets.closed_months(_market(raw)))
    assert _rows(got) == normalized_rows([(4, 3, D("70.00"))])
