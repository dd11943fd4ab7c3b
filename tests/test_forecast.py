"""The spending forecast: exact sums, no look into the future, and better than one figure for all."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentio.operators import forecast
from retentio.plans import jobs
from tests.conftest import assert_same_rows, duck_over

FACTS = "customer_id string, order_id string, order_date date, order_revenue decimal(38,2)"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_past_and_actual_revenue_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = jobs.lifetime_value_forecast(spark, folder)
    assert_same_rows(rows.drop("predicted_revenue"), duck_over(folder).execute(forecast.CUSTOMER_SPENDING_SQL).fetchall())


def test_forecast_beats_one_figure_for_all(spark, sf001):
    rows = jobs.lifetime_value_forecast(spark, sf001).select(F.col("actual_revenue").cast("double").alias("y"), F.col("predicted_revenue").alias("p"))
    error, spread, least = rows.select(F.avg((F.col("y") - F.col("p")) ** 2), F.var_pop("y"), F.min("p")).first()
    assert least >= 0 and error < 0.95 * spread


def test_later_orders_change_no_forecast(spark):
    start = dt.date(2023, 1, 1)
    orders = [(f"p{i % 40}", f"o{i:04}", start + dt.timedelta(days=(i * 7) % 700), 10 + i % 13) for i in range(600)]
    orders += [(None, "n1", start, 5), ("p0", "n2", None, 5), ("late", "n3", start + dt.timedelta(days=720), 5)]
    cutoff = start + dt.timedelta(days=720 - 180)
    other = [row for row in orders if row[2] is None or row[2] <= cutoff] + [
        ("p1", "x1", cutoff + dt.timedelta(days=1), 100_000), ("new", "x2", start + dt.timedelta(days=720), 1),
    ]
    first, second = (
        {r[0]: r[3] for r in forecast.lifetime_value_forecast(spark.createDataFrame(rows, FACTS.replace("decimal(38,2)", "int")).withColumn(
            "order_revenue", F.col("order_revenue").cast("decimal(38,2)")).repartition(parts)).collect()}
        for rows, parts in ((orders, 3), (other, 7))
    )
    assert first == second and len(first) == 40 and len(set(first.values())) > 1


def test_too_little_history_forecasts_nothing(spark):
    day = dt.date(2023, 6, 1)
    rows = [("a", "1", day - dt.timedelta(days=200), None), ("b", "2", day, None)]
    found = forecast.lifetime_value_forecast(spark.createDataFrame(rows, FACTS)).collect()
    assert [(r.customer_unique_id, r.predicted_revenue) for r in found] == [("a", 0.0)]
    assert forecast.lifetime_value_forecast(spark.createDataFrame([], FACTS)).count() == 0
