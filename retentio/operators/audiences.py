"""Overlap of the customers of two periods, answered from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches keep up to 2 ** SKETCH_SIZE_LOG2 hashes; estimates are then within about 2.5 % in 99 of 100 cases.
SKETCH_SIZE_LOG2 = 14


def daily_audiences(market_facts: DataFrame) -> DataFrame:
    """One theta sketch of the customers of each market and day: market, day, customers."""
    dated = market_facts.where("order_date IS NOT NULL")
    return dated.groupBy(F.col("state").alias("market"), F.col("order_date").alias("day")).agg(
        F.theta_sketch_agg("customer_unique_id", SKETCH_SIZE_LOG2).alias("customers")
    )


def audience_overlap(daily: DataFrame, period_a: tuple[str, str], period_b: tuple[str, str]) -> DataFrame:
    """Estimated customers of each market in either period, and in both; last days included.

    Sketches of single days are merged to the two periods and then
    intersected. Only the days asked for are read.
    """
    inside = lambda period: F.col("day").between(*(F.lit(day).cast("date") for day in period))
    union = lambda period: F.theta_union_agg(F.when(inside(period), F.col("customers")), SKETCH_SIZE_LOG2)
    merged = daily.where(inside(period_a) | inside(period_b)).groupBy("market").agg(union(period_a).alias("a"), union(period_b).alias("b"))
    estimate = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))
    both: Column = F.theta_intersection("a", "b")
    return merged.select(
        "market", estimate("a").alias("customers_a"), estimate("b").alias("customers_b"), estimate(both).alias("customers_both")
    )
