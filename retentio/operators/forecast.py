"""Forecast of what each customer will spend, learned from how similar customers went on.

Customers are grouped by how recently, how often and for how much they have
bought. The forecast for a group is what such customers spent in the same
number of days one horizon earlier, so nothing after the cutoff is used. Thin
groups lean on coarser ones.

Groups are fixed ranges and their means exact decimal sums, so a forecast
doesn't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.operators.staging import with_staging

#: Customers that a coarser group's mean counts for when it is mixed into a finer group's.
PRIOR_CUSTOMERS = 50

#: From the coarsest group to the finest. Recency falls into quarters of a year, orders and spending into doublings.
GROUP_LEVELS = (("frequency",), ("frequency", "recency"), ("frequency", "recency", "spending"))


def spending_until(facts: DataFrame, cutoff: Column, horizon: int) -> DataFrame:
    """Per known person with an order dated up to ``cutoff``: their groups, past revenue and that of the next ``horizon`` days.

    Columns: customer_id, past_revenue, next_revenue, frequency, recency, spending.
    """
    before = F.col("order_date") <= cutoff
    after = (F.col("order_date") > cutoff) & (F.col("order_date") <= F.date_add(cutoff, horizon))
    persons = facts.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id").agg(
        F.count_if(before).alias("orders"),
        F.max(F.when(before, F.col("order_date"))).alias("last_date"),
        X.money(F.sum(F.when(before, F.col("order_revenue")).otherwise(0))).alias("past_revenue"),
        X.money(F.sum(F.when(after, F.col("order_revenue")).otherwise(0))).alias("next_revenue"),
    ).where("orders > 0")
    doublings = lambda value: F.floor(F.log2(F.greatest(value, F.lit(1)))).cast("int")
    return persons.select(
        "customer_id", "past_revenue", "next_revenue",
        doublings(F.col("orders")).alias("frequency"),
        F.least(F.floor(F.datediff(cutoff, "last_date") / 91), F.lit(8)).cast("int").alias("recency"),
        doublings(F.col("past_revenue").cast("double")).alias("spending"),
    )


def lifetime_value_forecast(facts: DataFrame, horizon: int = 180) -> DataFrame:
    """Past, forecast and actual revenue of every known customer, ``horizon`` days before the latest order.

    The forecast is learned on the ``horizon`` days before the cutoff and is
    0 where no customer is old enough to learn from. The group tables have a
    few hundred rows however many customers there are, so they are broadcast.
    """
    last_day = facts.select(F.max("order_date")).scalar()
    cutoff = F.date_sub(last_day, horizon)
    customers = spending_until(facts, cutoff, horizon)
    examples = spending_until(facts.where(F.col("order_date") <= cutoff), F.date_sub(cutoff, horizon), horizon)
    forecast = F.coalesce(examples.select(F.avg("next_revenue").cast("double")).scalar(), F.lit(0.0))
    for level in GROUP_LEVELS:
        found, persons = f"{level[-1]}_sum", f"{level[-1]}_persons"
        means = examples.groupBy(*level).agg(F.sum("next_revenue").cast("double").alias(found), F.count(F.lit(1)).alias(persons))
        customers = customers.join(F.broadcast(means), list(level), "left")
        total = F.coalesce(F.col(found), F.lit(0.0)) + PRIOR_CUSTOMERS * forecast
        forecast = total / (F.coalesce(F.col(persons), F.lit(0)) + PRIOR_CUSTOMERS)
    return customers.select(
        F.col("customer_id").alias("customer_unique_id"), "past_revenue", F.col("next_revenue").alias("actual_revenue"),
        forecast.alias("predicted_revenue"),
    )


#: Past and actual revenue only; the forecast has no statement in SQL.
CUSTOMER_SPENDING_SQL = with_staging("""
days AS (SELECT max(order_date) - 180 AS cutoff FROM history)
SELECT customer_id AS customer_unique_id,
       CAST(sum(order_revenue) FILTER (order_date <= cutoff) AS DECIMAL(38,2)) AS past_revenue,
       CAST(coalesce(sum(order_revenue) FILTER (order_date > cutoff), 0) AS DECIMAL(38,2)) AS actual_revenue
FROM history, days
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id HAVING count(*) FILTER (order_date <= cutoff) > 0
""")
