"""How fast customers come back, with those still waiting counted fairly.

A person with a single order may yet return. Leaving such persons out makes
customers look more loyal than they are, and counting them as lost makes
recent ones look worse. The survival curve counts each person as at risk of
returning for as long as they have been watched, and no longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.retention import acquisition_channel
from retentio.operators.staging import with_staging


def return_times(orders: DataFrame) -> DataFrame:
    """Per known person with a dated order: days until their second order, or days watched since the only one.

    ``orders`` has customer_id (the person), order_id and order_date; the
    watch ends with the latest order of anybody. Orders are counted per day
    first, so the window sees at most one row for each day of a person.
    """
    last_day = orders.select(F.max("order_date")).scalar()
    days = (
        orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"))
    )
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    first = days.select(
        "customer_id", "order_date", "orders",
        F.lead("order_date").over(by_day).alias("next_date"), F.row_number().over(by_day).alias("place"),
    ).where("place = 1")
    second = F.when(F.col("orders") > 1, F.col("order_date")).otherwise(F.col("next_date"))
    return first.select(
        "customer_id",
        F.datediff(F.coalesce(second, last_day), "order_date").alias("days"),
        second.isNotNull().alias("returned"),
    )


def return_curve_by_channel(orders: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of each ad channel's customers who have bought again after so many days.

    One row per channel (NULL for persons without one) and number of days
    after which somebody returned. Persons are counted per channel and day
    before the windows, whose partitions are therefore bounded by the
    calendar.
    """
    persons = return_times(orders).join(acquisition_channel(acquisitions), "customer_id", "left")
    counts = persons.groupBy("channel", "days").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if("returned").alias("returned")
    )
    still = Window.partitionBy("channel").orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy("channel").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.select("channel", "days", F.sum("persons").over(still).alias("at_risk"), "returned").where("returned > 0")
    stayed_away = F.when(F.col("returned") < F.col("at_risk"), F.log1p(-F.col("returned") / F.col("at_risk")))
    survival = F.exp(F.sum(F.coalesce(stayed_away, F.lit(float("-inf")))).over(so_far))
    return at_risk.select("channel", "days", "at_risk", "returned", (1 - survival).alias("returned_share"))


RETURN_CURVE_BY_CHANNEL_SQL = with_staging("""
dated AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n
    FROM history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
acquired AS (
    SELECT customer_unique_id, channel FROM raw_acquisitions
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY acquired_at) = 1
),
persons AS (
    SELECT a.channel, coalesce(s.order_date, (SELECT max(order_date) FROM history)) - f.order_date AS days,
           s.order_date IS NOT NULL AS returned
    FROM dated f
    LEFT JOIN dated s ON s.customer_id = f.customer_id AND s.n = 2
    LEFT JOIN acquired a ON a.customer_unique_id = f.customer_id
    WHERE f.n = 1
),
steps AS (
    SELECT d.channel, d.days, count(*) AS at_risk, count(*) FILTER (p.returned AND p.days = d.days) AS returned
    FROM (SELECT DISTINCT channel, days FROM persons WHERE returned) d
    JOIN persons p ON p.channel IS NOT DISTINCT FROM d.channel AND p.days >= d.days
    GROUP BY d.channel, d.days
)
SELECT channel, CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY channel ORDER BY days) AS returned_share
FROM steps
""")
