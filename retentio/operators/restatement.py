"""What the books said at each month's end, and what they say now.

Order rows arrive late and change their status. Each version of an order is
valid from its load until the next one. The version that was valid when its
own month closed is the one that month's report counted, so a single look at
each version and its successor answers all months at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S
from retentio.operators import history, staging
from retentio.operators.staging import with_staging

VERSION_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                   "order_estimated_delivery_date", "ingested_at")


def dated_versions(raw_orders: DataFrame) -> DataFrame:
    """Kept versions of orders with a date: order_id, month, in_report (valid when the month closed) and current.

    Months close at midnight UTC on the first day of the next one. Re-sent
    copies of a version are dropped before versions are ordered.
    """
    versions = raw_orders.select(*VERSION_COLUMNS).distinct()
    next_load = F.lead("ingested_at").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    ordered = versions.withColumn("until", next_load)
    kept = staging.kept_orders(ordered, also=("ingested_at", "until")).where("order_date IS NOT NULL")
    month = X.month_start("order_date")
    closed = F.timestamp_seconds(F.unix_date(F.add_months(month, 1)) * 86400)
    in_report = (F.col("ingested_at") < closed) & (F.col("until").isNull() | (F.col("until") >= closed))
    return kept.select(
        "order_id", month.alias("month"), in_report.alias("in_report"), F.col("until").isNull().alias("current")
    ).where("in_report OR current")


def late_order_restatement(raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Orders and revenue of each month as reported at its end and as known now, and how they differ.

    An order may have left a month (canceled, or dated elsewhere by a later
    version) or joined it late. Its versions share one partition, so telling
    both states apart needs no further shuffle.
    """
    orders = dated_versions(raw_orders).groupBy("order_id", "month").agg(
        F.bool_or("in_report").alias("then"), F.bool_or("current").alias("now")
    )
    valued = orders.join(history.order_revenue(raw_order_items), "order_id", "left").withColumn(
        "revenue", F.coalesce("order_revenue", F.lit(0))
    )
    months = valued.groupBy("month").agg(
        F.count_if("then").alias("orders_at_close"),
        F.count_if("now").alias("orders_now"),
        F.count_if(F.col("now") & ~F.col("then")).alias("late_orders"),
        F.count_if(F.col("then") & ~F.col("now")).alias("withdrawn_orders"),
        X.money(F.sum(F.when(F.col("then"), F.col("revenue")).otherwise(0))).alias("revenue_at_close"),
        X.money(F.sum(F.when(F.col("now"), F.col("revenue")).otherwise(0))).alias("revenue_now"),
    )
    change = X.ratio(F.col("revenue_now") - F.col("revenue_at_close"), "revenue_at_close", scale_by=100)
    return months.withColumn("revenue_change_pct", change)


LATE_ORDER_RESTATEMENT_SQL = with_staging(f"""
months AS (
    SELECT DISTINCT {S.month(S.parse_date('order_purchase_timestamp'))} AS month FROM raw_orders
    WHERE {S.parse_date('order_purchase_timestamp')} IS NOT NULL
),
known AS (
    SELECT m.month AS closing, o.* FROM months m
    JOIN raw_orders o ON o.ingested_at < (m.month + INTERVAL 1 MONTH)::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY o.ingested_at DESC) = 1
),
reported AS (
    SELECT closing AS month, order_id FROM known
    WHERE order_status <> 'canceled' AND {S.month(S.parse_date('order_purchase_timestamp'))} = closing
),
present AS (
    SELECT {S.month('order_date')} AS month, order_id FROM stg_orders WHERE order_date IS NOT NULL
),
counted AS (
    SELECT coalesce(r.month, p.month) AS month, r.order_id IS NOT NULL AS before, p.order_id IS NOT NULL AS now,
           coalesce(v.order_revenue, 0) AS revenue
    FROM reported r FULL JOIN present p ON r.month = p.month AND r.order_id = p.order_id
    LEFT JOIN order_rev v ON v.order_id = coalesce(r.order_id, p.order_id)
),
sums AS (
    SELECT month, count(*) FILTER (before) AS orders_at_close, count(*) FILTER (now) AS orders_now,
           count(*) FILTER (now AND NOT before) AS late_orders, count(*) FILTER (before AND NOT now) AS withdrawn_orders,
           CAST(coalesce(sum(revenue) FILTER (before), 0) AS DECIMAL(38,2)) AS revenue_at_close,
           CAST(coalesce(sum(revenue) FILTER (now), 0) AS DECIMAL(38,2)) AS revenue_now
    FROM counted GROUP BY month
)
SELECT *, {S.money_ratio('(revenue_now - revenue_at_close) * 100', 'revenue_at_close')} AS revenue_change_pct FROM sums
""")
