"""Cohort retention: who comes back, counted by first-purchase month.

A person's cohort is the month of their first kept order; activity is every
calendar month in which they ordered. All steps work on the distinct
(person, month) pairs, whose number per person is bounded by the calendar,
so a very active person never becomes a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S
from retentio.operators.staging import with_staging


def person_months(facts: DataFrame) -> DataFrame:
    """Distinct (person, order month) of known persons with dated orders, plus revenue.

    Columns: customer_id, order_month, revenue (sum of that month's order
    revenue; left out where ``facts`` has no order_revenue).
    """
    dated = facts.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = dated.select("*", X.month_start("order_date").alias("order_month"))
    if "order_revenue" not in facts.columns:
        return months.select("customer_id", "order_month").distinct()
    return months.groupBy("customer_id", "order_month").agg(X.money(F.sum("order_revenue")).alias("revenue"))


def cohort_activity(facts: DataFrame) -> DataFrame:
    """Each person-month with the person's cohort month and the month offset.

    The cohort is the smallest of the person's months; the window runs over
    distinct months only, at most one row per calendar month per person.
    """
    pm = person_months(facts)
    w = Window.partitionBy("customer_id")
    with_cohort = pm.withColumn("cohort_month", F.min("order_month").over(w))
    return with_cohort.withColumn(
        "months_since_first_purchase",
        X.month_offset("cohort_month", "order_month").cast("int"),
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Distinct active persons per (cohort month, months since first purchase).

    Counts, not rates; a month without activity has no row.
    """
    act = cohort_activity(facts)
    return (
        act.where(F.col("months_since_first_purchase") >= 0)
        .groupBy("cohort_month", "months_since_first_purchase")
        .agg(F.count("customer_id").alias("active_customers"))
    )


def retention_rate(retention: DataFrame) -> DataFrame:
    """Retention as a percentage of the cohort's size (its offset-0 count)."""
    size = retention.where(F.col("months_since_first_purchase") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    out = retention.join(size, "cohort_month", "left")
    return out.select(
        "cohort_month",
        "months_since_first_purchase",
        "active_customers",
        "cohort_size",
        X.ratio("active_customers", "cohort_size", scale_by=100).alias("retention_pct"),
    )


def cohort_cumulative_value(facts: DataFrame) -> DataFrame:
    """Cumulative revenue per acquired person, per cohort and month offset.

    Every offset from 0 to the cohort's last active offset gets a row, months
    without orders included (the spine per cohort is bounded by the calendar).
    """
    act = cohort_activity(facts)
    per_offset = act.groupBy("cohort_month", "months_since_first_purchase").agg(
        X.money(F.sum("revenue")).alias("revenue")
    )
    sizes = (
        act.where(F.col("months_since_first_purchase") == 0)
        .groupBy("cohort_month")
        .agg(F.count("customer_id").alias("cohort_size"))
    )
    spans = per_offset.groupBy("cohort_month").agg(
        F.max("months_since_first_purchase").alias("_last")
    )
    spine = spans.select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("months_since_first_purchase"),
    )
    grid = spine.join(per_offset, ["cohort_month", "months_since_first_purchase"], "left").join(
        sizes, "cohort_month", "left"
    )
    w = (
        Window.partitionBy("cohort_month")
        .orderBy("months_since_first_purchase")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cum = X.money(F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(w))
    return grid.select(
        "cohort_month",
        F.col("months_since_first_purchase").cast("int").alias("months_since_first_purchase"),
        "cohort_size",
        cum.alias("cumulative_revenue"),
    ).withColumn("value_per_customer", X.ratio("cumulative_revenue", "cohort_size"))


def daily_revenue_moving_average(facts: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily kept-order revenue and a trailing ``window_days`` average over calendar days.

    Every day from the first to the last order date has a row. Instead of a
    window over the whole calendar in one task, each day's revenue is sent to
    the ``window_days`` days whose average it enters and summed there.
    """
    dated = facts.where(F.col("order_date").isNotNull())
    daily = dated.groupBy(F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").alias("revenue")
    )
    span = dated.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    calendar = span.select(F.explode(F.sequence("_first", "_last")).alias("day"))
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", window_days - 1))).alias("day"), "revenue"
    ).groupBy("day").agg(F.sum("revenue").alias("_trailing"))
    out = calendar.join(daily, "day", "left").join(spread, "day", "left")
    return out.select(
        "day",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        X.money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
        X.ratio(F.coalesce(F.col("_trailing"), F.lit(0)), F.lit(window_days)).alias("ma_7"),
    )


def acquisition_channel(acquisitions: DataFrame) -> DataFrame:
    """Each person's channel: that of their earliest acquisition (NULL if it names none)."""
    return acquisitions.groupBy("customer_unique_id").agg(F.min_by("channel", "acquired_at").alias("channel")).select(
        F.col("customer_unique_id").alias("customer_id"), "channel"
    )


def retention_by_channel(facts: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Cohort retention split by the ad channel that acquired each person.

    Persons without an acquisition row form the NULL channel together with
    those whose row names no channel.
    """
    activity = cohort_activity(facts).where(F.col("months_since_first_purchase") >= 0)
    counts = (
        activity.join(acquisition_channel(acquisitions), "customer_id", "left")
        .groupBy("channel", "cohort_month", "months_since_first_purchase")
        .agg(F.count("customer_id").alias("active_customers"))
    )
    size = counts.where(F.col("months_since_first_purchase") == 0).select(
        F.col("channel").alias("_channel"), F.col("cohort_month").alias("_month"), F.col("active_customers").alias("cohort_size")
    )
    same_cohort = F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("cohort_month") == F.col("_month"))
    return counts.join(size, same_cohort, "left").select(
        "channel", "cohort_month", "months_since_first_purchase", "active_customers", "cohort_size",
        X.ratio("active_customers", "cohort_size", scale_by=100).alias("retention_pct"),
    )


def customer_lifecycle_monthly(facts: DataFrame) -> DataFrame:
    """New, retained, returned and lapsed persons of every calendar month.

    A person's months are compared with the ones before and after; the window
    runs over distinct months only. Months without anybody active get a row
    of zeros and the persons who lapsed in them.
    """
    months = person_months(facts)
    w = Window.partitionBy("customer_id").orderBy("order_month")
    since = X.month_offset(F.lag("order_month").over(w), F.col("order_month"))
    until = X.month_offset(F.col("order_month"), F.lead("order_month").over(w))
    marked = months.select("order_month", since.alias("since"), until.alias("until"))
    active = marked.groupBy(F.col("order_month").alias("month")).agg(
        F.count("*").alias("active_customers"),
        F.count_if(F.col("since").isNull()).alias("new_customers"),
        F.count_if(F.col("since") == 1).alias("retained_customers"),
        F.count_if(F.col("since") > 1).alias("returned_customers"),
    )
    lapsed = (
        marked.where(F.col("until").isNull() | (F.col("until") > 1))
        .groupBy(F.add_months("order_month", 1).alias("month")).agg(F.count("*").alias("lapsed_customers"))
    )
    calendar = active.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    counts = ("active_customers", "new_customers", "retained_customers", "returned_customers", "lapsed_customers")
    return calendar.join(active, "month", "left").join(lapsed, "month", "left").select(
        "month", *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts)
    )


def customer_acquisition(cohorts: DataFrame) -> DataFrame:
    """New persons per month: persons whose first kept order fell in that month."""
    return (
        cohorts.where(F.col("customer_id").isNotNull() & F.col("cohort_month").isNotNull())
        .groupBy("cohort_month")
        .agg(F.count("customer_id").alias("new_customers"))
    )


def cohort_horizon(retention: DataFrame, max_offset: int = 6) -> DataFrame:
    """Retention rows up to ``max_offset`` months, labelled ``yyyy-MM``."""
    return retention.where(F.col("months_since_first_purchase") <= max_offset).select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort_label"),
        "months_since_first_purchase",
        "active_customers",
    )


def cohort_matrix(horizon: DataFrame, max_offset: int = 6) -> DataFrame:
    """Cohort by offset matrix, zero-filled; ``month_0`` .. ``month_{max_offset}`` always present.

    The pivot values are listed, so Spark needs no extra pass to find them.
    """
    offsets = list(range(max_offset + 1))
    wide = horizon.groupBy("cohort_label").pivot("months_since_first_purchase", offsets).agg(
        F.sum("active_customers")
    )
    return wide.select(
        "cohort_label",
        *[F.coalesce(F.col(str(o)), F.lit(0)).cast("bigint").alias(f"month_{o}") for o in offsets],
    )


def positioned(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order``.

    Only used on report-sized tables (a mart's rows, bounded by calendar months
    times states or channels), where one ordered partition is cheap.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def cohorts_in_order(retention: DataFrame) -> DataFrame:
    """Retention rows numbered by cohort month, then offset."""
    return positioned(
        retention,
        [F.asc_nulls_last("cohort_month"), F.asc_nulls_last("months_since_first_purchase")],
    ).select("position", "cohort_month", "months_since_first_purchase", "active_customers")


_COHORT_CTES = f"""
first_orders AS (
    SELECT customer_id, {S.month('order_date')} AS cohort_month
    FROM history WHERE order_number = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
dated AS (
    SELECT h.customer_id, h.order_revenue, f.cohort_month,
           {S.month_diff('f.cohort_month', S.month('h.order_date'))} AS months_since_first_purchase
    FROM history h JOIN first_orders f ON h.customer_id = f.customer_id
    WHERE h.order_date IS NOT NULL
),
retention AS (
    SELECT cohort_month, months_since_first_purchase,
           count(DISTINCT customer_id) AS active_customers
    FROM dated WHERE months_since_first_purchase >= 0
    GROUP BY cohort_month, months_since_first_purchase
)"""

COHORT_RETENTION_SQL = with_staging(_COHORT_CTES + "\nSELECT * FROM retention")

RETENTION_RATE_SQL = with_staging(_COHORT_CTES + f"""
SELECT r.cohort_month, r.months_since_first_purchase, r.active_customers,
       s.active_customers AS cohort_size,
       {S.percent('r.active_customers', 's.active_customers')} AS retention_pct
FROM retention r
LEFT JOIN retention s ON r.cohort_month = s.cohort_month AND s.months_since_first_purchase = 0
""")

COHORT_CUMULATIVE_VALUE_SQL = with_staging(_COHORT_CTES + f""",
rev AS (
    SELECT cohort_month, months_since_first_purchase, sum(order_revenue) AS revenue
    FROM dated GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first_orders GROUP BY cohort_month),
spine AS (
    SELECT cohort_month, CAST(unnest(range(0, max(months_since_first_purchase) + 1)) AS INTEGER)
               AS months_since_first_purchase
    FROM rev GROUP BY cohort_month
),
cum AS (
    SELECT s.cohort_month, s.months_since_first_purchase, z.cohort_size,
           CAST(sum(coalesce(r.revenue, 0)) OVER (PARTITION BY s.cohort_month
                ORDER BY s.months_since_first_purchase) AS DECIMAL(38,2)) AS cumulative_revenue
    FROM spine s
    LEFT JOIN rev r USING (cohort_month, months_since_first_purchase)
    LEFT JOIN sizes z USING (cohort_month)
)
SELECT *, {S.money_per_count('cumulative_revenue', 'cohort_size')} AS value_per_customer FROM cum
""")

CUSTOMER_ACQUISITION_SQL = with_staging(_COHORT_CTES + """
SELECT cohort_month, count(*) AS new_customers FROM first_orders GROUP BY cohort_month
""")

COHORT_HORIZON_SQL = with_staging(_COHORT_CTES + """
SELECT strftime(cohort_month, '%Y-%m') AS cohort_label, months_since_first_purchase, active_customers
FROM retention WHERE months_since_first_purchase <= 6
""")

COHORT_MATRIX_SQL = with_staging(_COHORT_CTES + "\nSELECT strftime(cohort_month, '%Y-%m') AS cohort_label, "
    + ", ".join(
        f"CAST(coalesce(sum(active_customers) FILTER (WHERE months_since_first_purchase = {k}), 0) "
        f"AS BIGINT) AS month_{k}" for k in range(7))
    + "\nFROM retention WHERE months_since_first_purchase <= 6 GROUP BY cohort_month")

COHORTS_IN_ORDER_SQL = with_staging(_COHORT_CTES + """
SELECT CAST(row_number() OVER (ORDER BY cohort_month, months_since_first_purchase) AS INTEGER)
           AS position, cohort_month, months_since_first_purchase, active_customers
FROM retention
""")

COHORT_ACTIVITY_SQL = with_staging(_COHORT_CTES + f"""
SELECT DISTINCT customer_id, cohort_month, {S.month('h.order_date')} AS order_month, months_since_first_purchase
FROM dated JOIN (SELECT customer_id, order_date FROM history WHERE order_date IS NOT NULL) h USING (customer_id)
WHERE {S.month_diff('cohort_month', S.month('h.order_date'))} = months_since_first_purchase
""")

DAILY_REVENUE_MOVING_AVERAGE_SQL = with_staging(f"""
d AS (
    SELECT order_date AS day, count(*) AS orders, sum(order_revenue) AS revenue
    FROM history WHERE order_date IS NOT NULL GROUP BY 1
),
cal AS (
    SELECT CAST(t.day AS DATE) AS day
    FROM (SELECT min(order_date) AS a, max(order_date) AS b FROM history) s,
         generate_series(s.a, s.b, INTERVAL 1 DAY) t(day)
),
j AS (
    SELECT c.day, coalesce(d.orders, 0) AS orders, CAST(coalesce(d.revenue, 0) AS DECIMAL(38,2)) AS revenue
    FROM cal c LEFT JOIN d ON c.day = d.day
)
SELECT day, orders, revenue,
       {S.money_per_count('sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)', '7')}
           AS ma_7
FROM j
""")

RETENTION_BY_CHANNEL_SQL = with_staging(_COHORT_CTES + """,
acquired AS (
    SELECT customer_unique_id, channel FROM raw_acquisitions
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY acquired_at) = 1
),
months AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m
    FROM history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
counts AS (
    SELECT a.channel, c.cohort, datediff('month', c.cohort, c.m)::INTEGER AS offs, count(*) AS active
    FROM (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM months) c
    LEFT JOIN acquired a ON a.customer_unique_id = c.customer_id
    GROUP BY ALL
)
SELECT x.channel, x.cohort AS cohort_month, x.offs AS months_since_first_purchase, x.active AS active_customers,
       y.active AS cohort_size, CAST(round(x.active * 100.0 / y.active, 2) AS DECIMAL(38,2)) AS retention_pct
FROM counts x JOIN counts y ON x.channel IS NOT DISTINCT FROM y.channel AND x.cohort = y.cohort AND y.offs = 0
""")

CUSTOMER_LIFECYCLE_MONTHLY_SQL = with_staging("""
months AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m
    FROM history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month FROM months
)
SELECT month,
       (SELECT count(*) FROM months a WHERE a.m = month) AS active_customers,
       (SELECT count(*) FROM months a WHERE a.m = month AND NOT EXISTS
           (SELECT 1 FROM months b WHERE b.customer_id = a.customer_id AND b.m < a.m)) AS new_customers,
       (SELECT count(*) FROM months a JOIN months b USING (customer_id)
           WHERE a.m = month AND b.m = month - INTERVAL 1 MONTH) AS retained_customers,
       (SELECT count(*) FROM months a WHERE a.m = month
           AND EXISTS (SELECT 1 FROM months b WHERE b.customer_id = a.customer_id AND b.m < a.m)
           AND NOT EXISTS (SELECT 1 FROM months b WHERE b.customer_id = a.customer_id
                           AND b.m = a.m - INTERVAL 1 MONTH)) AS returned_customers,
       (SELECT count(*) FROM months b WHERE b.m = month - INTERVAL 1 MONTH AND NOT EXISTS
           (SELECT 1 FROM months a WHERE a.customer_id = b.customer_id AND a.m = month)) AS lapsed_customers
FROM calendar
""")
