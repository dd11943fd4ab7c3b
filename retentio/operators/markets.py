"""Market (customer state) performance and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S
from retentio.operators import staging
from retentio.operators.history import order_revenue
from retentio.operators.retention import positioned
from retentio.operators.staging import with_staging


def market_order_facts(raw_orders: DataFrame, raw_customers: DataFrame,
                       raw_order_items: DataFrame) -> DataFrame:
    """Kept orders with their own state (full name), person and revenue.

    Orders without a customer row or with a NULL state are dropped, so the
    customer join is inner. Revenue is *not* defaulted: an order without
    lines has NULL revenue here.
    """
    orders = staging.clean_orders(raw_orders)
    revenue = order_revenue(raw_order_items)
    customers = staging.clean_customers(raw_customers).where(F.col("state").isNotNull())
    return (
        orders.join(revenue, "order_id", "left")
        .join(customers.select("customer_id", "customer_unique_id", "state"), "customer_id", "inner")
        .select("order_id", "customer_unique_id", "state", "order_date", "order_revenue")
    )


def market_performance(market_facts: DataFrame) -> DataFrame:
    """Per state and month: orders, distinct persons, revenue and mean order revenue.

    One distinct count only, so Spark plans it without ``Expand``: partial
    aggregation by (state, month, person), then a final count. The mean
    divides by orders that have revenue, rounded half away from zero.
    """
    agg = market_facts.groupBy(
        F.col("state").alias("market"), X.month_start("order_date").alias("month")
    ).agg(
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        X.money(F.sum("order_revenue")).alias("total_revenue"),
        F.count("order_revenue").alias("_with_revenue"),
    )
    return agg.select(
        "market", "month", "total_orders", "unique_customers", "total_revenue",
        X.ratio("total_revenue", "_with_revenue").alias("avg_order_value"),
    )


def closed_months(market: DataFrame) -> DataFrame:
    """Rows earlier than the latest month of the whole table (an uncorrelated scalar subquery)."""
    latest = market.select(F.max("month")).scalar()
    return market.where(F.col("month") < latest)


def markets_by_month_revenue(market: DataFrame) -> DataFrame:
    """Market rows numbered by month (NULL last), revenue descending (NULL first), market."""
    return positioned(
        market,
        [F.asc_nulls_last("month"), F.desc_nulls_first("total_revenue"), F.asc_nulls_last("market")],
    )


def overview_kpis(closed: DataFrame) -> DataFrame:
    """The overview cards, formulas as the dashboard defines them.

    total_customers sums monthly distinct persons (a person counts once per
    state and month); repeat_customers is that sum minus the smallest cell,
    which does not count repeat buyers; avg_order_value is the unweighted mean
    of monthly means rounded half to even.
    """
    agg = closed.agg(
        F.coalesce(F.sum("unique_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.min("unique_customers").alias("_smallest"),
        F.sum("avg_order_value").alias("_aov_sum"),
        F.count("avg_order_value").alias("_aov_n"),
    )
    mean = F.when(F.col("_aov_n") > 0, F.try_divide(F.col("_aov_sum").cast("decimal(28,2)"),
                                                     F.col("_aov_n")))
    return agg.select(
        "total_customers",
        (F.col("total_customers") - F.col("_smallest")).cast("bigint").alias("repeat_customers"),
        F.bround(mean, 2).cast("decimal(38,2)").alias("avg_order_value"),
    )


def _top(df: DataFrame, value: str, k: int) -> DataFrame:
    """The k largest rows by ``value``, ties by market, with rank 1..k.

    ``orderBy().limit()`` plans as a distributed top-k; the rank is then
    taken over at most k rows.
    """
    top = df.orderBy(F.desc_nulls_last(value), F.asc_nulls_last("market")).limit(k)
    w = Window.orderBy(F.desc_nulls_last(value), F.asc_nulls_last("market"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "market", value)


def top_markets_by_revenue(closed: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the most revenue over closed months (all-NULL sums count 0)."""
    per = closed.groupBy("market").agg(
        X.money(F.coalesce(F.sum("total_revenue"), F.lit(0))).alias("total_revenue")
    )
    return _top(per, "total_revenue", k)


def top_markets_by_orders(closed: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the most orders over closed months."""
    per = closed.groupBy("market").agg(F.sum("total_orders").cast("bigint").alias("total_orders"))
    return _top(per, "total_orders", k)


def top_markets_by_aov(closed: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the highest unweighted mean of monthly average order value."""
    per = (
        closed.groupBy("market")
        .agg(F.avg(F.col("avg_order_value").cast("double")).alias("avg_order_value"))
        .where(F.col("avg_order_value").isNotNull())
    )
    return _top(per, "avg_order_value", k)


def top_market_trend(closed: DataFrame, k: int = 10) -> DataFrame:
    """Monthly revenue of the top-k revenue states.

    The top-k side has at most k rows, so broadcasting it is bounded.
    """
    top = top_markets_by_revenue(closed, k).select("market")
    return closed.join(F.broadcast(top), "market", "left_semi").select(
        "market", "month", "total_revenue"
    )


def running_state_revenue(market: DataFrame) -> DataFrame:
    """Per state, revenue summed over months up to each month (NULL counts 0).

    The window is partitioned by state and holds one row per calendar month.
    """
    w = (
        Window.partitionBy("market")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    m = market.where(F.col("month").isNotNull())
    return m.select(
        "market", "month", "total_revenue",
        X.money(F.sum(F.coalesce(F.col("total_revenue"), F.lit(0))).over(w)).alias("running_revenue"),
    )


def monthly_revenue_growth(market: DataFrame) -> DataFrame:
    """Company-wide monthly revenue and growth over the previous calendar month.

    The previous month is found by an equi-join on ``add_months(month, 1)``,
    so a gap month gives NULL rather than the last month that had orders.
    """
    monthly = market.where(F.col("month").isNotNull()).groupBy("month").agg(
        X.money(F.coalesce(F.sum("total_revenue"), F.lit(0))).alias("revenue"),
        F.sum("total_orders").cast("bigint").alias("orders"),
    )
    prev = monthly.select(
        F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue")
    )
    out = monthly.join(prev, "month", "left")
    return out.select(
        "month", "revenue", "orders", "prev_revenue",
        X.ratio(F.col("revenue") - F.col("prev_revenue"), "prev_revenue", scale_by=100).alias("growth_pct"),
    )


def delivery_performance(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per customer state and month: delivered orders, on-time and late counts, mean days."""
    orders = staging.clean_orders(raw_orders).where(
        F.col("order_date").isNotNull() & F.col("delivered_date").isNotNull()
    )
    customers = staging.clean_customers(raw_customers).select("customer_id", "state")
    j = orders.join(customers, "customer_id", "left")
    est = F.col("estimated_delivery_date")
    return j.groupBy("state", X.month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(est.isNotNull() & (F.col("delivered_date") <= est)).alias("on_time"),
        F.count_if(est.isNotNull() & (F.col("delivered_date") > est)).alias("late"),
        F.avg(F.date_diff("delivered_date", "order_date").cast("double")).alias("mean_days"),
    )


def approx_distinct_customers(market_facts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct persons per state and month with mergeable HLL sketches.

    The DataSketches HLL sketch keeps exact coupon lists for small groups and
    switches to an HLL estimate (about 0.8% relative error at lgK 14) for big
    ones; sketches merge on the map side, so a huge state costs one sketch.
    """
    return market_facts.groupBy(
        F.col("state").alias("market"), X.month_start("order_date").alias("month")
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_config_k))
        .cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(market_facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per state.

    ``percentile_approx`` keeps a bounded-size quantile summary per group
    (rank error at most n / accuracy) and returns values from the data.
    """
    rev = market_facts.where(F.col("order_revenue").isNotNull())
    q = F.percentile_approx("order_revenue", [0.5, 0.9, 0.99], accuracy)
    agg = rev.groupBy(F.col("state").alias("market")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return agg.select(
        "market", "orders",
        *[F.col("_q")[i].cast("decimal(38,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


_MARKET_CTES = f"""
market AS (
    SELECT c.state AS market, {S.month('o.order_date')} AS month,
           count(DISTINCT o.order_id) AS total_orders,
           count(DISTINCT c.customer_unique_id) AS unique_customers,
           CAST(sum(r.order_revenue) AS DECIMAL(38,2)) AS total_revenue,
           {S.money_per_count('sum(r.order_revenue)', 'count(r.order_revenue)')} AS avg_order_value
    FROM stg_orders o
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN order_rev r ON o.order_id = r.order_id
    WHERE c.state IS NOT NULL
    GROUP BY 1, 2
),
closed AS (SELECT * FROM market WHERE month < (SELECT max(month) FROM market))"""

MARKET_PERFORMANCE_SQL = with_staging(_MARKET_CTES + "\nSELECT * FROM market")

CLOSED_MONTHS_SQL = with_staging(_MARKET_CTES + "\nSELECT * FROM closed")

MARKETS_BY_MONTH_REVENUE_SQL = with_staging(_MARKET_CTES + """
SELECT CAST(row_number() OVER (ORDER BY month ASC NULLS LAST, total_revenue DESC NULLS FIRST,
                                        market ASC NULLS LAST) AS INTEGER) AS position, *
FROM market
""")

OVERVIEW_KPIS_SQL = with_staging(_MARKET_CTES + f""",
k AS (
    SELECT CAST(coalesce(sum(unique_customers), 0) AS BIGINT) AS total_customers,
           min(unique_customers) AS smallest,
           {S.cents('sum(avg_order_value)')} AS s, count(avg_order_value) AS n
    FROM closed
),
q AS (SELECT *, s // nullif(n, 0) AS fl, s % nullif(n, 0) AS rem FROM k)
SELECT total_customers, CAST(total_customers - smallest AS BIGINT) AS repeat_customers,
       CAST(CAST(CASE WHEN 2 * rem > n THEN fl + 1
                      WHEN 2 * rem = n AND fl % 2 = 1 THEN fl + 1
                      ELSE fl END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_order_value
FROM q
""")

_TOP_CTES = _MARKET_CTES + """,
by_market AS (
    SELECT market, CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
           CAST(sum(total_orders) AS BIGINT) AS total_orders,
           avg(CAST(avg_order_value AS DOUBLE)) AS avg_order_value
    FROM closed GROUP BY market
)"""


def _top_sql(value: str, where: str = "") -> str:
    return with_staging(_TOP_CTES + f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY {value} DESC, market) AS INTEGER) AS rank, market, {value}
    FROM by_market {where}
) WHERE rank <= 10
""")


TOP_MARKETS_BY_REVENUE_SQL = _top_sql("total_revenue")

TOP_MARKETS_BY_ORDERS_SQL = _top_sql("total_orders")

TOP_MARKETS_BY_AOV_SQL = _top_sql("avg_order_value", "WHERE avg_order_value IS NOT NULL")

TOP_MARKET_TREND_SQL = with_staging(_TOP_CTES + """
SELECT market, month, total_revenue FROM closed
WHERE market IN (SELECT market FROM by_market ORDER BY total_revenue DESC, market LIMIT 10)
""")

RUNNING_STATE_REVENUE_SQL = with_staging(_MARKET_CTES + """
SELECT market, month, total_revenue,
       CAST(sum(coalesce(total_revenue, 0)) OVER (PARTITION BY market ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM market WHERE month IS NOT NULL
""")

MONTHLY_REVENUE_GROWTH_SQL = with_staging(_MARKET_CTES + f""",
monthly AS (
    SELECT month, CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(total_orders) AS BIGINT) AS orders
    FROM market WHERE month IS NOT NULL GROUP BY month
)
SELECT a.month, a.revenue, a.orders, b.revenue AS prev_revenue,
       {S.half_up(S.cents('a.revenue - b.revenue') + ' * 100', S.cents('b.revenue'))} AS growth_pct
FROM monthly a
LEFT JOIN monthly b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
""")

DELIVERY_PERFORMANCE_SQL = with_staging(f"""
SELECT c.state, {S.month('o.order_date')} AS month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.estimated_delivery_date IS NOT NULL
                          AND o.delivered_date <= o.estimated_delivery_date) AS on_time,
       count(*) FILTER (WHERE o.estimated_delivery_date IS NOT NULL
                          AND o.delivered_date > o.estimated_delivery_date) AS late,
       avg(CAST(o.delivered_date - o.order_date AS DOUBLE)) AS mean_days
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL AND o.delivered_date IS NOT NULL
GROUP BY 1, 2
""")

MARKET_ORDER_FACTS_SQL = with_staging("""
SELECT o.order_id, c.customer_unique_id, c.state, o.order_date, r.order_revenue
FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN order_rev r ON o.order_id = r.order_id
WHERE c.state IS NOT NULL
""")
