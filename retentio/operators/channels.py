"""Ad channels: modelled revenue, return on spend and the channel reports.

The ad-spend side is keyed by day, channel and ad market (US, EU, UK,
APAC); it is never joined to the order side, so revenue here is modelled
from spend with a fixed factor per channel, not attributed from orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S
from retentio.operators.retention import positioned
from retentio.operators.staging import with_staging

AD_MARKETS = ("US", "EU", "UK", "APAC")


def channel_daily_performance(ad_spend: DataFrame, factors: dict[str, str] | None = None) -> DataFrame:
    """Per staged ad-spend row: measures renamed, modelled revenue, ``total_orders`` 0.

    Revenue is spend times the channel factor, rounded per row; unknown
    channels (any case other than the listed names) use the default factor.
    """
    return ad_spend.select(
        "spend_date",
        "channel",
        "market",
        F.col("spend_amount").alias("total_spend"),
        F.col("impressions").alias("total_impressions"),
        F.col("clicks").alias("total_clicks"),
        "cost_per_click",
        X.modelled_revenue("channel", "spend_amount", factors).alias("total_revenue"),
        F.lit(0).cast("int").alias("total_orders"),
    )


def channel_return_on_spend(daily: DataFrame) -> DataFrame:
    """Per channel and ad market: sums, return on spend and spend per click.

    ``cost_per_order`` keeps the mart's name but is spend per *click*; both
    ratios are ratios of sums, NULL for a zero or NULL denominator.
    """
    agg = daily.groupBy("channel", "market").agg(
        X.money(F.sum("total_spend")).alias("total_spend"),
        F.sum("total_clicks").cast("bigint").alias("total_clicks"),
        F.sum("total_impressions").cast("bigint").alias("total_impressions"),
        X.money(F.sum("total_revenue")).alias("total_revenue"),
    )
    return agg.select(
        "channel", "market", "total_spend", "total_clicks", "total_impressions", "total_revenue",
        X.ratio("total_revenue", "total_spend").alias("overall_roas"),
        X.ratio("total_spend", "total_clicks").alias("cost_per_order"),
    )


def channel_click_through(channel_mart: DataFrame) -> DataFrame:
    """Click-through rate in percent from summed clicks and impressions."""
    return channel_mart.select(
        "channel", "market", "total_clicks", "total_impressions",
        X.ratio(F.col("total_clicks").cast("decimal(20,0)"), "total_impressions",
                scale_by=100).alias("ctr_pct"),
    )


def channels_by_roas(channel_mart: DataFrame) -> DataFrame:
    """Channel rows numbered by return on spend (NULL first), channel, market."""
    return positioned(
        channel_mart,
        [F.desc_nulls_first("overall_roas"), F.asc_nulls_last("channel"), F.asc_nulls_last("market")],
    )


def channel_market_filter(channel_mart: DataFrame, market: str | None = None) -> DataFrame:
    """Channel rows for one ad market (exact match), or all rows when ``market`` is None."""
    out = channel_mart.select(
        "channel", "market", "total_spend", "total_revenue", "overall_roas", "cost_per_order"
    )
    return out if market is None else out.where(F.col("market") == F.lit(market))


def channel_mean_roas(channel_mart: DataFrame) -> DataFrame:
    """Per non-NULL channel, the unweighted mean of return on spend over markets."""
    return channel_mart.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.avg(F.col("overall_roas").cast("double")).alias("mean_roas")
    )


def channel_mean_cost(channel_mart: DataFrame) -> DataFrame:
    """Per non-NULL channel, the unweighted mean of spend per click over markets."""
    return channel_mart.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.avg(F.col("cost_per_order").cast("double")).alias("mean_cost_per_order")
    )


def distinct_markets(channel_mart: DataFrame) -> DataFrame:
    """The ad markets present, as written."""
    return channel_mart.select("market").distinct()


def ad_calendar_grid(ad_spend: DataFrame, start: str = "2021-01-01", days: int = 1095,
                     channels=("paid_social", "organic", "referral", "tiktok", "email"),
                     markets=AD_MARKETS) -> DataFrame:
    """The full day x channel x market grid with supplied spend laid on it.

    The grid is generated from the parameters (its size is days x channels x
    markets, known up front), spend is summed per cell, and cells without
    rows become 0. Rows outside the grid are left out by the left join.
    """
    first = date.fromisoformat(start)
    cal = ad_spend.sparkSession.range(days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("spend_date")
    )
    dims = F.array(*[
        F.struct(F.lit(c).alias("channel"), F.lit(m).alias("market")) for c in channels for m in markets
    ])
    grid = cal.select("spend_date", F.explode(dims).alias("_cell")).select(
        "spend_date", "_cell.channel", "_cell.market"
    )
    cells = ad_spend.groupBy("spend_date", "channel", "market").agg(
        F.sum(F.coalesce(F.col("spend_amount"), F.lit(0))).alias("spend_amount"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    )
    out = grid.join(cells, ["spend_date", "channel", "market"], "left")
    return out.select(
        "spend_date", "channel", "market",
        X.money(F.coalesce(F.col("spend_amount"), F.lit(0))).alias("spend_amount"),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
    )


def _factor_case(column: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in X.CHANNEL_FACTORS.items())
    return f"(CASE {column} {whens} ELSE {X.DEFAULT_CHANNEL_FACTOR} END)"


_CHANNEL_CTES = f"""
daily AS (
    SELECT spend_date, channel, market, spend_amount AS total_spend,
           impressions AS total_impressions, clicks AS total_clicks, cost_per_click,
           CAST(round(spend_amount * {_factor_case('channel')}, 2) AS DECIMAL(38,2)) AS total_revenue,
           CAST(0 AS INTEGER) AS total_orders
    FROM stg_ad_spend
),
channel AS (
    SELECT channel, market, CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_spend,
           CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
           CAST(sum(total_impressions) AS BIGINT) AS total_impressions,
           CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
           {S.money_ratio('sum(total_revenue)', 'sum(total_spend)')} AS overall_roas,
           {S.money_per_count('sum(total_spend)', 'sum(total_clicks)')} AS cost_per_order
    FROM daily GROUP BY channel, market
)"""

CHANNEL_DAILY_PERFORMANCE_SQL = with_staging(_CHANNEL_CTES + "\nSELECT * FROM daily")

CHANNEL_RETURN_ON_SPEND_SQL = with_staging(_CHANNEL_CTES + "\nSELECT * FROM channel")

CHANNEL_CLICK_THROUGH_SQL = with_staging(_CHANNEL_CTES + f"""
SELECT channel, market, total_clicks, total_impressions,
       {S.percent('total_clicks', 'total_impressions')} AS ctr_pct
FROM channel
""")

CHANNELS_BY_ROAS_SQL = with_staging(_CHANNEL_CTES + """
SELECT CAST(row_number() OVER (ORDER BY overall_roas DESC NULLS FIRST, channel ASC NULLS LAST,
                                        market ASC NULLS LAST) AS INTEGER) AS position, *
FROM channel
""")

CHANNEL_MARKET_FILTER_SQL = with_staging(_CHANNEL_CTES + """
SELECT channel, market, total_spend, total_revenue, overall_roas, cost_per_order FROM channel
""")

CHANNEL_MEAN_ROAS_SQL = with_staging(_CHANNEL_CTES + """
SELECT channel, avg(CAST(overall_roas AS DOUBLE)) AS mean_roas
FROM channel WHERE channel IS NOT NULL GROUP BY channel
""")

CHANNEL_MEAN_COST_SQL = with_staging(_CHANNEL_CTES + """
SELECT channel, avg(CAST(cost_per_order AS DOUBLE)) AS mean_cost_per_order
FROM channel WHERE channel IS NOT NULL GROUP BY channel
""")

DISTINCT_MARKETS_SQL = with_staging(_CHANNEL_CTES + "\nSELECT DISTINCT market FROM channel")

AD_CALENDAR_GRID_SQL = with_staging("""
days AS (
    SELECT CAST(d AS DATE) AS spend_date
    FROM generate_series(DATE '2021-01-01', DATE '2021-01-01' + INTERVAL 1094 DAY, INTERVAL 1 DAY) t(d)
),
dims AS (
    SELECT * FROM (VALUES ('paid_social'), ('organic'), ('referral'), ('tiktok'), ('email')) c(channel),
                  (VALUES ('US'), ('EU'), ('UK'), ('APAC')) m(market)
),
cells AS (
    SELECT spend_date, channel, market, sum(coalesce(spend_amount, 0)) AS spend_amount,
           sum(impressions) AS impressions, sum(clicks) AS clicks
    FROM stg_ad_spend GROUP BY ALL
)
SELECT d.spend_date, m.channel, m.market,
       CAST(coalesce(c.spend_amount, 0) AS DECIMAL(38,2)) AS spend_amount,
       CAST(coalesce(c.impressions, 0) AS BIGINT) AS impressions,
       CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks
FROM days d CROSS JOIN dims m
LEFT JOIN cells c ON c.spend_date = d.spend_date AND c.channel = m.channel AND c.market = m.market
""")
