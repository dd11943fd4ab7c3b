"""What each ad channel is worth: customers it brought, and its share in orders that several channels led to."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S
from retentio.operators import staging
from retentio.operators.channels import _CHANNEL_CTES
from retentio.operators.customers import _CLV_CTES
from retentio.operators.staging import with_staging


def channel_customer_value(clv: DataFrame, acquisitions: DataFrame, channel_mart: DataFrame) -> DataFrame:
    """Per ad channel and market: customers, their value, and both set against spend and clicks.

    ``clv`` holds one row per person, ``channel_mart`` spend and clicks per
    channel and market. A person belongs to their earliest acquisition;
    persons without one, and spend that brought nobody, keep rows of their own.
    """
    source = acquisitions.groupBy("customer_unique_id").agg(F.min_by(F.struct("channel", "market"), "acquired_at").alias("source"))
    brought = (
        clv.where("customer_unique_id IS NOT NULL").join(source, "customer_unique_id", "left")
        .groupBy(F.col("source.channel").alias("_channel"), F.col("source.market").alias("_market"))
        .agg(
            F.count(F.lit(1)).alias("customers"), F.sum("is_repeat_customer").cast("bigint").alias("repeat_customers"),
            X.money(F.sum("lifetime_value")).alias("lifetime_value"),
        )
    )
    spent = channel_mart.select("channel", "market", "total_spend", "total_clicks", F.lit(True).alias("_advertised"))
    same = spent["channel"].eqNullSafe(brought["_channel"]) & spent["market"].eqNullSafe(brought["_market"])
    own = lambda name: F.when(F.col("_advertised"), F.col(name)).otherwise(F.col(f"_{name}")).alias(name)
    joined = spent.join(brought, same, "full").select(
        own("channel"), own("market"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("customers", "repeat_customers")),
        X.money(F.coalesce("lifetime_value", F.lit(0))).alias("lifetime_value"), "total_spend", "total_clicks",
    )
    exact = lambda a, b: F.try_divide(F.col(a).cast("double"), F.when(F.col(b) != 0, F.col(b).cast("double")))
    return joined.select(
        "*",
        X.ratio("total_spend", "customers").alias("acquisition_cost"),
        X.ratio("repeat_customers", "customers", scale_by=100).alias("repeat_rate_pct"),
        X.ratio("lifetime_value", "customers").alias("value_per_customer"),
        exact("customers", "total_clicks").alias("conversion_rate"),
        exact("lifetime_value", "total_spend").alias("value_to_spend"),
    )


def channel_moves(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """How often customers moved from one place to the next on their way: from, to, moves.

    Every purchase gives a path: 'start', the person's touches up to then, and
    'order'. Touches that no purchase followed give one more, which ends in
    'none'. Places are structs of a kind and, for channels, their name.

    Paths are never written out. It is enough to know for each touch how many
    purchases came at or after it: that many paths passed it. The window sees
    a person's touches only, and the join with purchases can be split where
    one person has very many.
    """
    passed = (
        touches.join(purchases, "customer_unique_id").where("purchased_at >= acquired_at")
        .groupBy("customer_unique_id", "acquired_at").agg(F.count(F.lit(1)).alias("orders"))
    )
    way = Window.partitionBy("customer_unique_id").orderBy("acquired_at")
    stops = touches.join(passed, ["customer_unique_id", "acquired_at"], "left").select(
        "channel", F.coalesce("orders", F.lit(0)).alias("orders"), "customer_unique_id", "acquired_at"
    ).select(
        "channel", "orders", F.row_number().over(way).alias("place"),
        F.lead(F.struct("channel", "orders")).over(way).alias("next"),
        (F.min("orders").over(Window.partitionBy("customer_unique_id")) == 0).cast("bigint").alias("idle"),
    )
    at = lambda kind, channel=None: F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if channel is None else channel).alias("channel"))
    here = at("channel", F.col("channel"))
    move = lambda origin, target, count: F.struct(origin.alias("origin"), target.alias("target"), count.alias("moves"))
    moves = F.array(
        F.when(F.col("place") == 1, move(at("start"), here, F.col("orders") + F.col("idle"))),
        F.when(F.col("next").isNotNull(), move(here, at("channel", F.col("next.channel")), F.col("next.orders") + F.col("idle"))),
        move(here, at("order"), F.col("orders") - F.coalesce("next.orders", F.lit(0))),
        F.when(F.col("next").isNull(), move(here, at("none"), F.col("idle"))),
    )
    return stops.select(F.inline(F.array_compact(moves))).where("moves > 0").groupBy("origin", "target").agg(F.sum("moves").alias("moves"))


def chance_of_order(moves: dict[tuple, dict[tuple, int]], removed: tuple | None = None) -> float:
    """Probability of reaching 'order' from 'start' if moves to the place ``removed`` end in 'none' instead."""
    places = [p for p in moves if p != removed]
    number = {place: i for i, place in enumerate(places)}
    stay, reach = np.eye(len(places)), np.zeros(len(places))
    for place, targets in moves.items():
        if place in number:
            total = sum(targets.values())
            for target, count in targets.items():
                if target in number:
                    stay[number[place], number[target]] -= count / total
                elif target[0] == "order":
                    reach[number[place]] += count / total
    return float(np.linalg.solve(stay, reach)[number["start", None]]) if ("start", None) in number else 0.0


def channel_attribution(raw_orders: DataFrame, customers: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Orders credited to each ad channel by how many would be lost without it.

    The ways to an order are an absorbing Markov chain over the channels. What
    reaches the driver is its table of moves, which has as many rows as pairs
    of channels.
    """
    spark = acquisitions.sparkSession
    touches = acquisitions.distinct()
    kept = staging.kept_orders(staging.current_orders(raw_orders, with_versions=False), also=("order_purchase_timestamp",))
    purchases = kept.join(customers.select("customer_id", "customer_unique_id"), "customer_id").select(
        "customer_unique_id", F.col("order_purchase_timestamp").alias("purchased_at")
    ).where("purchased_at IS NOT NULL")
    moves: dict[tuple, dict[tuple, int]] = defaultdict(dict)
    for origin, target, count in channel_moves(touches.select("customer_unique_id", "acquired_at", "channel"), purchases).collect():
        moves[tuple(origin)][tuple(target)] = count
    whole = chance_of_order(moves)
    effects = {p[1]: 1 - chance_of_order(moves, p) / whole if whole else 0.0 for p in moves if p[0] == "channel"}
    orders = sum(targets.get(("order", None), 0) for targets in moves.values())
    total = sum(effects.values())
    rows = [(channel, effect, orders * effect / total if total else 0.0) for channel, effect in effects.items()]
    credit = spark.createDataFrame(rows, "_channel string, removal_effect double, attributed_orders double")
    counts = touches.groupBy("channel").agg(F.count(F.lit(1)).alias("touches"))
    return counts.join(F.broadcast(credit), counts["channel"].eqNullSafe(credit["_channel"]), "left").select(
        "channel", "touches", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("removal_effect", "attributed_orders"))
    )


CHANNEL_CUSTOMER_VALUE_SQL = with_staging(_CHANNEL_CTES + ",\n" + _CLV_CTES.strip() + f""",
source AS (
    SELECT customer_unique_id, channel, market FROM raw_acquisitions
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY acquired_at) = 1
),
brought AS (
    SELECT s.channel, s.market, count(*) AS customers, sum(c.is_repeat_customer)::BIGINT AS repeat_customers,
           CAST(sum(c.lifetime_value) AS DECIMAL(38,2)) AS lifetime_value
    FROM clv c LEFT JOIN source s USING (customer_unique_id)
    WHERE c.customer_unique_id IS NOT NULL GROUP BY s.channel, s.market
),
both_sides AS (
    SELECT p.channel, p.market, coalesce(b.customers, 0) AS customers, coalesce(b.repeat_customers, 0) AS repeat_customers,
           coalesce(b.lifetime_value, 0) AS lifetime_value, c.total_spend, c.total_clicks
    FROM (SELECT channel, market FROM brought UNION SELECT channel, market FROM channel) p
    LEFT JOIN brought b ON b.channel IS NOT DISTINCT FROM p.channel AND b.market IS NOT DISTINCT FROM p.market
    LEFT JOIN channel c ON c.channel IS NOT DISTINCT FROM p.channel AND c.market IS NOT DISTINCT FROM p.market
)
SELECT *, {S.money_per_count('total_spend', 'customers')} AS acquisition_cost,
       {S.percent('repeat_customers', 'customers')} AS repeat_rate_pct,
       {S.money_per_count('lifetime_value', 'customers')} AS value_per_customer,
       customers / nullif(total_clicks, 0) AS conversion_rate,
       CAST(lifetime_value AS DOUBLE) / nullif(CAST(total_spend AS DOUBLE), 0) AS value_to_spend
FROM both_sides
""")


def channel_payback(facts: DataFrame, acquisitions: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Revenue so far of the customers that each channel brought in a month, against what the channel cost that month.

    One row per channel and month with customers or spend, and each number of
    months from then to the month of the latest order. Revenue is summed per
    channel, month and months since before it is accumulated, so the window
    works on a table the size of the calendar.
    """
    last_month = facts.select(X.month_start(F.max("order_date"))).scalar()
    source = acquisitions.groupBy("customer_unique_id").agg(F.min_by(F.struct("channel", "acquired_at"), "acquired_at").alias("source")).select(
        F.col("customer_unique_id").alias("customer_id"), "source.channel",
        X.month_start(X.text_to_date("source.acquired_at")).alias("spend_month"),
    )
    persons = facts.where("customer_id IS NOT NULL").select("customer_id").distinct().join(source, "customer_id")
    brought = persons.groupBy("channel", "spend_month").agg(F.count(F.lit(1)).alias("customers"))
    spent = ad_spend.where("spend_date IS NOT NULL").groupBy("channel", X.month_start("spend_date").alias("spend_month")).agg(
        F.sum("spend_amount").alias("spend")
    )
    sides = brought.select("*", F.lit(None).cast("decimal(38,2)").alias("spend")).unionByName(
        spent.select("channel", "spend_month", F.lit(None).cast("bigint").alias("customers"), X.money("spend").alias("spend"))
    )
    starts = sides.groupBy("channel", "spend_month").agg(
        F.coalesce(F.max("customers"), F.lit(0)).alias("customers"), X.money(F.coalesce(F.max("spend"), F.lit(0))).alias("spend")
    )
    months = X.month_offset(F.col("spend_month"), last_month)
    grid = starts.where(months >= 0).withColumn("months_since", F.explode(F.sequence(F.lit(0), months)))
    # Orders before the month of acquisition count from its start.
    earned = (
        facts.where("order_date IS NOT NULL").join(source, "customer_id")
        .groupBy("channel", "spend_month", F.greatest(F.lit(0), X.month_offset("spend_month", "order_date")).alias("months_since"))
        .agg(F.sum("order_revenue").alias("revenue"))
    )
    same = [grid[c].eqNullSafe(earned[c]) for c in ("channel", "spend_month", "months_since")]
    so_far = Window.partitionBy("channel", "spend_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = grid.join(earned, same, "left").select(*(grid[c] for c in grid.columns), F.coalesce("revenue", F.lit(0)).alias("revenue"))
    total = cells.withColumn("cumulative_revenue", X.money(F.sum("revenue").over(so_far)))
    return total.select(
        "channel", "spend_month", "months_since", "customers", "spend", "cumulative_revenue",
        X.ratio("cumulative_revenue", "spend", scale_by=100).alias("recovered_pct"),
    )


CHANNEL_PAYBACK_SQL = with_staging(f"""
source AS (
    SELECT customer_unique_id AS customer_id, channel, {S.month(S.parse_date('acquired_at'))} AS spend_month FROM raw_acquisitions
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY acquired_at) = 1
),
persons AS (SELECT s.* FROM source s SEMI JOIN history h ON h.customer_id = s.customer_id),
spent AS (
    SELECT channel, {S.month('spend_date')} AS spend_month, sum(spend_amount) AS spend
    FROM stg_ad_spend WHERE spend_date IS NOT NULL GROUP BY ALL
),
starts AS (SELECT channel, spend_month FROM persons UNION SELECT channel, spend_month FROM spent),
cells AS (
    SELECT p.channel, p.spend_month, unnest(generate_series(0, datediff('month', p.spend_month, (SELECT max(order_date) FROM history)))) AS n
    FROM starts p
),
sums AS (
    SELECT c.channel, c.spend_month, CAST(c.n AS INTEGER) AS months_since,
           (SELECT count(*) FROM persons p WHERE p.channel IS NOT DISTINCT FROM c.channel AND p.spend_month = c.spend_month) AS customers,
           CAST(coalesce((SELECT sum(spend) FROM spent s WHERE s.channel IS NOT DISTINCT FROM c.channel AND s.spend_month = c.spend_month), 0)
                AS DECIMAL(38,2)) AS spend,
           CAST(coalesce(sum(e.revenue), 0) AS DECIMAL(38,2)) AS cumulative_revenue
    FROM cells c
    LEFT JOIN (SELECT p.channel, p.spend_month, {S.month('h.order_date')} AS m, sum(h.order_revenue) AS revenue
               FROM history h JOIN persons p USING (customer_id) WHERE h.order_date IS NOT NULL GROUP BY ALL) e
      ON e.channel IS NOT DISTINCT FROM c.channel AND e.spend_month = c.spend_month AND datediff('month', c.spend_month, e.m) <= c.n
    GROUP BY c.channel, c.spend_month, c.n
)
SELECT *, {S.money_ratio('cumulative_revenue * 100', 'spend')} AS recovered_pct FROM sums
""")
