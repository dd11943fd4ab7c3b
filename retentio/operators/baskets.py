"""Products that are bought together in sets of any size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.sequence import materialize
from retentio.operators.staging import with_staging


def cross_sell_rules(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Which product to suggest to buyers of certain others: given, suggestion, orders, confidence, lift.

    ``lines`` has order_id and product_id. Every set of products that
    ``min_orders`` baskets contain gives one row for each of its products as
    the suggestion. Sets are mined by parallel FP-growth, which deals the
    baskets out by their frequent products instead of pairing products.
    """
    baskets = materialize(lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    orders = baskets.count()
    if not orders:
        return lines.sparkSession.createDataFrame([], "given array<string>, suggestion string, orders bigint, confidence double, lift double")
    # Half an order less, so that rounding can't exclude sets at the limit.
    model = FPGrowth(itemsCol="items", minSupport=max(0.0, (min_orders - 0.5) / orders)).fit(baskets)
    sets = materialize(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"))
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("orders"), F.explode("items").alias("suggestion"))
    rules = rules.select(F.array_remove("items", F.col("suggestion")).alias("given"), "suggestion", "orders")
    held = sets.select(F.col("items").alias("given"), F.col("freq").alias("given_orders"))
    alone = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("suggestion"), F.col("freq").alias("suggestion_orders"))
    confidence = F.col("orders") / F.col("given_orders")
    return rules.join(held, "given").join(alone, "suggestion").select(
        "given", "suggestion", "orders", confidence.alias("confidence"),
        (confidence / (F.col("suggestion_orders") / F.lit(orders))).alias("lift"),
    )


#: Sets of up to four products; larger ones need more of the same joins.
CROSS_SELL_RULES_SQL = with_staging("""
lines AS (SELECT DISTINCT order_id, product_id AS p FROM stg_order_items JOIN stg_orders USING (order_id)),
sets AS (
    SELECT [a.p] AS items, count(*) AS n FROM lines a GROUP BY ALL HAVING n >= 3
    UNION ALL
    SELECT [a.p, b.p], count(*) AS n FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.p < b.p GROUP BY ALL HAVING n >= 3
    UNION ALL
    SELECT [a.p, b.p, c.p], count(*) AS n FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.p < b.p
    JOIN lines c ON a.order_id = c.order_id AND b.p < c.p GROUP BY ALL HAVING n >= 3
    UNION ALL
    SELECT [a.p, b.p, c.p, d.p], count(*) AS n FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.p < b.p
    JOIN lines c ON a.order_id = c.order_id AND b.p < c.p JOIN lines d ON a.order_id = d.order_id AND c.p < d.p GROUP BY ALL HAVING n >= 3
),
rules AS (
    SELECT list_filter(items, lambda x: x <> suggestion) AS given, suggestion, n AS orders
    FROM (SELECT *, unnest(items) AS suggestion FROM sets WHERE len(items) > 1)
)
SELECT r.given, r.suggestion, r.orders, r.orders / g.n AS confidence,
       r.orders / g.n / (s.n / (SELECT count(DISTINCT order_id) FROM lines)) AS lift
FROM rules r JOIN sets g ON g.items = r.given JOIN sets s ON s.items = [r.suggestion]
""")
