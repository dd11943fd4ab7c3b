"""Products, sellers and baskets of kept orders.

Popularity is skewed (a few products and one seller carry a large share of
lines), so every per-product or per-seller measure is computed with
map-side combined aggregates, first per (key, order) and then per key;
no step collects a product's or seller's lines into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S
from retentio.operators import staging
from retentio.operators.staging import with_staging


def kept_lines(raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Distinct lines of kept orders with the order's customer id and dates.

    Both sides are clustered by ``order_id``, so the join adds no shuffle.
    """
    orders = staging.clean_orders(raw_orders)
    lines = staging.clean_order_items(raw_order_items)
    return lines.join(orders, "order_id", "inner")


def product_categories(raw_products: DataFrame) -> DataFrame:
    return raw_products.select("product_id", F.col("product_category_name").alias("category"))


def product_performance(lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Per product: distinct orders, units (lines), revenue and category."""
    per_order = lines.groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_item_revenue").alias("_rev")
    )
    per_product = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").cast("bigint").alias("units"),
        X.money(F.sum("_rev")).alias("revenue"),
    )
    out = per_product.join(product_categories(raw_products), "product_id", "left")
    return out.select("product_id", "category", "orders", "units", "revenue")


def category_revenue_monthly(lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Per month and category: lines, distinct orders and revenue (NULL month and category are groups)."""
    j = lines.join(product_categories(raw_products), "product_id", "left")
    per_order = j.groupBy(
        X.month_start("order_date").alias("month"), "category", "order_id"
    ).agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_item_revenue").alias("_rev"))
    return per_order.groupBy("month", "category").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        X.money(F.sum("_rev")).alias("revenue"),
    )


def top_products_per_state(lines: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """Per customer state, the k products with most lines (then revenue, then id).

    The ranking window runs over per-(state, product) aggregates and keeps k
    rows, which Spark limits on both sides of the shuffle.
    """
    states = customers.where(F.col("state").isNotNull()).select("customer_id", "state")
    j = lines.join(states, "customer_id", "inner")
    per = j.groupBy("state", "product_id").agg(
        F.count(F.lit(1)).alias("units"),
        X.money(F.coalesce(F.sum("total_item_revenue"), F.lit(0))).alias("revenue"),
    )
    w = Window.partitionBy("state").orderBy(
        F.desc("units"), F.desc("revenue"), F.asc("product_id")
    )
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("state", "rank", "product_id", "units", "revenue")


def basket_size_distribution(raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """How many kept orders have 0, 1, 2, ... distinct lines, with their revenue."""
    orders = staging.clean_orders(raw_orders).select("order_id")
    per_order = staging.distinct_lines(raw_order_items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(X.item_revenue("price", "freight_value")).alias("_rev"),
    )
    j = orders.join(per_order, "order_id", "left")
    return j.groupBy(F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines")).agg(
        F.count(F.lit(1)).alias("orders"),
        X.money(F.sum(F.coalesce(F.col("_rev"), F.lit(0)))).alias("revenue"),
    )


def frequent_product_pairs(lines: DataFrame, min_orders: int = 3, block_size: int = 512) -> DataFrame:
    """Unordered pairs of different products bought together in at least ``min_orders`` orders.

    A pair can only be frequent if both products are, so products are first
    reduced to those in at least ``min_orders`` orders. Pairs are then made
    per order, with large baskets split into blocks of about ``block_size``
    products: each (order, block, block) combination is its own join key, so
    no task pairs more than two blocks of one basket. Ordinary baskets are a
    single block. Every unordered pair is counted exactly once per order.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    frequent = (
        baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_orders).select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("_blocks")
    )
    blocked = kept.join(sizes, "order_id").withColumn(
        "_blk", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int")
    )
    others = F.sequence(F.lit(0), F.col("_blocks") - 1)
    left = blocked.select(
        "order_id", F.col("_blk").alias("_i"), F.explode(others).alias("_j"),
        F.col("product_id").alias("_a"),
    ).where(F.col("_i") <= F.col("_j"))
    right = blocked.select(
        "order_id", F.explode(others).alias("_i"), F.col("_blk").alias("_j"),
        F.col("product_id").alias("_b"),
    ).where(F.col("_i") <= F.col("_j"))
    pairs = left.join(right, ["order_id", "_i", "_j"]).where(
        ((F.col("_i") == F.col("_j")) & (F.col("_a") < F.col("_b")))
        | ((F.col("_i") < F.col("_j")) & (F.col("_a") != F.col("_b")))
    ).select(
        F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b")
    )
    return (
        pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def seller_performance(lines: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Per seller: orders, lines, revenue, delivered orders and the late share among them."""
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("total_item_revenue").alias("_rev"),
        F.first("delivered_date").alias("_dd"),
        F.first("estimated_delivery_date").alias("_ed"),
    )
    delivered = F.col("_dd").isNotNull() & F.col("_ed").isNotNull()
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").cast("bigint").alias("lines"),
        X.money(F.sum("_rev")).alias("revenue"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(delivered & (F.col("_dd") > F.col("_ed"))).alias("_late"),
    )
    sellers = raw_sellers.select("seller_id", "seller_state")
    out = per_seller.join(sellers, "seller_id", "left")
    return out.select(
        "seller_id", "seller_state", "orders", "lines", "revenue", "delivered_orders",
        F.when(F.col("delivered_orders") > 0, F.col("_late") / F.col("delivered_orders"))
        .alias("late_share"),
    )


def seller_customer_flow(lines: DataFrame, customers: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Lines, orders and revenue from seller state to customer state (NULL is a group)."""
    j = (
        lines.join(customers.select("customer_id", "state_code"), "customer_id", "left")
        .join(raw_sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )
    per_order = j.groupBy(
        "seller_state", F.col("state_code").alias("customer_state"), "order_id"
    ).agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_item_revenue").alias("_rev"))
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        X.money(F.sum("_rev")).alias("revenue"),
    )


def approx_top_sellers(raw_order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all distinct order lines.

    Line counts per seller are combined on the map side, so the shuffle
    carries one partial count per seller and partition; at most
    1 / min_share sellers can qualify. The counts are exact, which is within
    any approximation tolerance.
    """
    lines = staging.distinct_lines(raw_order_items)
    per = lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = lines.select(F.count(F.lit(1))).scalar()
    return per.where(F.col("lines_estimate") >= F.lit(min_share) * total)


_LINES_CTE = """
kept AS (
    SELECT l.*, o.customer_id, o.status, o.order_date, o.delivered_date, o.estimated_delivery_date
    FROM stg_order_items l JOIN stg_orders o ON l.order_id = o.order_id
),
cats AS (SELECT product_id, product_category_name AS category FROM raw_products)"""

PRODUCT_PERFORMANCE_SQL = with_staging(_LINES_CTE + """
SELECT k.product_id, c.category, count(DISTINCT k.order_id) AS orders, count(*) AS units,
       CAST(sum(k.total_item_revenue) AS DECIMAL(38,2)) AS revenue
FROM kept k LEFT JOIN cats c ON k.product_id = c.product_id
GROUP BY k.product_id, c.category
""")

CATEGORY_REVENUE_MONTHLY_SQL = with_staging(_LINES_CTE + f"""
SELECT {S.month('k.order_date')} AS month, c.category, count(*) AS lines,
       count(DISTINCT k.order_id) AS orders, CAST(sum(k.total_item_revenue) AS DECIMAL(38,2)) AS revenue
FROM kept k LEFT JOIN cats c ON k.product_id = c.product_id
GROUP BY 1, 2
""")

TOP_PRODUCTS_PER_STATE_SQL = with_staging(_LINES_CTE + """,
per AS (
    SELECT s.state, k.product_id, count(*) AS units,
           CAST(coalesce(sum(k.total_item_revenue), 0) AS DECIMAL(38,2)) AS revenue
    FROM kept k JOIN stg_customers s ON k.customer_id = s.customer_id
    WHERE s.state IS NOT NULL
    GROUP BY 1, 2
)
SELECT state, rank, product_id, units, revenue FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY state
                   ORDER BY units DESC, revenue DESC, product_id) AS INTEGER) AS rank
    FROM per
) WHERE rank <= 3
""")

BASKET_SIZE_DISTRIBUTION_SQL = with_staging("""
per AS (SELECT order_id, count(*) AS n FROM stg_lines GROUP BY order_id)
SELECT CAST(coalesce(p.n, 0) AS BIGINT) AS lines, count(*) AS orders,
       CAST(sum(h.order_revenue) AS DECIMAL(38,2)) AS revenue
FROM history h LEFT JOIN per p ON h.order_id = p.order_id
GROUP BY 1
""")

FREQUENT_PRODUCT_PAIRS_SQL = with_staging(_LINES_CTE + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM kept)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
""")

SELLER_PERFORMANCE_SQL = with_staging(_LINES_CTE + """,
per_order AS (
    SELECT seller_id, order_id, count(*) AS n, sum(total_item_revenue) AS rev,
           any_value(delivered_date) AS dd, any_value(estimated_delivery_date) AS ed
    FROM kept GROUP BY seller_id, order_id
)
SELECT p.seller_id, s.seller_state, count(*) AS orders, CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(rev) AS DECIMAL(38,2)) AS revenue,
       count(*) FILTER (WHERE dd IS NOT NULL AND ed IS NOT NULL) AS delivered_orders,
       count(*) FILTER (WHERE dd IS NOT NULL AND ed IS NOT NULL AND dd > ed)
         / nullif(count(*) FILTER (WHERE dd IS NOT NULL AND ed IS NOT NULL), 0) AS late_share
FROM per_order p LEFT JOIN raw_sellers s ON p.seller_id = s.seller_id
GROUP BY p.seller_id, s.seller_state
""")

SELLER_CUSTOMER_FLOW_SQL = with_staging(_LINES_CTE + """
SELECT s.seller_state, c.state_code AS customer_state, count(*) AS lines,
       count(DISTINCT k.order_id) AS orders, CAST(sum(k.total_item_revenue) AS DECIMAL(38,2)) AS revenue
FROM kept k
LEFT JOIN stg_customers c ON k.customer_id = c.customer_id
LEFT JOIN raw_sellers s ON k.seller_id = s.seller_id
GROUP BY 1, 2
""")


def category_repeat_rate(facts: DataFrame, raw_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: buyers, and those who bought it again with another order.

    Lines shrink to distinct order-category pairs before persons are joined.
    Unknown products and products without a category are left out.
    """
    categories = products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", F.col("product_category_name").alias("category")
    )
    bought = raw_order_items.select("order_id", "product_id").join(categories, "product_id").select("order_id", "category").distinct()
    persons = facts.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    orders = bought.join(persons, "order_id").groupBy("category", "customer_id").agg(F.count("order_id").alias("orders"))
    rates = orders.groupBy("category").agg(F.count("*").alias("buyers"), F.count_if(F.col("orders") > 1).alias("repeat_buyers"))
    return rates.withColumn("repeat_rate_pct", X.ratio("repeat_buyers", "buyers", scale_by=100))


CATEGORY_REPEAT_RATE_SQL = with_staging("""
orders_of AS (
    SELECT p.product_category_name AS category, h.customer_id, count(DISTINCT h.order_id) AS orders
    FROM history h JOIN raw_order_items i ON i.order_id = h.order_id JOIN raw_products p ON p.product_id = i.product_id
    WHERE h.customer_id IS NOT NULL AND p.product_category_name IS NOT NULL
    GROUP BY ALL
)
SELECT category, count(*) AS buyers, count(*) FILTER (orders > 1) AS repeat_buyers,
       CAST(round(count(*) FILTER (orders > 1) * 100.0 / count(*), 2) AS DECIMAL(38,2)) AS repeat_rate_pct
FROM orders_of GROUP BY category
""")
