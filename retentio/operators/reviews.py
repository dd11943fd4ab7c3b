"""Reviews: one clean review per order, repeated texts and scores by delay or category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.operators import staging
from retentio.operators.staging import with_staging

REVIEW_COLUMNS = (
    "order_id", "review_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
)


def review_dedup(raw_order_reviews: DataFrame) -> DataFrame:
    """One review per order: the latest answered one (text order), ties by review id.

    ``shared_review_id`` marks review ids that also appear on another order.
    """
    w = Window.partitionBy("order_id").orderBy(
        F.desc_nulls_last("review_answer_timestamp"), F.asc("review_id")
    )
    best = (
        raw_order_reviews.select(*REVIEW_COLUMNS)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    shared = raw_order_reviews.groupBy("review_id").agg(
        (F.count_distinct("order_id") > 1).alias("shared_review_id")
    )
    return best.join(shared, "review_id", "left").select(*REVIEW_COLUMNS, "shared_review_id")


def duplicate_review_texts(raw_order_reviews: DataFrame) -> DataFrame:
    """Comment texts (case and outer blanks ignored) written on at least two orders."""
    t = raw_order_reviews.select(
        X.normalized_text("review_comment_message").alias("text"), "order_id"
    ).where(F.col("text").isNotNull() & (F.col("text") != ""))
    return (
        t.groupBy("text").agg(F.count_distinct("order_id").alias("orders"))
        .where(F.col("orders") >= 2)
    )


def review_score_by_delay(raw_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per day of delay against the promised date: orders, mean score, share of scores <= 2."""
    orders = staging.clean_orders(raw_orders).where(
        F.col("delivered_date").isNotNull() & F.col("estimated_delivery_date").isNotNull()
    )
    j = orders.join(reviews.select("order_id", "review_score"), "order_id", "inner")
    return j.groupBy(
        F.date_diff("delivered_date", "estimated_delivery_date").cast("int").alias("delay_days")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
    )


def review_summary_by_category(reviews: DataFrame, raw_order_items: DataFrame,
                               raw_products: DataFrame) -> DataFrame:
    """Per product category of an order's lines: reviews, mean score, share of low scores."""
    cats = raw_products.select("product_id", F.col("product_category_name").alias("category"))
    order_cats = (
        staging.distinct_lines(raw_order_items).select("order_id", "product_id")
        .join(cats, "product_id", "left").select("order_id", "category").distinct()
    )
    j = reviews.select("order_id", "review_score").join(order_cats, "order_id", "inner")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
    )


def seller_review_scores(reviews: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Per seller: reviews of orders they shipped lines for, mean score and share of scores <= 2.

    An order with lines from several sellers counts once for each of them.
    """
    order_sellers = staging.distinct_lines(raw_order_items).select("order_id", "seller_id").distinct()
    j = reviews.select("order_id", "review_score").join(order_sellers, "order_id", "inner")
    return j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
    )


_DEDUP_CTE = """
rev AS (
    SELECT DISTINCT order_id, review_id, review_score, review_comment_title, review_comment_message,
           review_creation_date, review_answer_timestamp
    FROM raw_order_reviews
),
best AS (
    SELECT * FROM rev
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY review_answer_timestamp DESC NULLS LAST, review_id) = 1
),
shared AS (
    SELECT review_id, count(DISTINCT order_id) > 1 AS shared_review_id
    FROM raw_order_reviews GROUP BY review_id
),
dedup AS (SELECT b.*, s.shared_review_id FROM best b LEFT JOIN shared s ON b.review_id = s.review_id)"""

REVIEW_DEDUP_SQL = with_staging(_DEDUP_CTE + "\nSELECT * FROM dedup")

DUPLICATE_REVIEW_TEXTS_SQL = """
WITH t AS (
    SELECT lower(trim(regexp_replace(review_comment_message, '\\s+', ' ', 'g'))) AS text, order_id
    FROM raw_order_reviews
)
SELECT text, count(DISTINCT order_id) AS orders FROM t
WHERE text IS NOT NULL AND text <> ''
GROUP BY text HAVING count(DISTINCT order_id) >= 2
"""

REVIEW_SCORE_BY_DELAY_SQL = with_staging(_DEDUP_CTE + """
SELECT CAST(o.delivered_date - o.estimated_delivery_date AS INTEGER) AS delay_days, count(*) AS orders,
       avg(CAST(d.review_score AS DOUBLE)) AS mean_score,
       avg(CASE WHEN d.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM stg_orders o JOIN dedup d ON o.order_id = d.order_id
WHERE o.delivered_date IS NOT NULL AND o.estimated_delivery_date IS NOT NULL
GROUP BY 1
""")

REVIEW_SUMMARY_BY_CATEGORY_SQL = with_staging(_DEDUP_CTE + """,
oc AS (
    SELECT DISTINCT l.order_id, p.product_category_name AS category
    FROM stg_lines l LEFT JOIN raw_products p ON l.product_id = p.product_id
)
SELECT oc.category, count(*) AS reviews, avg(CAST(d.review_score AS DOUBLE)) AS mean_score,
       avg(CASE WHEN d.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM dedup d JOIN oc ON d.order_id = oc.order_id
GROUP BY oc.category
""")

SELLER_REVIEW_SCORES_SQL = with_staging(_DEDUP_CTE + """,
os AS (SELECT DISTINCT order_id, seller_id FROM stg_lines)
SELECT os.seller_id, count(*) AS reviews, avg(CAST(d.review_score AS DOUBLE)) AS mean_score,
       avg(CASE WHEN d.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM dedup d JOIN os ON d.order_id = os.order_id
GROUP BY os.seller_id
""")
