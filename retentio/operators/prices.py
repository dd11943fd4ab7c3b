"""How the price of each product moved from one sale to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S
from retentio.operators import staging
from retentio.operators.staging import with_staging


def priced_sales(raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Lines with a price of kept orders with a date: order_id, item_sequence, product_id, item_price, sold_at, sold_on."""
    orders = staging.kept_orders(staging.current_orders(raw_orders, with_versions=False), also=("order_purchase_timestamp",))
    dated = orders.where("order_date IS NOT NULL").select(
        "order_id", F.col("order_purchase_timestamp").alias("sold_at"), F.col("order_date").alias("sold_on")
    )
    lines = staging.clean_order_items(raw_order_items).where("item_price IS NOT NULL")
    return lines.select("order_id", "item_sequence", "product_id", "item_price").join(dated, "order_id")


def product_price_changes(sales: DataFrame) -> DataFrame:
    """Each sale with the price of the product's latest earlier sale, and the change in percent.

    Of several sales at that earlier time the one with the greatest order id,
    then line number, counts. Popular products would fill a task if all their
    sales were sorted at once, so a product's sales are compared within a day.
    The first ones of a day look at the last price of the day before, taken
    from a table with one row for each product and day.
    """
    moments = sales.groupBy("product_id", "sold_on", "sold_at").agg(
        F.max(F.struct("order_id", "item_sequence", "item_price"))["item_price"].alias("price")
    )
    closing = moments.groupBy("product_id", "sold_on").agg(F.max_by("price", "sold_at").alias("close")).select(
        "product_id", "sold_on", F.lag("close").over(Window.partitionBy("product_id").orderBy("sold_on")).alias("opened_at")
    )
    within = Window.partitionBy("product_id", "sold_on").orderBy("sold_at")
    earlier = moments.withColumn("before", F.lag("price").over(within)).join(closing, ["product_id", "sold_on"]).select(
        "product_id", "sold_on", "sold_at", F.coalesce("before", "opened_at").alias("previous_price")
    )
    change = X.ratio(F.col("item_price") - F.col("previous_price"), "previous_price", scale_by=100)
    return sales.join(earlier, ["product_id", "sold_on", "sold_at"]).select(
        "order_id", "item_sequence", "product_id", "item_price", "previous_price", change.alias("change_pct")
    )


PRODUCT_PRICE_CHANGES_SQL = with_staging(f"""
sales AS (
    SELECT i.order_id, i.item_sequence, i.product_id, i.item_price, c.order_purchase_timestamp AS sold_at
    FROM stg_order_items i JOIN stg_orders o USING (order_id) JOIN cur_orders c USING (order_id)
    WHERE i.item_price IS NOT NULL AND o.order_date IS NOT NULL
),
moments AS (
    SELECT product_id, sold_at, lag(item_price) OVER (PARTITION BY product_id ORDER BY sold_at) AS previous_price
    FROM (SELECT * FROM sales QUALIFY row_number() OVER (PARTITION BY product_id, sold_at
                                                         ORDER BY order_id DESC, item_sequence DESC) = 1)
)
SELECT order_id, item_sequence, product_id, item_price, previous_price,
       {S.money_ratio('(item_price - previous_price) * 100', 'previous_price')} AS change_pct
FROM sales JOIN moments USING (product_id, sold_at)
""")
