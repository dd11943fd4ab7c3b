"""Staging: typed, renamed and de-duplicated views of the raw tables.

Each function takes raw DataFrames and returns a lazy DataFrame. The order
side is de-duplicated here once, so every mart downstream sees one row per
customer id, order id and order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "ingested_at",
)


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per distinct customer row, renamed, with the full state name.

    Identical re-sent rows collapse in a hash aggregate that de-duplicates on
    the map side, so even a mass of copies of one row never reaches one task.
    """
    c = raw_customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state",
    ).distinct()
    return c.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state_code"),
        X.state_name("customer_state").alias("state"),
    )


def current_orders(raw_orders: DataFrame, with_versions: bool = True) -> DataFrame:
    """Latest loaded version of every order, canceled ones included.

    ``row_number() = 1`` per ``order_id`` by ``ingested_at`` descending: Spark
    plans it with a partial ``WindowGroupLimit`` before the shuffle, so only
    each partition's latest version of an order travels. ``versions`` counts
    distinct load times (rows equal in order id and load time are copies).
    """
    latest_first = Window.partitionBy("order_id").orderBy(F.desc("ingested_at"))
    if not with_versions:
        ranked = raw_orders.withColumn("_rn", F.row_number().over(latest_first))
        return ranked.where(F.col("_rn") == 1).select(*ORDER_COLUMNS)
    ranked = raw_orders.select(
        *ORDER_COLUMNS,
        F.row_number().over(latest_first).alias("_rn"),
        F.dense_rank().over(latest_first).alias("_dr"),
    )
    counted = ranked.withColumn("versions", F.max("_dr").over(Window.partitionBy("order_id")))
    return counted.where(F.col("_rn") == 1).select(*ORDER_COLUMNS, F.col("versions").cast("bigint"))


def kept_orders(current: DataFrame, excluded=("canceled",), also=()) -> DataFrame:
    """Current order versions without canceled ones, timestamps cut to dates.

    ``status != 'canceled'`` also drops a NULL status; other spellings such as
    ``CANCELED`` are kept, since matching is exact. Columns named in ``also``
    come along unchanged.
    """
    return current.where(~F.col("order_status").isin(*excluded)).select(
        "order_id",
        "customer_id",
        F.col("order_status").alias("status"),
        X.text_to_date("order_purchase_timestamp").alias("order_date"),
        X.text_to_date("order_delivered_customer_date").alias("delivered_date"),
        X.text_to_date("order_estimated_delivery_date").alias("estimated_delivery_date"),
        *also,
    )


def clean_orders(raw_orders: DataFrame, excluded=("canceled",)) -> DataFrame:
    """The current version of every order, canceled ones dropped, dates parsed."""
    return kept_orders(current_orders(raw_orders, with_versions=False), excluded)


def distinct_lines(raw_order_items: DataFrame) -> DataFrame:
    """Order lines with identical re-sent copies removed.

    The de-duplication is a hash aggregate that also runs on the map side, so
    copies collapse before any shuffle, however many there are of one line.
    """
    cols = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
    return raw_order_items.select(*cols).distinct()


def clean_order_items(raw_order_items: DataFrame) -> DataFrame:
    """One row per order line; item revenue is price plus freight (NULL if either is)."""
    return distinct_lines(raw_order_items).select(
        "order_id",
        F.col("order_item_id").alias("item_sequence"),
        "product_id",
        "seller_id",
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("shipping_cost"),
        X.item_revenue("price", "freight_value").alias("total_item_revenue"),
    )


def clean_payments(raw_order_payments: DataFrame) -> DataFrame:
    """Payments with four columns kept and two renamed; nothing filtered."""
    return raw_order_payments.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        F.col("payment_installments").alias("installments"),
        F.col("payment_value").alias("payment_amount"),
    )


def clean_ad_spend(raw_ad_spend: DataFrame) -> DataFrame:
    """Daily ad spend with a parsed date and cost per click; repeats kept."""
    return raw_ad_spend.select(
        X.iso_date("date").alias("spend_date"),
        "channel",
        "market",
        "spend_amount",
        "impressions",
        "clicks",
        X.ratio("spend_amount", "clicks").alias("cost_per_click"),
    )


# Expected-result SQL (DuckDB) for the staging models, shared as CTEs by the
# expected-result queries of every job built on them.
STAGING_SQL = f"""
stg_customers AS (
    SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code,
           customer_city AS city, customer_state AS state_code,
           {S.state_case('customer_state')} AS state
    FROM raw_customers
),
cur_orders AS (
    SELECT * FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
stg_orders AS (
    SELECT order_id, customer_id, order_status AS status,
           {S.parse_date('order_purchase_timestamp')} AS order_date,
           {S.parse_date('order_delivered_customer_date')} AS delivered_date,
           {S.parse_date('order_estimated_delivery_date')} AS estimated_delivery_date
    FROM cur_orders
    WHERE order_status <> 'canceled'
),
stg_lines AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value
    FROM raw_order_items
),
stg_order_items AS (
    SELECT order_id, order_item_id AS item_sequence, product_id, seller_id,
           price AS item_price, freight_value AS shipping_cost,
           price + freight_value AS total_item_revenue
    FROM stg_lines
),
order_rev AS (
    SELECT order_id, CAST(sum(total_item_revenue) AS DECIMAL(38,2)) AS order_revenue
    FROM stg_order_items GROUP BY order_id
),
history AS (
    SELECT c.customer_unique_id AS customer_id, o.order_id, o.order_date, o.status,
           CAST(row_number() OVER (PARTITION BY c.customer_unique_id
                                   ORDER BY o.order_date ASC NULLS LAST, o.order_id) AS INTEGER)
               AS order_number,
           CAST(coalesce(r.order_revenue, 0) AS DECIMAL(38,2)) AS order_revenue
    FROM stg_orders o
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN order_rev r ON o.order_id = r.order_id
),
stg_ad_spend AS (
    SELECT CASE WHEN length(date) = 10 THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END
               AS spend_date,
           channel, market, spend_amount, impressions, clicks,
           {S.money_per_count('spend_amount', 'clicks')} AS cost_per_click
    FROM raw_ad_spend
)"""


def with_staging(select: str) -> str:
    """A full expected-result query: the staging CTEs followed by more CTEs or a SELECT."""
    select = select.strip()
    if select.upper().startswith("SELECT"):
        return f"WITH {STAGING_SQL}\n{select}"
    return f"WITH {STAGING_SQL},\n{select}"


CLEAN_CUSTOMERS_SQL = with_staging("SELECT * FROM stg_customers")

CLEAN_ORDERS_SQL = with_staging("SELECT * FROM stg_orders")

CURRENT_ORDERS_SQL = with_staging("""
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, o.ingested_at, v.versions
FROM cur_orders o
JOIN (SELECT order_id, count(DISTINCT ingested_at) AS versions FROM raw_orders GROUP BY order_id) v
  ON o.order_id = v.order_id
""")

CLEAN_ORDER_ITEMS_SQL = with_staging("SELECT * FROM stg_order_items")

CLEAN_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments AS installments,
       payment_value AS payment_amount
FROM raw_order_payments
"""

CLEAN_AD_SPEND_SQL = with_staging("SELECT * FROM stg_ad_spend")


# Spark SQL of the five staging views over a raw database. Views store this
# text and resolve the raw tables at query time, so a reload of the raw
# tables shows through without rebuilding the views.
_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?$"


def _view_date(column: str) -> str:
    return (f"CASE WHEN {column} RLIKE '{_TS_PATTERN}' "
            f"THEN try_cast(substring({column}, 1, 10) AS DATE) END")


STAGING_VIEWS: dict[str, str] = {
    "stg_customers": """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code, customer_city AS city,
       customer_state AS state_code, {state} AS state
FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
                      customer_state FROM {raw}.raw_customers)""",
    "stg_orders": f"""
SELECT order_id, customer_id, order_status AS status,
       {_view_date('order_purchase_timestamp')} AS order_date,
       {_view_date('order_delivered_customer_date')} AS delivered_date,
       {_view_date('order_estimated_delivery_date')} AS estimated_delivery_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS _rn
      FROM {{raw}}.raw_orders)
WHERE _rn = 1 AND order_status <> 'canceled'""",
    "stg_order_items": """
SELECT order_id, order_item_id AS item_sequence, product_id, seller_id, price AS item_price,
       freight_value AS shipping_cost, price + freight_value AS total_item_revenue
FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value
      FROM {raw}.raw_order_items)""",
    "stg_order_payments": """
SELECT order_id, payment_sequential, payment_type, payment_installments AS installments,
       payment_value AS payment_amount
FROM {raw}.raw_order_payments""",
    "stg_ad_spend": """
SELECT CASE WHEN date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_cast(date AS DATE) END
           AS spend_date,
       channel, market, spend_amount, impressions, clicks,
       CAST(round(CASE WHEN clicks <> 0
                       THEN try_divide(CAST(spend_amount AS DECIMAL(28,2)), clicks) END, 2)
            AS DECIMAL(38,2)) AS cost_per_click
FROM {raw}.raw_ad_spend""",
}


def staging_view_sql(name: str, raw_database: str) -> str:
    sql = STAGING_VIEWS[name].replace("{raw}", f"`{raw_database}`")
    return sql.replace("{state}", S.state_case("customer_state"))
