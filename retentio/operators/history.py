"""Order revenue and the per-person order history.

The marketplace issues a new ``customer_id`` for every order;
``customer_unique_id`` is the person. The history resolves each kept order
to its person, so repeat purchases become visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.functions import sqltext as S
from retentio.operators import staging
from retentio.operators.sequence import sequence_number
from retentio.operators.staging import with_staging


def order_revenue(raw_order_items: DataFrame) -> DataFrame:
    """Revenue per order: the sum of price plus freight over its distinct lines.

    NULL line revenues are skipped; an order whose lines are all NULL has NULL
    revenue. Lines of unknown orders are kept.
    """
    lines = staging.distinct_lines(raw_order_items)
    return lines.groupBy("order_id").agg(
        X.money(F.sum(X.item_revenue("price", "freight_value"))).alias("order_revenue")
    )


def person_lookup(customers: DataFrame) -> DataFrame:
    """customer_id -> person (``customer_unique_id``) from clean customers."""
    return customers.select("customer_id", "customer_unique_id")


def orders_with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Kept orders with their person; an order without a customer row gets NULL."""
    return orders.join(person_lookup(customers), "customer_id", "left")


def person_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Kept orders with their person, without revenue: customer_id (the person), order_id, order_date, status."""
    joined = orders_with_person(staging.clean_orders(raw_orders), staging.clean_customers(raw_customers))
    return joined.select(F.col("customer_unique_id").alias("customer_id"), "order_id", "order_date", "status")


def order_facts(raw_orders: DataFrame, raw_customers: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Kept orders with person and revenue, without a sequence number.

    Columns: customer_id (the person), order_id, order_date, status,
    order_revenue (0 when the order has no lines). Orders and line revenue
    are both clustered by ``order_id``, so their join needs no extra shuffle;
    only the customer lookup moves orders, by ``customer_id``.
    """
    orders = staging.clean_orders(raw_orders)
    revenue = order_revenue(raw_order_items)
    with_rev = orders.join(revenue, "order_id", "left")
    customers = staging.clean_customers(raw_customers)
    joined = orders_with_person(with_rev, customers)
    return joined.select(
        F.col("customer_unique_id").alias("customer_id"),
        "order_id",
        "order_date",
        "status",
        X.money(F.coalesce(F.col("order_revenue"), F.lit(0))).alias("order_revenue"),
    )


def number_orders(facts: DataFrame, person: str = "customer_id") -> DataFrame:
    """Add ``order_number``: a person's orders from 1 by date (NULL last), ties by order id.

    Balanced for huge persons: rows are bucketed by order date and the first
    two characters of the order id, which together follow the sort order.
    """
    return sequence_number(
        facts,
        keys=[person],
        buckets=[("_bd", F.col("order_date")), ("_bp", F.substring("order_id", 1, 2))],
        within_bucket=[F.col("order_id")],
        name="order_number",
    )


def customer_order_history(raw_orders: DataFrame, raw_customers: DataFrame,
                           raw_order_items: DataFrame) -> DataFrame:
    """Each kept order with its person, its sequence number and its revenue."""
    facts = order_facts(raw_orders, raw_customers, raw_order_items)
    return number_orders(facts).select(
        "customer_id", "order_id", "order_date", "status", "order_number", "order_revenue"
    )


def first_order_cohorts(facts: DataFrame) -> DataFrame:
    """Each person's cohort: the month of their first kept order (NULL person included).

    The first order by date with NULL dates last has the smallest date, so the
    cohort is the month of the person's minimum order date; a map-side
    combined ``min`` keeps a huge person cheap.
    """
    return facts.groupBy("customer_id").agg(
        X.month_start(F.min("order_date")).alias("cohort_month")
    )


ORDER_REVENUE_SQL = with_staging("""
SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS order_revenue
FROM stg_lines GROUP BY order_id
""")

CUSTOMER_ORDER_HISTORY_SQL = with_staging("SELECT * FROM history")

FIRST_ORDER_COHORTS_SQL = with_staging(f"""
SELECT customer_id, {S.month('order_date')} AS cohort_month FROM history WHERE order_number = 1
""")

RESOLVE_CUSTOMER_IDENTITY_SQL = with_staging("""
SELECT o.*, c.customer_unique_id FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
""")

ORDER_SEQUENCE_SQL = with_staging("SELECT customer_id, order_id, order_date, order_number FROM history")
