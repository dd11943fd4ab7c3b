"""Runnable jobs over a folder of raw export tables.

Every function here takes ``(spark, folder)``, reads the raw tables it needs
from ``{folder}/{table}.parquet`` with declared schemas, composes the
operators and returns a lazy DataFrame. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import (
    attribution, audiences, baskets, channels, customers, forecast, geo, history, markets, payments, prices, products,
    quality, restatement, retention, returns, reviews, staging,
)
from retentio.plans import publishing
from retentio.sources import export
from retentio.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


# ---- staging -------------------------------------------------------------

def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct customer row, renamed, with the full state name."""
    return staging.clean_customers(_raw(spark, folder).customers)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every order, canceled ones dropped, dates parsed."""
    return staging.clean_orders(_raw(spark, folder).orders)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Latest loaded version of every order, canceled ones included."""
    return staging.current_orders(_raw(spark, folder).orders)


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line; item revenue is price plus freight (NULL if either is)."""
    return staging.clean_order_items(_raw(spark, folder).items)


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with four columns kept and two renamed; nothing filtered."""
    return staging.clean_payments(_raw(spark, folder).payments)


def clean_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ad spend with a parsed date and cost per click; repeats kept."""
    return staging.clean_ad_spend(_raw(spark, folder).ad_spend)


# ---- order history and cohorts -------------------------------------------

def _facts(raw: RawTables) -> DataFrame:
    return history.order_facts(raw.orders, raw.customers, raw.items)


def _person_orders(raw: RawTables) -> DataFrame:
    return history.person_orders(raw.orders, raw.customers)


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order: the sum of price plus freight over its distinct lines."""
    return history.order_revenue(_raw(spark, folder).items)


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept order with its person, its sequence number and its revenue."""
    raw = _raw(spark, folder)
    return history.customer_order_history(raw.orders, raw.customers, raw.items)


def resolve_customer_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Kept orders with their person (NULL when the order has no customer row)."""
    raw = _raw(spark, folder)
    orders = staging.clean_orders(raw.orders)
    joined = history.orders_with_person(orders, staging.clean_customers(raw.customers))
    return joined.select(*orders.columns, "customer_unique_id")


def order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Kept orders numbered per person by date, NULL dates last, ties by order id."""
    return history.number_orders(_facts(_raw(spark, folder))).select(
        "customer_id", "order_id", "order_date", "order_number"
    )


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each known person's active months with their cohort month and month offset."""
    return retention.cohort_activity(_facts(_raw(spark, folder))).select(
        "customer_id", "cohort_month", "order_month", "months_since_first_purchase"
    )


def first_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's cohort: the month of their first kept order (NULL person included)."""
    return history.first_order_cohorts(_facts(_raw(spark, folder)))


def _cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention(_facts(_raw(spark, folder)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and publishes ``marts.mart_cohort_retention``; returns the written rows."""
    return publishing.publish_mart(_cohort_retention(spark, folder), "mart_cohort_retention")


def retention_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Retention as a percentage of the cohort's size (its offset-0 count)."""
    return retention.retention_rate(_cohort_retention(spark, folder))


def cohort_cumulative_value(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative revenue per acquired person, per cohort and month offset."""
    return retention.cohort_cumulative_value(_facts(_raw(spark, folder)))


def retention_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention split by the ad channel that acquired each person."""
    raw = _raw(spark, folder)
    return retention.retention_by_channel(_person_orders(raw), raw.acquisitions)


def customer_lifecycle_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """New, retained, returned and lapsed persons of every calendar month."""
    return retention.customer_lifecycle_monthly(_person_orders(_raw(spark, folder)))


def return_curve_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each ad channel's customers who have bought again after so many days (Kaplan-Meier)."""
    raw = _raw(spark, folder)
    return returns.return_curve_by_channel(_person_orders(raw), raw.acquisitions)


def late_order_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's orders and revenue as reported at its end and as known now."""
    raw = _raw(spark, folder)
    return restatement.late_order_restatement(raw.orders, raw.items)


def lifetime_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """What each known customer was forecast to spend in the last 180 days, and what they spent."""
    return forecast.lifetime_value_forecast(_facts(_raw(spark, folder)))


def category_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each category's buyers who buy the same category again."""
    raw = _raw(spark, folder)
    return products.category_repeat_rate(_facts(raw), raw.items, raw.products)


def daily_revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Daily kept-order revenue and a trailing ``window_days`` average over calendar days."""
    return retention.daily_revenue_moving_average(_facts(_raw(spark, folder)))


def customer_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """New persons per month: persons whose first kept order fell in that month."""
    return retention.customer_acquisition(first_order_cohorts(spark, folder))


def cohort_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Retention rows up to ``max_offset`` months, labelled ``yyyy-MM``."""
    return retention.cohort_horizon(_cohort_retention(spark, folder))


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort by offset matrix, zero-filled; ``month_0`` .. ``month_{max_offset}`` always present."""
    return retention.cohort_matrix(cohort_horizon(spark, folder))


def cohorts_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Retention rows numbered by cohort month, then offset."""
    return retention.cohorts_in_order(_cohort_retention(spark, folder))


# ---- persons ---------------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: orders, first and last order date, lifetime revenue and a repeat flag."""
    return customers.customer_lifetime_value(_facts(_raw(spark, folder)))


def customer_home_state(spark: SparkSession, folder: str) -> DataFrame:
    """One city and state per person, from the person's smallest customer id."""
    return customers.customer_home_state(clean_customers(spark, folder))


def _repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_rate(
        customer_lifetime_value(spark, folder), customer_home_state(spark, folder)
    )


def dedupe_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person from the smallest customer id: the home city and state."""
    return customers.customer_home_state(clean_customers(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and publishes ``marts.mart_repeat_purchase_rate``; returns the written rows."""
    return publishing.publish_mart(_repeat_purchase_rate(spark, folder), "mart_repeat_purchase_rate")


def states_by_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat-rate rows ranked by rate (NULL first), then state (NULL last)."""
    return customers.states_by_repeat_rate(_repeat_purchase_rate(spark, folder))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of days between a person's first and second dated kept order."""
    return customers.repeat_purchase_interval(_facts(_raw(spark, folder)))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 for every known person."""
    return customers.rfm_scores(_facts(_raw(spark, folder)))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of days between consecutive dated kept orders of a person."""
    raw = _raw(spark, folder)
    return customers.customer_order_gaps(customers.dated_orders_with_state(raw.orders, raw.customers))


def cohort_retention_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention counts per home state (full name; no home state is a NULL group)."""
    return customers.cohort_retention_by_state(_facts(_raw(spark, folder)), customer_home_state(spark, folder))


def person_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, one row per unbroken run of orders from the same state."""
    raw = _raw(spark, folder)
    return customers.person_state_history(customers.dated_orders_with_state(raw.orders, raw.customers))


# ---- markets ---------------------------------------------------------------

def _market_facts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return markets.market_order_facts(raw.orders, raw.customers, raw.items)


def _market_performance(spark: SparkSession, folder: str) -> DataFrame:
    return markets.market_performance(_market_facts(spark, folder))


def market_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept orders with their own state, person and (not defaulted) revenue."""
    return _market_facts(spark, folder)


def market_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and publishes ``marts.mart_market_performance``; returns the written rows."""
    return publishing.publish_mart(_market_performance(spark, folder), "mart_market_performance")


def closed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Rows earlier than the latest month of the whole table (an uncorrelated scalar subquery)."""
    return markets.closed_months(_market_performance(spark, folder))


def markets_by_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Market rows numbered by month (NULL last), revenue descending (NULL first), market."""
    return markets.markets_by_month_revenue(_market_performance(spark, folder))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The overview cards, formulas as the dashboard defines them."""
    return markets.overview_kpis(closed_months(spark, folder))


def top_markets_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The k states with the most revenue over closed months (all-NULL sums count 0)."""
    return markets.top_markets_by_revenue(closed_months(spark, folder))


def top_markets_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The k states with the most orders over closed months."""
    return markets.top_markets_by_orders(closed_months(spark, folder))


def top_markets_by_aov(spark: SparkSession, folder: str) -> DataFrame:
    """The k states with the highest unweighted mean of monthly average order value."""
    return markets.top_markets_by_aov(closed_months(spark, folder))


def top_market_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of the top-k revenue states."""
    return markets.top_market_trend(closed_months(spark, folder))


def running_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, revenue summed over months up to each month (NULL counts 0)."""
    return markets.running_state_revenue(_market_performance(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Company-wide monthly revenue and growth over the previous calendar month."""
    return markets.monthly_revenue_growth(_market_performance(spark, folder))


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state and month: delivered orders, on-time and late counts, mean days."""
    raw = _raw(spark, folder)
    return markets.delivery_performance(raw.orders, raw.customers)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct persons per state and month with mergeable HLL sketches."""
    return markets.approx_distinct_customers(_market_facts(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per state."""
    return markets.approx_order_value_quantiles(_market_facts(spark, folder))


def audience_overlap(
    spark: SparkSession, folder: str,
    period_a: tuple[str, str] = ("2022-11-01", "2022-11-30"), period_b: tuple[str, str] = ("2023-11-01", "2023-11-30"),
) -> DataFrame:
    """Customers of two periods and of both, from ``marts.daily_audiences``, which is written first."""
    raw = _raw(spark, folder)
    persons = staging.clean_customers(raw.customers).where("state IS NOT NULL").select("customer_id", "customer_unique_id", "state")
    orders = staging.clean_orders(raw.orders).join(persons, "customer_id")
    daily = publishing.publish_mart(audiences.daily_audiences(orders), "daily_audiences")
    return audiences.audience_overlap(daily, period_a, period_b)


# ---- ad channels -----------------------------------------------------------

def channel_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged ad-spend row: measures renamed, modelled revenue, ``total_orders`` 0."""
    return channels.channel_daily_performance(clean_ad_spend(spark, folder))


def _channel_return_on_spend(spark: SparkSession, folder: str) -> DataFrame:
    return channels.channel_return_on_spend(channel_daily_performance(spark, folder))


def channel_return_on_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and publishes ``marts.mart_channel_ltv``; returns the written rows."""
    return publishing.publish_mart(_channel_return_on_spend(spark, folder), "mart_channel_ltv")


def channel_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate in percent from summed clicks and impressions."""
    return channels.channel_click_through(_channel_return_on_spend(spark, folder))


def channels_by_roas(spark: SparkSession, folder: str) -> DataFrame:
    """Channel rows numbered by return on spend (NULL first), channel, market."""
    return channels.channels_by_roas(_channel_return_on_spend(spark, folder))


def channel_market_filter(spark: SparkSession, folder: str, market: str | None = None) -> DataFrame:
    """Channel rows for one ad market (exact match), or all rows when ``market`` is None."""
    return channels.channel_market_filter(_channel_return_on_spend(spark, folder), market)


def channel_mean_roas(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-NULL channel, the unweighted mean of return on spend over markets."""
    return channels.channel_mean_roas(_channel_return_on_spend(spark, folder))


def channel_mean_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-NULL channel, the unweighted mean of spend per click over markets."""
    return channels.channel_mean_cost(_channel_return_on_spend(spark, folder))


def distinct_markets(spark: SparkSession, folder: str) -> DataFrame:
    """The ad markets present, as written."""
    return channels.distinct_markets(_channel_return_on_spend(spark, folder))


def ad_calendar_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The full day x channel x market grid with supplied spend laid on it."""
    return channels.ad_calendar_grid(clean_ad_spend(spark, folder))


def channel_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Builds and publishes ``marts.mart_channel_customer_value``: what each channel's customers cost and are worth."""
    value = attribution.channel_customer_value(
        customer_lifetime_value(spark, folder), _raw(spark, folder).acquisitions, _channel_return_on_spend(spark, folder)
    )
    return publishing.publish_mart(value, "mart_channel_customer_value")


def channel_payback(spark: SparkSession, folder: str) -> DataFrame:
    """How much of a month's ad spend the customers acquired in it have brought back, month by month."""
    raw = _raw(spark, folder)
    return attribution.channel_payback(_facts(raw), raw.acquisitions, staging.clean_ad_spend(raw.ad_spend))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders credited to each ad channel by how many would be lost without it."""
    raw = _raw(spark, folder)
    return attribution.channel_attribution(raw.orders, staging.clean_customers(raw.customers), raw.acquisitions)


# ---- products and sellers --------------------------------------------------

def _lines(raw: RawTables) -> DataFrame:
    return products.kept_lines(raw.orders, raw.items)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: distinct orders, units (lines), revenue and category."""
    raw = _raw(spark, folder)
    return products.product_performance(_lines(raw), raw.products)


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the price of the product's sale before it."""
    raw = _raw(spark, folder)
    return prices.product_price_changes(prices.priced_sales(raw.orders, raw.items))


def category_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and category: lines, distinct orders and revenue (NULL month and category are groups)."""
    raw = _raw(spark, folder)
    return products.category_revenue_monthly(_lines(raw), raw.products)


def top_products_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state, the k products with most lines (then revenue, then id)."""
    raw = _raw(spark, folder)
    return products.top_products_per_state(_lines(raw), staging.clean_customers(raw.customers))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many kept orders have 0, 1, 2, ... distinct lines, with their revenue."""
    raw = _raw(spark, folder)
    return products.basket_size_distribution(raw.orders, raw.items)


def frequent_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs of different products bought together in at least ``min_orders`` orders."""
    return products.frequent_product_pairs(_lines(_raw(spark, folder)))


def cross_sell_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which product to offer to someone who already has certain products in the basket."""
    return baskets.cross_sell_rules(_lines(_raw(spark, folder)))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders, lines, revenue, delivered orders and the late share among them."""
    raw = _raw(spark, folder)
    return products.seller_performance(_lines(raw), raw.sellers)


def seller_customer_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders and revenue from seller state to customer state (NULL is a group)."""
    raw = _raw(spark, folder)
    return products.seller_customer_flow(_lines(raw), staging.clean_customers(raw.customers), raw.sellers)


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers holding at least ``min_share`` of all distinct order lines."""
    return products.approx_top_sellers(_raw(spark, folder).items)


# ---- payments --------------------------------------------------------------

def installment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment type and installment count: payments, distinct orders, amount, mean amount."""
    return payments.installment_profile(_raw(spark, folder).payments)


def payment_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month and payment type: payments, distinct orders, amount, mean installments."""
    raw = _raw(spark, folder)
    return payments.payment_mix_monthly(raw.orders, raw.payments)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id seen anywhere: item revenue, amount paid, the difference and a status."""
    raw = _raw(spark, folder)
    return payments.payment_reconciliation(raw.orders, raw.items, raw.payments)


# ---- reviews ---------------------------------------------------------------

def review_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One review per order: the latest answered one (text order), ties by review id."""
    return reviews.review_dedup(_raw(spark, folder).reviews)


def duplicate_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Comment texts (case and outer blanks ignored) written on at least two orders."""
    return reviews.duplicate_review_texts(_raw(spark, folder).reviews)


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of delay against the promised date: orders, mean score, share of scores <= 2."""
    raw = _raw(spark, folder)
    return reviews.review_score_by_delay(raw.orders, reviews.review_dedup(raw.reviews))


def seller_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: reviews of orders they shipped lines for, mean score and share of scores <= 2."""
    raw = _raw(spark, folder)
    return reviews.seller_review_scores(reviews.review_dedup(raw.reviews), raw.items)


def review_summary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per product category of an order's lines: reviews, mean score, share of low scores."""
    raw = _raw(spark, folder)
    return reviews.review_summary_by_category(reviews.review_dedup(raw.reviews), raw.items, raw.products)


# ---- geography -------------------------------------------------------------

def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position per zip prefix over in-country points, with the most frequent state."""
    return geo.zip_centroids(_raw(spark, folder).geolocation)


def order_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Seller-to-customer distance for every line of a kept order (NULL when a point is missing)."""
    raw = _raw(spark, folder)
    return geo.order_distance(
        _lines(raw), staging.clean_customers(raw.customers), raw.sellers, geo.zip_centroids(raw.geolocation)
    )


def nearest_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The three sellers closest to each zip code of a customer."""
    raw = _raw(spark, folder)
    return geo.nearest_sellers(staging.clean_customers(raw.customers), raw.sellers, geo.zip_centroids(raw.geolocation))


def city_name_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each written city to one canonical form per state, ignoring case, accents and blanks."""
    raw = _raw(spark, folder)
    return geo.city_name_cleanup(geo.city_spellings(raw.customers, raw.sellers, raw.geolocation))


# ---- quality ---------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer rows without a city."""
    return quality.check_not_null(clean_customers(spark, folder), "city")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids that repeat among staged customers."""
    return quality.check_unique(clean_customers(spark, folder), "customer_unique_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order statuses outside the documented list."""
    from retentio.functions.expressions import ACCEPTED_STATUSES

    return quality.check_accepted_values(clean_orders(spark, folder), "status", ACCEPTED_STATUSES)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluates the declared checks and publishes ``quality.column_checks``."""
    return publishing.write_quality_report(publishing.quality_models(_raw(spark, folder)))


def _raw_frames(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    raw = _raw(spark, folder)
    return {t: raw.table(t) for t in RAW_TABLES}


def raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and column: rows, NULLs, distinct values, longest text and blank texts."""
    return quality.raw_profile(_raw_frames(spark, folder))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, rows beyond the distinct ones, and keys in several distinct rows."""
    return quality.duplicate_row_report(_raw_frames(spark, folder))


def referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference: child rows whose non-NULL value has no parent row, and distinct such values."""
    return quality.referential_integrity(_raw_frames(spark, folder))


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes valid and quarantined orders; returns each order's verdict and reasons."""
    return publishing.write_order_quarantine(_raw(spark, folder))


# ---- loading and publishing ------------------------------------------------

def csv_scan(spark: SparkSession, folder: str, table: str = "raw_order_reviews") -> DataFrame:
    """Round trip of one raw table through a CSV export: written, then read back typed.

    Review comments carry quotes, blanks and line breaks, so they exercise
    the quoting and multi-line parsing. The export goes to a new folder under
    the session's warehouse.
    """
    import uuid

    from retentio.sources import catalog

    path = f"{catalog.warehouse_root(spark)}/_exports/{table}-{uuid.uuid4().hex}"
    export.write_csv_export(_raw(spark, folder).table(table), path)
    return export.csv_scan(spark, path, RAW_SCHEMAS[table], multiline=table in export.MULTILINE_TABLES,
                           null_token=export.NULL_TOKEN)


def raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the nine raw files of ``folder`` into database ``raw``."""
    return export.raw_ingest(spark, folder)


def staging_build(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the five tables behind the staging views into ``raw`` and publishes the views over them."""
    tables = ("raw_customers", "raw_orders", "raw_order_items", "raw_order_payments", "raw_ad_spend")
    export.manifest_ingest(spark, export.export_manifest(folder, tables=tables))
    return publishing.staging_build(spark)


def publish_intermediate_views(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the tables behind the staging views and publishes order history and daily channel performance as views."""
    staging_build(spark, folder)
    return publishing.publish_intermediate_views(spark)


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the four marts in database ``marts`` from ``folder``."""
    return publishing.publish_marts(spark, _raw(spark, folder))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw files, publish staging views, rebuild marts, write checks; one row per published object."""
    return publishing.full_refresh(spark, folder)


MART_REVENUE_BY_STATE_SQL = """
SELECT market, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue, sum(total_orders) AS orders,
       count(*) AS months
FROM marts.mart_market_performance
GROUP BY market
"""


def mart_sql_query(spark: SparkSession, folder: str, sql: str = MART_REVENUE_BY_STATE_SQL) -> DataFrame:
    """Runs ``sql`` over the marts of ``folder``; marts and result are reused until the folder's files change."""
    publishing.publish_changed_marts(spark, folder)
    return publishing.mart_sql_query(spark, sql)


# ---- models ----------------------------------------------------------------

def _order_features(raw: RawTables) -> DataFrame:
    from retentio.operators import models

    return models.order_features(raw.orders, raw.items, raw.payments)


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Segment known persons by recency, frequency and spend with k-means."""
    from retentio.operators import models

    return models.customer_segments_kmeans(_facts(_raw(spark, folder)))


def review_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict review scores from delivery, basket and payment, and score every reviewed order."""
    from retentio.operators import models

    raw = _raw(spark, folder)
    return models.review_score_model(_order_features(raw), reviews.review_dedup(raw.reviews))


def repeat_buyer_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which first-time buyers place a second order within 180 days."""
    from retentio.operators import models

    raw = _raw(spark, folder)
    return models.repeat_buyer_model(_facts(raw), _order_features(raw))


def delivery_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict delivery days from seller, customer location, distance and basket."""
    from retentio.operators import models

    raw = _raw(spark, folder)
    return models.delivery_delay_model(
        _order_features(raw), staging.clean_customers(raw.customers), raw.sellers, _lines(raw),
        order_distance(spark, folder),
    )


def review_text_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Classify review comments as low or high score from their words, and score every comment."""
    from retentio.operators import models

    return models.review_text_sentiment(_raw(spark, folder).reviews)
