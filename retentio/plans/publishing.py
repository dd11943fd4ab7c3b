"""Jobs with side effects: loading raw tables, publishing views and marts, checks.

Tables are published through ``retentio.sources.catalog``: each write goes
to a new version folder under the session's warehouse and the catalog table
is switched to it once the write has committed. Every job here can be
stopped and rerun and ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.expressions import CHANNEL_FACTORS, DEFAULT_CHANNEL_FACTOR
from retentio.operators import channels, customers, history, markets, quality, retention, staging
from retentio.sources import catalog, export
from retentio.sources.raw import RawTables

MART_NAMES = (
    "mart_cohort_retention",
    "mart_repeat_purchase_rate",
    "mart_market_performance",
    "mart_channel_ltv",
)
STAGING_NAMES = tuple(staging.STAGING_VIEWS)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count_rows(df: DataFrame, label_column: str, label: str) -> DataFrame:
    return df.agg(F.lit(label).alias(label_column), F.count(F.lit(1)).alias("rows"))


# ---- staging views ---------------------------------------------------------

def publish_views(spark: SparkSession, raw_database: str = "raw", database: str = "staging") -> None:
    """Create or replace the five staging views in ``database`` over ``raw_database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in STAGING_NAMES:
        sql = staging.staging_view_sql(name, raw_database)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {sql}")


def staging_build(spark: SparkSession, raw_database: str = "raw", database: str = "staging") -> DataFrame:
    """Publish the staging views and report the rows each view yields."""
    publish_views(spark, raw_database, database)
    return _union([_count_rows(spark.table(f"{database}.{n}"), "view", n) for n in STAGING_NAMES])


# ---- intermediate views ----------------------------------------------------

CHANNEL_FACTOR_SQL = " ".join(f"WHEN '{channel}' THEN {factor}" for channel, factor in CHANNEL_FACTORS.items())

#: Spark SQL over the staging views, which lie in the same database.
INTERMEDIATE_VIEWS = {
    # Orders are numbered within a person's day and the first two characters of the order id, then shifted by
    # what came before, so no task gets all orders of one person.
    "int_customer_order_history": """
        WITH facts AS (
            SELECT c.customer_unique_id AS customer_id, o.order_id, o.order_date, o.status,
                   CAST(coalesce(r.order_revenue, 0) AS DECIMAL(38,2)) AS order_revenue,
                   left(o.order_id, 2) AS id_start
            FROM {db}.stg_orders o
            LEFT JOIN {db}.stg_customers c ON o.customer_id = c.customer_id
            LEFT JOIN (SELECT order_id, sum(total_item_revenue) AS order_revenue
                       FROM {db}.stg_order_items GROUP BY order_id) r ON o.order_id = r.order_id),
        groups AS (
            SELECT customer_id, order_date, id_start, count(*) AS orders FROM facts GROUP BY customer_id, order_date, id_start),
        earlier AS (
            SELECT customer_id, order_date, id_start,
                   coalesce(sum(orders) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, id_start
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS orders
            FROM groups)
        SELECT f.customer_id, f.order_id, f.order_date, f.status,
               CAST(e.orders + row_number() OVER (PARTITION BY f.customer_id, f.order_date, f.id_start
                                                  ORDER BY f.order_id) AS INT) AS order_number,
               f.order_revenue
        FROM facts f
        JOIN earlier e ON f.customer_id <=> e.customer_id AND f.order_date <=> e.order_date AND f.id_start = e.id_start""",
    "int_channel_daily_performance": f"""
        SELECT spend_date, channel, market, spend_amount AS total_spend, impressions AS total_impressions,
               clicks AS total_clicks, cost_per_click,
               CAST(round(spend_amount * CASE channel {CHANNEL_FACTOR_SQL} ELSE {DEFAULT_CHANNEL_FACTOR} END, 2)
                    AS DECIMAL(38,2)) AS total_revenue,
               0 AS total_orders
        FROM {{db}}.stg_ad_spend""",
}


def publish_intermediate_views(spark: SparkSession, raw_database: str = "raw", database: str = "staging") -> DataFrame:
    """Publish order history and daily channel performance as views beside the staging views; rows of each."""
    publish_views(spark, raw_database, database)
    for name, sql in INTERMEDIATE_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {sql.format(db=f'`{database}`')}")
    return _union([_count_rows(spark.table(f"{database}.{n}"), "view", n) for n in INTERMEDIATE_VIEWS])


# ---- marts -----------------------------------------------------------------

def build_marts(raw: RawTables, history_table: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four marts as lazy DataFrames; ``history_table`` replaces the order facts if given."""
    facts = history_table if history_table is not None else history.order_facts(
        raw.orders, raw.customers, raw.items
    )
    home = customers.customer_home_state(staging.clean_customers(raw.customers))
    return {
        "mart_cohort_retention": retention.cohort_retention(facts),
        "mart_repeat_purchase_rate": customers.repeat_purchase_rate(
            customers.customer_lifetime_value(facts), home
        ),
        "mart_market_performance": markets.market_performance(
            markets.market_order_facts(raw.orders, raw.customers, raw.items)
        ),
        "mart_channel_ltv": channels.channel_return_on_spend(
            channels.channel_daily_performance(staging.clean_ad_spend(raw.ad_spend))
        ),
    }


def publish_mart(df: DataFrame, name: str, database: str = "marts", root: str | None = None) -> DataFrame:
    """Publish one mart and return it as read back from the committed version."""
    version = catalog.publish(df, database, name, root)
    return df.sparkSession.read.parquet(version)


def publish_marts(spark: SparkSession, raw: RawTables, database: str = "marts",
                  root: str | None = None) -> DataFrame:
    """Rebuild the four marts in ``database`` and report their row counts.

    The order history feeds two marts, so it is written once as an
    intermediate table; both marts read that table instead of recomputing it,
    and the write also cuts the lineage.
    """
    facts = history.order_facts(raw.orders, raw.customers, raw.items)
    facts_version = catalog.publish(facts, "intermediate", "order_facts", root)
    marts = build_marts(raw, spark.read.parquet(facts_version))
    reports = []
    for name in MART_NAMES:
        written = publish_mart(marts[name], name, database, root)
        reports.append(_count_rows(written, "mart", name))
    return _union(reports)


# ---- quality ---------------------------------------------------------------

def quality_models(raw: RawTables, marts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    marts = marts if marts is not None else build_marts(raw)
    return {
        "stg_customers": staging.clean_customers(raw.customers),
        "stg_orders": staging.clean_orders(raw.orders),
        "stg_order_items": staging.clean_order_items(raw.items),
        "stg_ad_spend": staging.clean_ad_spend(raw.ad_spend),
        **marts,
    }


def write_quality_report(models: dict[str, DataFrame], database: str = "quality",
                         root: str | None = None) -> DataFrame:
    """Evaluate the declared checks and publish the report as ``quality.column_checks``."""
    report = quality.quality_report(models)
    version = catalog.publish(report, database, "column_checks", root)
    return report.sparkSession.read.parquet(version)


def write_order_quarantine(raw: RawTables, database: str = "quality", root: str | None = None) -> DataFrame:
    """Split current orders into ``valid_orders`` and ``quarantined_orders`` tables.

    The checked orders are written once; both tables are cut from that write.
    """
    checked_version = catalog.publish(
        quality.order_checks(raw.orders, raw.customers), database, "checked_orders", root
    )
    checked = raw.spark.read.parquet(checked_version)
    catalog.publish(checked.where("valid").drop("valid", "reasons"), database, "valid_orders", root)
    catalog.publish(checked.where("NOT valid").drop("valid"), database, "quarantined_orders", root)
    return quality.order_quarantine(checked)


# ---- full refresh ----------------------------------------------------------

def full_refresh(spark: SparkSession, folder: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Load raw files, publish staging views, rebuild marts and write the quality report.

    Output: one row per published object (raw table, staging view or mart)
    with its row count. Each step replaces whole tables through committed
    versions, so a rerun after a stop ends in the same state.
    """
    loaded = export.raw_ingest(spark, folder, "raw", fmt, root).withColumnRenamed("table", "name")
    views = staging_build(spark, "raw", "staging").withColumnRenamed("view", "name")
    raw = RawTables(spark, database="raw")
    mart_counts = publish_marts(spark, raw, "marts", root).withColumnRenamed("mart", "name")
    marts = {n: spark.table(f"marts.{n}") for n in MART_NAMES}
    write_quality_report(quality_models(raw, marts), "quality", root)
    return _union([loaded, views, mart_counts])


# ---- ad-hoc SQL over the marts -------------------------------------------

#: Results of this session's queries over the marts, oldest first, and the raw files each mart folder was built from.
_RESULTS: dict[tuple, DataFrame] = {}
_BUILT_FROM: dict[str, tuple] = {}
MOST_RESULTS = 32


def publish_changed_marts(spark: SparkSession, folder: str) -> None:
    """Publish the marts of ``folder`` unless this session did so last and the raw files are the same since."""
    files = catalog.file_states(spark, f"{folder.rstrip('/')}/raw_*.parquet")
    state = (folder, *files)
    if _BUILT_FROM.get(spark.sparkContext.applicationId) != state:
        publish_marts(spark, RawTables(spark, folder))
        _BUILT_FROM[spark.sparkContext.applicationId] = state


def _location(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def mart_sql_query(spark: SparkSession, sql: str, database: str = "marts", root: str | None = None,
                   cache: bool = True) -> DataFrame:
    """Run SQL over the published marts, reusing the result until a mart is rebuilt.

    The cache key is the SQL text plus the committed version of every mart;
    a rebuild publishes a new version, so the next call recomputes. Results
    belong to one session; beyond MOST_RESULTS the oldest is released.
    """
    app = spark.sparkContext.applicationId
    versions = []
    for name in MART_NAMES:
        version = catalog.latest_version(spark, database, name, root)
        if version is not None and _location(spark, f"{database}.{name}") != version:
            catalog.register(spark, database, name, version)
        versions.append(version)
    key = (app, sql, tuple(versions))
    if key in _RESULTS:
        return _RESULTS[key]
    for other in [k for k in _RESULTS if k[0] != app]:
        _RESULTS.pop(other)
    for stale in [k for k in _RESULTS if k[1] == sql] + list(_RESULTS)[: max(0, len(_RESULTS) + 1 - MOST_RESULTS)]:
        if stale in _RESULTS:
            _RESULTS.pop(stale).unpersist()
    df = spark.sql(sql)
    if cache:
        df = df.persist()
    _RESULTS[key] = df
    return df


def _count_sql(label: str, name: str, source: str) -> str:
    return f"SELECT '{name}' AS {label}, count(*) AS rows FROM {source}"


def _count_report_sql():
    from retentio.operators.channels import _CHANNEL_CTES
    from retentio.operators.customers import _REPEAT_CTES
    from retentio.operators.markets import _MARKET_CTES
    from retentio.operators.retention import _COHORT_CTES
    from retentio.sources.raw import RAW_TABLES

    raw = "\nUNION ALL\n".join(_count_sql('"table"', t, t) for t in RAW_TABLES)
    views = {"stg_customers": "stg_customers", "stg_orders": "stg_orders",
             "stg_order_items": "stg_order_items", "stg_order_payments": "raw_order_payments",
             "stg_ad_spend": "stg_ad_spend"}
    view_sql = "\nUNION ALL\n".join(_count_sql("view", n, s) for n, s in views.items())
    marts = {"mart_cohort_retention": "retention", "mart_repeat_purchase_rate": "repeat",
             "mart_market_performance": "market", "mart_channel_ltv": "channel"}
    mart_ctes = ",".join([_COHORT_CTES, _REPEAT_CTES, _MARKET_CTES, _CHANNEL_CTES])
    mart_sql = "\nUNION ALL\n".join(_count_sql("mart", n, s) for n, s in marts.items())
    everything = "\nUNION ALL\n".join([
        "\nUNION ALL\n".join(_count_sql("name", t, t) for t in RAW_TABLES),
        "\nUNION ALL\n".join(_count_sql("name", n, s) for n, s in views.items()),
        "\nUNION ALL\n".join(_count_sql("name", n, s) for n, s in marts.items()),
    ])
    return (raw, staging.with_staging(view_sql), staging.with_staging(mart_ctes + "\n" + mart_sql),
            staging.with_staging(mart_ctes + "\n" + everything))


RAW_INGEST_SQL, STAGING_BUILD_SQL, PUBLISH_MARTS_SQL, FULL_REFRESH_SQL = _count_report_sql()
