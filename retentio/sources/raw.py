"""Declared schemas of the raw export tables and a reader for a folder of them.

The export delivers nine tables: the order side (customers, orders, items,
payments, reviews, products, sellers, zip geolocation) and a daily ad-spend
table. Reads always use the declared schema, so a scan never infers types
and only the columns a job selects are read (column pruning reaches the
Parquet reader).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S), ("ingested_at", T.TimestampType()),
    ),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", MONEY), ("freight_value", MONEY),
    ),
    "raw_order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", MONEY),
    ),
    "raw_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", L),
        ("product_description_length", L), ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L),
    ),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "raw_ad_spend": _schema(
        ("date", S), ("channel", S), ("market", S), ("spend_amount", MONEY),
        ("impressions", L), ("clicks", L),
    ),
    "raw_acquisitions": _schema(
        ("customer_unique_id", S), ("acquired_at", S), ("channel", S), ("market", S),
    ),
}

#: The tables of a marketplace export. Acquisitions come from the ad platforms and are read where needed.
RAW_TABLES: tuple[str, ...] = tuple(name for name in RAW_SCHEMAS if name != "raw_acquisitions")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class RawTables:
    """Lazy access to the raw tables of one export folder (or catalog database).

    ``RawTables(spark, folder)`` reads ``{folder}/{name}.parquet``;
    ``RawTables(spark, database="raw")`` reads catalog tables instead.
    Each property returns a fresh lazy DataFrame; nothing is read until an
    action runs.
    """

    spark: SparkSession
    folder: str | None = None
    database: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.database is not None:
            return self.spark.table(f"{self.database}.{name}")
        if self.folder is None:
            raise ValueError("RawTables needs a folder or a database")
        return read_raw(self.spark, self.folder, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("raw_order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("raw_order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("raw_order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("raw_sellers")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("raw_geolocation")

    @property
    def ad_spend(self) -> DataFrame:
        return self.table("raw_ad_spend")

    @property
    def acquisitions(self) -> DataFrame:
        return self.table("raw_acquisitions")
