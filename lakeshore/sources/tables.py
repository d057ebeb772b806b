"""The six marketplace source tables: names, keys and schemas.

The landing schemas are the sources' own (text for money and timestamps), the
raw schemas are the typed layer. Both are declared, never inferred, so a
postcode such as ``01037`` keeps its leading zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDERS = "shop_orders"
LINES = "order_lines"
PRODUCTS = "catalog_products"
BUYERS = "buyers"
SELLERS = "merchants"
PAYMENTS = "order_payments"
RESPONSES = "activity_responses"

SOURCE_TABLES = (ORDERS, LINES, PRODUCTS, BUYERS, SELLERS, PAYMENTS)

# Business key of each table; rows may still repeat a key.
TABLE_KEYS = {
    ORDERS: ("order_id",),
    LINES: ("order_id", "order_item_id"),
    PRODUCTS: ("product_id",),
    BUYERS: ("customer_id",),
    SELLERS: ("seller_id",),
    PAYMENTS: ("order_id", "payment_sequential"),
}

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_ATTRIBUTES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

_S, _L, _I = StringType(), LongType(), IntegerType()
_MONEY, _TS = DecimalType(18, 2), TimestampNTZType()
_DATE_FIELDS = [StructField(c, _S) for c in ("YEAR", "MONTH", "DAY")]


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields] + _DATE_FIELDS)


LANDING_SCHEMAS = {
    ORDERS: _schema([("order_id", _S), ("customer_id", _S), ("order_status", _S)] + [(c, _S) for c in ORDER_TIMESTAMPS]),
    LINES: _schema(
        [
            ("order_id", _S),
            ("order_item_id", _L),
            ("product_id", _S),
            ("seller_id", _S),
            ("shipping_limit_date", _S),
            ("price", _S),
            ("freight_value", _S),
        ]
    ),
    PRODUCTS: _schema([("product_id", _S), ("product_category_name", _S)] + [(c, _L) for c in PRODUCT_ATTRIBUTES]),
    BUYERS: _schema(
        [
            ("customer_id", _S),
            ("customer_unique_id", _S),
            ("customer_zip_code_prefix", _S),
            ("customer_city", _S),
            ("customer_state", _S),
        ]
    ),
    SELLERS: _schema([("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S)]),
    PAYMENTS: _schema(
        [
            ("order_id", _S),
            ("payment_sequential", _L),
            ("payment_type", _S),
            ("payment_installments", _L),
            ("payment_value", _S),
        ]
    ),
}

RAW_SCHEMAS = {
    ORDERS: _schema([("order_id", _S), ("customer_id", _S), ("order_status", _S)] + [(c, _TS) for c in ORDER_TIMESTAMPS]),
    LINES: _schema(
        [
            ("order_id", _S),
            ("order_item_id", _I),
            ("product_id", _S),
            ("seller_id", _S),
            ("shipping_limit_date", _TS),
            ("price", _MONEY),
            ("freight_value", _MONEY),
        ]
    ),
    PRODUCTS: _schema([("product_id", _S), ("product_category_name", _S)] + [(c, _I) for c in PRODUCT_ATTRIBUTES]),
    BUYERS: LANDING_SCHEMAS[BUYERS],
    SELLERS: LANDING_SCHEMAS[SELLERS],
    PAYMENTS: _schema(
        [
            ("order_id", _S),
            ("payment_sequential", _I),
            ("payment_type", _S),
            ("payment_installments", _I),
            ("payment_value", _MONEY),
        ]
    ),
}


def text_schema(schema: StructType) -> StructType:
    """The same columns, all as text (how a CSV snapshot is read back)."""
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


def source_path(root: str, name: str) -> str:
    """Where the extract of ``name`` lives below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source extract, stored as Parquet under ``root``."""
    return spark.read.parquet(source_path(root, name))


class Sources:
    """The source extracts under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    def __contains__(self, name: str) -> bool:
        """Whether the sources supply ``name`` at all; extracts always do."""
        return True

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def lines(self) -> DataFrame:
        return self[LINES]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def buyers(self) -> DataFrame:
        return self[BUYERS]

    @property
    def sellers(self) -> DataFrame:
        return self[SELLERS]

    @property
    def payments(self) -> DataFrame:
        return self[PAYMENTS]

    @property
    def responses(self) -> DataFrame:
        return self[RESPONSES]
