"""Small source extracts built by the tests (all values made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeshore.sources.tables import BUYERS, LANDING_SCHEMAS, LINES, ORDERS, PAYMENTS, PRODUCTS, SELLERS

DAY = ("2025", "05", "22")


def frame(spark: SparkSession, table: str, rows: list[tuple], day: tuple[str, str, str] = DAY) -> DataFrame:
    """Rows of ``table`` given without the date columns, stamped with ``day``."""
    schema = LANDING_SCHEMAS[table]
    width = len(schema.fields) - 3
    full = [tuple(r) + tuple([None] * (width - len(r))) + day for r in rows]
    return spark.createDataFrame(full, schema)


def orders(spark, rows, day=DAY):
    """(order_id, customer_id, order_status, purchase timestamp, ...)."""
    return frame(spark, ORDERS, rows, day)


def lines(spark, rows, day=DAY):
    """(order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)."""
    return frame(spark, LINES, rows, day)


def products(spark, rows, day=DAY):
    """(product_id, product_category_name, seven attributes)."""
    return frame(spark, PRODUCTS, rows, day)


def buyers(spark, rows, day=DAY):
    """(customer_id, customer_unique_id, zip prefix, city, state)."""
    return frame(spark, BUYERS, rows, day)


def sellers(spark, rows, day=DAY):
    return frame(spark, SELLERS, rows, day)


def payments(spark, rows, day=DAY):
    return frame(spark, PAYMENTS, rows, day)


def write_sources(root: str, tables: dict[str, DataFrame]) -> str:
    """Write extracts as ``<root>/<table>.parquet``; tables not given are written empty."""
    spark = next(iter(tables.values())).sparkSession
    for name, schema in LANDING_SCHEMAS.items():
        df = tables.get(name, spark.createDataFrame([], schema))
        df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    if "activity_responses" in tables:
        tables["activity_responses"].write.mode("overwrite").parquet(os.path.join(root, "activity_responses.parquet"))
    return root
