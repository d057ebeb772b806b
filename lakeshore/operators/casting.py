"""Typing of one load date of each source table for the raw layer.

One output row per input row: nothing is deduplicated or dropped for a bad
value. Values that fail typing become NULL (see ``quality.unparseable_values``
for setting the failures aside).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.dates import snapshot, stamp
from lakeshore.functions.values import money, timestamp_text
from lakeshore.sources.tables import (
    BUYERS,
    LINES,
    ORDER_TIMESTAMPS,
    ORDERS,
    PAYMENTS,
    PRODUCT_ATTRIBUTES,
    PRODUCTS,
    RAW_SCHEMAS,
    SELLERS,
)


def _finish(df: DataFrame, table: str, ref_date: str | dt.date | None) -> DataFrame:
    dated = stamp(df, ref_date) if ref_date is not None else df.withColumns(padded_dates())
    return dated.select(*RAW_SCHEMAS[table].fieldNames())


def padded_dates() -> dict:
    """Each row's own date parts, zero-padded."""
    return {
        c: F.lpad(F.col(c).try_cast("int").cast("string"), w, "0") for c, w in (("YEAR", 4), ("MONTH", 2), ("DAY", 2))
    }


def type_line_rows(lines: DataFrame) -> DataFrame:
    """Type order lines of any dates, keeping each row's own (padded) load date."""
    return _finish(_typed_lines(lines), LINES, None)


def _typed_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "order_item_id": F.col("order_item_id").try_cast("int"),
            "shipping_limit_date": timestamp_text("shipping_limit_date"),
            "price": money("price"),
            "freight_value": money("freight_value"),
        }
    )


def type_orders(orders: DataFrame, ref_date: str | dt.date) -> DataFrame:
    typed = snapshot(orders, ref_date).withColumns({c: timestamp_text(c) for c in ORDER_TIMESTAMPS})
    return _finish(typed, ORDERS, ref_date)


def type_lines(lines: DataFrame, ref_date: str | dt.date) -> DataFrame:
    return _finish(_typed_lines(snapshot(lines, ref_date)), LINES, ref_date)


def type_products(products: DataFrame, ref_date: str | dt.date) -> DataFrame:
    typed = snapshot(products, ref_date).withColumns({c: F.col(c).try_cast("int") for c in PRODUCT_ATTRIBUTES})
    return _finish(typed, PRODUCTS, ref_date)


def type_buyers(buyers: DataFrame, ref_date: str | dt.date) -> DataFrame:
    return _finish(snapshot(buyers, ref_date), BUYERS, ref_date)


def type_sellers(sellers: DataFrame, ref_date: str | dt.date) -> DataFrame:
    return _finish(snapshot(sellers, ref_date), SELLERS, ref_date)


def type_payments(payments: DataFrame, ref_date: str | dt.date) -> DataFrame:
    typed = snapshot(payments, ref_date).withColumns(
        {
            "payment_sequential": F.col("payment_sequential").try_cast("int"),
            "payment_installments": F.col("payment_installments").try_cast("int"),
            "payment_value": money("payment_value"),
        }
    )
    return _finish(typed, PAYMENTS, ref_date)


TYPERS = {
    ORDERS: type_orders,
    LINES: type_lines,
    PRODUCTS: type_products,
    BUYERS: type_buyers,
    SELLERS: type_sellers,
    PAYMENTS: type_payments,
}
