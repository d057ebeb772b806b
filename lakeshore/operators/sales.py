"""Sales reports over one load date's snapshots.

Inputs are snapshots already cut to one load date (or, for the ``by``
variants, carrying a key such as ``load_date`` on every input). Matching
follows the lake's rules: an order matches every line of its ``order_id`` and
every buyers row of its ``customer_id``; missing partners give NULLs, lines
without an order are ignored, and repeated rows or keys multiply.

Join order and early aggregation keep the shuffles small at scale: buyers are
joined to orders before the fan-out to lines, and the reports aggregate lines
to their grain (or to ``(state, product)``) before the catalogue join, so a
hot product only adds a handful of pre-aggregated rows to its join partition.
Only the line-level outputs (``sales_fact`` and the price percentiles) join
the catalogue per line; there the lines are the streamed side of a left
outer join, which adaptive execution broadcasts against a small catalogue or
splits where a product is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.values import cents, exact_money_of, is_delivered, money_of, timestamp_of, values_agree


def delivered_orders(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Order rows whose status is exactly ``delivered`` (repeats kept)."""
    return orders.where(is_delivered("order_status")).select(*by, "order_id", "customer_id")


def with_buyer(orders: DataFrame, buyers: DataFrame, cols: Sequence[str] = ("customer_state",), by: Sequence[str] = ()) -> DataFrame:
    """Left-join buyer attributes on ``customer_id``; unknown customers get NULLs."""
    return orders.join(buyers.select(*by, "customer_id", *cols), [*by, "customer_id"], "left")


def priced_lines(lines: DataFrame, cols: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """Lines with the price as a number with all its decimals, as totals are rounded only at the end."""
    return lines.select(*by, "order_id", *cols, exact_money_of(lines, "price").alias("price"))


def line_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per order: exact sum and count of priced lines (partial aggregate before the shuffle)."""
    return (
        priced_lines(lines, by=by)
        .groupBy(*by, "order_id")
        .agg(F.sum("price").alias("_sum"), F.count("price").alias("_cnt"))
    )


def _total(c: str = "_sum") -> Column:
    return cents(F.sum(c))


def _count(c: str = "_cnt") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def sales_per_state(orders: DataFrame, lines: DataFrame, buyers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue of delivered orders by the buyer's state, as written (NULL a group)."""
    per_order = with_buyer(delivered_orders(orders, by), buyers, by=by)
    return (
        per_order.join(line_totals(lines, by), [*by, "order_id"], "left")
        .groupBy(*by, "customer_state")
        .agg(_total().alias("sales_total"))
        .select(*by, F.col("customer_state").alias("sales_customer_state"), "sales_total")
    )


def _state_product_totals(orders: DataFrame, lines: DataFrame, buyers: DataFrame, with_freight: bool = False) -> DataFrame:
    """Delivered lines aggregated to (customer_state, product_id)."""
    per_order = with_buyer(delivered_orders(orders), buyers)
    extra = [exact_money_of(lines, "freight_value").alias("freight")] if with_freight else []
    items = lines.select("order_id", "product_id", exact_money_of(lines, "price").alias("price"), *extra)
    aggs = [F.sum("price").alias("_sum"), F.count("price").alias("_cnt")]
    if with_freight:
        aggs.append(F.sum("freight").alias("_freight"))
    return per_order.join(items, "order_id", "left").groupBy("customer_state", "product_id").agg(*aggs)


def _with_category(totals: DataFrame, products: DataFrame) -> DataFrame:
    return totals.join(products.select("product_id", "product_category_name"), "product_id", "left")


def sales_consolidated(orders: DataFrame, lines: DataFrame, products: DataFrame, buyers: DataFrame) -> DataFrame:
    """Revenue and priced items of delivered orders by buyer state and product category."""
    totals = _with_category(_state_product_totals(orders, lines, buyers), products)
    return (
        totals.groupBy("customer_state", "product_category_name")
        .agg(_total().alias("sales_total"), _count().alias("sales_qty_items_sold"))
        .select(
            F.col("customer_state").alias("sales_state"),
            F.col("product_category_name").alias("sales_product_category"),
            "sales_total",
            "sales_qty_items_sold",
        )
    )


def freight_by_state_category(orders: DataFrame, lines: DataFrame, products: DataFrame, buyers: DataFrame) -> DataFrame:
    """Freight beside item revenue, on the rows and groups of ``sales_consolidated``."""
    totals = _with_category(_state_product_totals(orders, lines, buyers, with_freight=True), products)
    grouped = totals.groupBy("customer_state", "product_category_name").agg(
        F.sum("_freight").alias("freight_sum"), F.sum("_sum").alias("sales_sum")
    )
    denominator = F.col("freight_sum") + F.col("sales_sum")
    return grouped.select(
        F.col("customer_state").alias("sales_state"),
        F.col("product_category_name").alias("sales_product_category"),
        cents("freight_sum").alias("freight_total"),
        cents("sales_sum").alias("sales_total"),
        F.when(denominator != 0, F.col("freight_sum").cast("double") / denominator.cast("double")).alias("freight_share"),
    )


def sales_per_category(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and priced items of delivered orders per product category."""
    items = priced_lines(lines, cols=("product_id",))
    per_product = (
        delivered_orders(orders)
        .join(items, "order_id", "left")
        .groupBy("product_id")
        .agg(F.sum("price").alias("_sum"), F.count("price").alias("_cnt"))
    )
    return (
        _with_category(per_product, products)
        .groupBy("product_category_name")
        .agg(_total().alias("sales_total"), _count().alias("items_sold"))
    )


def category_revenue_by_month(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and priced items of delivered orders per product category and purchase month."""
    month = F.trunc(timestamp_of(orders, "order_purchase_timestamp").cast("date"), "month")
    per_product = (
        orders.where(is_delivered())
        .select("order_id", month.alias("purchase_month"))
        .join(priced_lines(lines, cols=("product_id",)), "order_id", "left")
        .groupBy("product_id", "purchase_month")
        .agg(F.sum("price").alias("_sum"), F.count("price").alias("_cnt"))
    )
    return (
        _with_category(per_product, products)
        .groupBy("product_category_name", "purchase_month")
        .agg(_total().alias("sales_total"), _count().alias("items_sold"))
    )


def sales_per_state_by_status(orders: DataFrame, lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Revenue per (buyer state, order status) over all orders, statuses as written."""
    per_order = with_buyer(orders.select("order_id", "customer_id", "order_status"), buyers)
    return (
        per_order.join(line_totals(lines), "order_id", "left")
        .groupBy("customer_state", "order_status")
        .agg(_total().alias("sales_total"), _count().alias("items_sold"))
    )


def sales_per_state_by_month(orders: DataFrame, lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Delivered revenue per buyer state and purchase month (first day of the month)."""
    month = F.trunc(timestamp_of(orders, "order_purchase_timestamp").cast("date"), "month")
    delivered = orders.where(is_delivered()).select("order_id", "customer_id", month.alias("purchase_month"))
    per_order = with_buyer(delivered, buyers)
    return (
        per_order.join(line_totals(lines), "order_id", "left")
        .groupBy("customer_state", "purchase_month")
        .agg(_total().alias("sales_total"), _count().alias("items_sold"))
    )


def sales_per_seller(orders: DataFrame, lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered revenue per seller with the seller's state.

    The partial aggregate by ``seller_id`` runs before the shuffle, so a seller
    holding a large share of the lines costs one row per map task.
    """
    per_seller = (
        delivered_orders(orders)
        .join(priced_lines(lines, cols=("seller_id",)), "order_id", "left")
        .groupBy("seller_id")
        .agg(F.sum("price").alias("_sum"), F.count("price").alias("_cnt"))
    )
    return (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy("seller_id", "seller_state")
        .agg(_total().alias("sales_total"), _count().alias("items_sold"))
    )


def sales_per_seller_state(orders: DataFrame, lines: DataFrame, buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered revenue flowing from seller state to buyer state."""
    per_order = with_buyer(delivered_orders(orders), buyers)
    per_seller = (
        per_order.join(priced_lines(lines, cols=("seller_id",)), "order_id", "left")
        .groupBy("customer_state", "seller_id")
        .agg(F.sum("price").alias("_sum"), F.count("price").alias("_cnt"))
    )
    return (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(_total().alias("sales_total"), _count().alias("items_sold"))
    )


def buyer_revenue(orders: DataFrame, lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Delivered revenue, distinct orders and priced items per person."""
    per_order = with_buyer(delivered_orders(orders), buyers, cols=("customer_unique_id",))
    return (
        per_order.join(line_totals(lines), "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            _count().alias("items_sold"),
            _total().alias("sales_total"),
        )
    )


def sales_fact(orders: DataFrame, lines: DataFrame, products: DataFrame, buyers: DataFrame) -> DataFrame:
    """Line-level delivered sales: order, buyer state, line, product category and price."""
    per_order = with_buyer(delivered_orders(orders), buyers)
    items = lines.select(
        "order_id",
        F.col("order_item_id").try_cast("int").alias("order_item_id"),
        "product_id",
        money_of(lines, "price").alias("price"),
    )
    return (
        per_order.join(items, "order_id", "left")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .select(
            "order_id",
            "customer_id",
            "customer_state",
            "order_item_id",
            "product_id",
            "product_category_name",
            "price",
        )
    )


def top_categories_per_state(consolidated: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories with the highest revenue in each state.

    The window runs over the consolidated report, one row per (state,
    category), so no partition grows with the number of lines.
    """
    w = Window.partitionBy("sales_state").orderBy(
        F.col("sales_total").desc(), F.col("sales_product_category").asc_nulls_last()
    )
    return (
        consolidated.where(F.col("sales_total").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sales_state", F.col("rank").cast("int"), "sales_product_category", "sales_total")
    )


def top_products_by_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products with the highest delivered revenue.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition.
    """
    per_product = (
        delivered_orders(orders)
        .join(priced_lines(lines, cols=("product_id",)), "order_id")
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"), F.count("price").alias("items_sold"))
        .where(F.col("revenue").isNotNull())
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    categories = products.groupBy("product_id").agg(values_agree("product_category_name").alias("product_category_name"))
    ranked = top.join(categories, "product_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "product_id",
        "product_category_name",
        cents("revenue").alias("sales_total"),
        "items_sold",
    )


def rollup_consistency(per_state: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Per state: the per-state total beside the state-by-category report rolled up."""
    rolled = consolidated.groupBy("sales_state").agg(F.sum("sales_total").alias("rolled"))
    left = per_state.select(F.col("sales_customer_state").alias("s1"), F.col("sales_total").alias("per_state_total"))
    joined = left.join(rolled, left["s1"].eqNullSafe(rolled["sales_state"]), "full")
    rolled_total = cents("rolled")
    return joined.select(
        F.coalesce("s1", "sales_state").alias("sales_state"),
        "per_state_total",
        rolled_total.alias("rolled_up_total"),
        F.col("per_state_total").eqNullSafe(rolled_total).alias("agrees"),
    )


def approx_distinct_buyers_per_state(orders: DataFrame, buyers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct persons per buyer state (delivered orders)."""
    per_order = with_buyer(delivered_orders(orders), buyers, cols=("customer_state", "customer_unique_id"))
    return per_order.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("buyers")
    )


def approx_price_percentiles_by_category(lines: DataFrame, products: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Sketch-based median and 90th percentile of line prices per category (any status)."""
    items = priced_lines(lines, cols=("product_id",), by=())
    joined = items.join(products.select("product_id", "product_category_name"), "product_id", "left")
    grouped = joined.groupBy("product_category_name").agg(
        F.count("price").alias("priced_lines"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_p"),
    )
    return grouped.select(
        "product_category_name",
        "priced_lines",
        F.col("_p")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_p")[1].cast("decimal(18,2)").alias("p90"),
    )


def delivery_performance(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Delivered orders per buyer state and purchase month: how many, mean days
    from purchase to delivery, and the share delivered after the estimated date.

    Each delivered order id counts once (repeated rows collapse: earliest
    purchase, latest delivery and estimate); days and lateness use only
    orders whose timestamps read. The order-level aggregate runs before the
    buyer join, so the join meets one row per order.
    """
    per_order = (
        orders.where(is_delivered())
        .groupBy("order_id", "customer_id")
        .agg(
            F.min(timestamp_of(orders, "order_purchase_timestamp")).alias("purchased"),
            F.max(timestamp_of(orders, "order_delivered_customer_date")).alias("delivered"),
            F.max(timestamp_of(orders, "order_estimated_delivery_date")).alias("estimated"),
        )
    )
    days = F.timestamp_diff("SECOND", F.col("purchased"), F.col("delivered")) / F.lit(86_400.0)
    timed = F.col("purchased").isNotNull() & F.col("delivered").isNotNull()
    judged = F.col("delivered").isNotNull() & F.col("estimated").isNotNull()
    states = buyers.select("customer_id", "customer_state").distinct()  # a buyer listed twice must not weigh double
    with_state = with_buyer(per_order, states).withColumn("purchase_month", F.trunc(F.col("purchased").cast("date"), "month"))
    return with_state.groupBy("customer_state", "purchase_month").agg(
        F.countDistinct("order_id").alias("delivered_orders"),
        F.avg(F.when(timed, days)).alias("avg_delivery_days"),
        F.try_divide(
            F.count(F.when(judged & (F.col("delivered") > F.col("estimated")), 1)).cast("double"),
            F.count(F.when(judged, 1)).cast("double"),
        ).alias("late_share"),
    )


def buyer_cohort_retention(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many persons bought, and their share of the cohort.

    One shuffle by person gathers the months of their delivered orders, of which there are
    few; everything after it works on counts. Orders of unknown customers are left out.
    """
    bought = timestamp_of(orders, "order_purchase_timestamp")
    dated = orders.where(is_delivered()).select("customer_id", F.trunc(bought.cast("date"), "month").alias("month")).where("month is not null").distinct()
    persons = buyers.select("customer_id", "customer_unique_id").distinct()
    months = dated.join(persons, "customer_id").groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    each = months.select("cohort_month", F.explode("months").alias("month"))
    counts = each.groupBy("cohort_month", "month").agg(F.count("*").alias("buyers"))
    since = F.months_between("month", "cohort_month").cast("int")
    return counts.select(
        "cohort_month",
        since.alias("months_since"),
        "buyers",
        (F.col("buyers") / F.max("buyers").over(Window.partitionBy("cohort_month"))).alias("share"),
    )
