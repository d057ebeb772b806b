"""What delivered orders hold together, and which products make the revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.values import cents, exact_money_of
from lakeshore.operators.running import with_running_total
from lakeshore.operators.sales import delivered_orders
from lakeshore.session import materialize


def products_bought_together(orders: DataFrame, lines: DataFrame, min_orders: int = 2, common_share: float = 1e-3) -> DataFrame:
    """Pairs of products in at least ``min_orders`` baskets of delivered orders, with their lift.

    A basket is the set of products on an order's lines. A pair can't be more frequent than
    its products, so rare products go first. That takes a join by product, where a very common
    one would fill a task of its own: products in more than ``common_share`` of the baskets,
    whose number is bounded by the baskets' mean size over that share, are looked up in a
    broadcast table instead. Pairs then meet by order, and are counted before they are shuffled.
    """
    wanted = delivered_orders(orders).select("order_id").distinct()
    baskets = materialize(lines.select("order_id", "product_id").where("product_id is not null").distinct().join(wanted, "order_id"))
    n = baskets.select("order_id").distinct().count()
    held = materialize(baskets.groupBy("product_id").agg(F.count("*").alias("held")).where(F.col("held") >= min_orders))
    common = F.broadcast(held.where(F.col("held") > common_share * n))
    others = baskets.join(common, "product_id", "left_anti").join(held.where(F.col("held") <= common_share * n), "product_id")
    items = materialize(baskets.join(common, "product_id").unionByName(others))
    a, b = (items.select("order_id", F.col("product_id").alias(f"product_{x}"), F.col("held").alias(f"orders_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count("*").alias("orders"))
    lift = F.col("orders").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.where(F.col("orders") >= min_orders).select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def product_abc_classes(orders: DataFrame, lines: DataFrame, a_share: str = "0.80", b_share: str = "0.95") -> DataFrame:
    """Products by falling delivered revenue, with the running total and a class by its share.

    A product is in class A while the products before it make less than ``a_share`` of the
    revenue, then in B up to ``b_share``, then in C.
    """
    items = lines.select("order_id", "product_id", exact_money_of(lines, "price").alias("price")).where("price is not null and product_id is not null")
    revenue = delivered_orders(orders).join(items, "order_id").groupBy("product_id").agg(F.sum("price").alias("revenue"))
    summed = with_running_total(revenue, [F.desc("revenue"), F.asc("product_id")], "revenue")
    share = lambda s: F.col("before") < F.col("total") * F.lit(s).cast("decimal(4,3)")
    return summed.select(
        "product_id",
        cents("revenue").alias("sales_total"),
        cents(F.col("before") + F.col("revenue")).alias("cumulative_total"),
        F.when(share(a_share), "A").when(share(b_share), "B").otherwise("C").alias("abc_class"),
    )
