"""Streaming jobs over arriving files.

Inputs are folders that receive new files: service responses, landed CSV
snapshots, order snapshots or order lines. Each job takes the input folder,
an output location and a checkpoint folder, runs with ``availableNow`` (all
data that has arrived, then stop) unless a trigger is given, and can be
started again at any time to pick up new files. Results don't depend on how
many files a load date arrives in or which of them share a batch;
``files_per_batch`` only bounds the size of a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.functions.dates import DATE_COLUMNS, load_date, stamp_from
from lakeshore.functions.values import timestamp_text
from lakeshore.operators import history, sales
from lakeshore.operators.casting import type_line_rows
from lakeshore.plans.history import ORDER_COLUMNS, NumberedVersions
from lakeshore.session import materialize
from lakeshore.sources import feed
from lakeshore.sources.lake import CSV_READ, Lake, dated_schema


def _run(trigger: dict | None, *writers) -> None:
    """Start all queries, then wait for them; if one fails, the others stop too."""
    started = []
    try:
        for writer in writers:
            started.append(writer.trigger(**(trigger or {"availableNow": True})).start())
        for query in started:
            query.awaitTermination()
    finally:
        for query in started:
            query.stop()


def _arriving(spark: SparkSession, inbox: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """Rows of the Parquet files that arrive in ``inbox``."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(inbox)


def land_feed_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    rows_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Parse arriving service responses into class rows stamped with the
    response's date (JSON Lines by date), failures to a quarantine.

    Two queries share the input, each with its own checkpoint and an
    exactly-once file sink, so every response lands once across restarts.
    """
    responses = _arriving(spark, inbox, schema, files_per_batch)
    rows = feed.class_rows(responses, keep=("requested_at",)).withColumns(stamp_from(F.col("requested_at")))
    rows = rows.drop("requested_at")
    bad = feed.quarantine(responses).withColumns(stamp_from(F.col("requested_at")))
    _run(
        trigger,
        rows.writeStream.format("json")
        .option("path", rows_path)
        .option("checkpointLocation", f"{checkpoint}/rows")
        .option("ignoreNullFields", "true")
        .partitionBy(*DATE_COLUMNS),
        bad.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .partitionBy(*DATE_COLUMNS),
    )


def raw_order_lines_stream(
    spark: SparkSession,
    landing_path: str,
    text_schema: StructType,
    raw_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> None:
    """Type landed order-line CSV snapshots into raw Parquet as dates arrive.

    A batch only tells which dates have new files. Each of them is read whole from
    landing and replaces its raw partition, so a date landed again doesn't double.
    """
    schema = dated_schema(text_schema)
    # a date landed again no longer has the files of its first landing
    landed = spark.readStream.schema(schema).options(**CSV_READ).option("ignoreMissingFiles", "true").csv(landing_path)
    day = F.concat_ws("-", *DATE_COLUMNS)

    def convert(batch: DataFrame, _batch_id: int) -> None:
        days = [r["day"] for r in batch.select(day.alias("day")).distinct().collect()]
        if days:
            whole = spark.read.schema(schema).options(**CSV_READ).csv(landing_path).where(day.isin(days))
            writer = type_line_rows(whole).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*DATE_COLUMNS).parquet(raw_path)

    _run(trigger, landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(convert))


def sales_per_state_stream(
    spark: SparkSession,
    lines_inbox: str,
    lines_schema: StructType,
    orders: DataFrame,
    buyers: DataFrame,
    totals_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Running delivered revenue per buyer state while lines stream in.

    Orders and buyers of the date are a fixed side joined to each batch of
    lines; the running sums live in the checkpointed state store and the full
    table of totals is rewritten after every batch (idempotent on replay).
    """
    per_order = materialize(sales.with_buyer(sales.delivered_orders(orders), buyers))  # every batch joins it
    lines = _arriving(spark, lines_inbox, lines_schema, files_per_batch)
    totals = (
        sales.priced_lines(lines)
        .join(per_order, "order_id")
        .groupBy("customer_state")
        .agg(F.sum("price").alias("_sum"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    _run(trigger, totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish))


def sales_per_state_result(spark: SparkSession, orders: DataFrame, buyers: DataFrame, totals_path: str) -> DataFrame:
    """The report from the streamed totals: every state of a delivered order,
    with the streamed sum (NULL where no priced line has arrived)."""
    from lakeshore.functions.values import cents
    from lakeshore.operators.joins import join_null_safe

    states = sales.with_buyer(sales.delivered_orders(orders), buyers).select("customer_state").distinct()
    lake = Lake(spark, totals_path)
    if lake.exists(totals_path):
        totals = spark.read.parquet(totals_path)
    else:
        totals = spark.createDataFrame([], "customer_state string, _sum decimal(28,2)")
    joined = join_null_safe(states, totals, ["customer_state"], "left")
    return joined.select(F.col("customer_state").alias("sales_customer_state"), cents("_sum").alias("sales_total"))


def orders_per_purchase_day_stream(
    spark: SparkSession,
    orders_inbox: str,
    orders_schema: StructType,
    kept_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Keep the purchase time and load date of every arriving order that has both.

    Whether a row is late depends on whole load dates. Spark's own watermark moves
    between the files of one date, so lateness is judged when the result is read.
    """
    orders = _arriving(spark, orders_inbox, orders_schema, files_per_batch)
    events = orders.select("order_id", timestamp_text("order_purchase_timestamp").alias("event_time"), load_date().alias("load_date"))
    events = events.where(F.col("event_time").isNotNull() & F.col("load_date").isNotNull())
    _run(trigger, events.writeStream.format("parquet").option("path", kept_path).option("checkpointLocation", checkpoint))


def orders_per_purchase_day_result(spark: SparkSession, kept_path: str, delay_days: int = 30) -> DataFrame:
    """Distinct orders per purchase day, without late rows.

    A row is late if its purchase time is more than ``delay_days`` before the latest one
    of all earlier load dates.
    """
    events = spark.read.parquet(kept_path)
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)  # over one row per load date
    latest = events.groupBy("load_date").agg(F.max("event_time").alias("latest"))
    marks = latest.select("load_date", (F.max("latest").over(earlier) - F.make_dt_interval(F.lit(delay_days))).alias("mark"))
    in_time = events.join(marks, "load_date").where(F.col("mark").isNull() | (F.col("event_time") >= F.col("mark")))
    return in_time.groupBy(F.to_date("event_time").alias("purchase_day")).agg(F.countDistinct("order_id").alias("orders"))


def current_orders_stream(
    spark: SparkSession,
    orders_inbox: str,
    orders_schema: StructType,
    lake_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Upsert arriving order snapshots into the current-state orders table.

    Each batch is merged into the last complete version and written as a new one, so a run
    may stop at any point. Merging rows again changes nothing.
    """
    store = NumberedVersions(Lake(spark, lake_root), "current_orders")

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        store.replace(history.upsert_arrivals(store.current(), batch, "order_id", ORDER_COLUMNS))

    orders = _arriving(spark, orders_inbox, orders_schema, files_per_batch)
    _run(trigger, orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))


def current_orders_result(spark: SparkSession, lake_root: str) -> DataFrame:
    """The latest version of the streamed current-state orders table."""
    return NumberedVersions(Lake(spark, lake_root), "current_orders").current().select(*ORDER_COLUMNS, "last_load_date")
