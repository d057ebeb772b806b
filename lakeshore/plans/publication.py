"""Reports that readers see change all at once.

Each publication writes its reports into folders of its own and then adds one row, its
number, to the list of publications::

    published/<database>/<report>/publication=<number>/
    published/<database>/publications/

The names in the catalogue are views of the reports with the highest listed number. So all
names move on together, in the moment the row is there, and a publication that stops before
leaves them at the last complete one. Its files are never read and its number is not used again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.lake import Lake

STOPPED = "the refresh was stopped"


def publish(lake: Lake, reports: Mapping[str, DataFrame], database: str) -> int:
    """Write all ``reports`` and then show them under their names in ``database``; returns the publication's number.

    One publication of a database may run at a time. Reports keep their columns from one
    publication to the next.
    """
    spark, root = lake.spark, lake.path("published", database)
    number = 1 + max((n for name in reports for n in lake.numbers(f"{root}/{name}", "publication")), default=0)
    for name, report in reports.items():
        report.write.parquet(f"{root}/{name}/publication={number}")
    spark.range(number, number + 1, 1, 1).select(F.col("id").alias("number")).write.mode("append").parquet(f"{root}/publications")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, report in reports.items():
        columns = ", ".join(f"`{c}`" for c in report.columns)
        latest = f"(SELECT max(number) FROM parquet.`{root}/publications`)"
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{root}/{name}` WHERE publication = {latest}")
    return number


def published_totals(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """Rows of each published report and the sum of its ``sales_total``, where it has one, as read by name."""
    out = None
    for name in names:
        report = spark.table(f"`{database}`.`{name}`")
        total = F.sum("sales_total") if "sales_total" in report.columns else F.lit(None)
        row = report.agg(F.count("*").alias("rows"), total.cast("decimal(18,2)").alias("sales_total")).select(F.lit(name).alias("table_name"), "rows", "sales_total")
        out = row if out is None else out.unionByName(row)
    return out
