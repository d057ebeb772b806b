"""The lake's three layers on a file system: landing, raw and curated.

Layout below one root::

    landing/<table>/YEAR=yyyy/MONTH=mm/DAY=dd/   CSV with a header, or JSON Lines, both gzipped
    raw/<table>/YEAR=yyyy/MONTH=mm/DAY=dd/       typed Parquet
    curated/report=<report>/                     whole-table reports (format is a parameter)

Dated writes replace only the partitions they write (dynamic partition
overwrite), so other dates are kept; Spark's commit protocol stages each
write and moves it in at job commit, so readers never see a half-written
partition. A date rewritten without rows becomes an empty partition. Date
parts are always written zero-padded and read back as text. A report in a file
format is one such partition too, so a failed write leaves the previous one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore.functions.dates import DATE_COLUMNS, date_parts

LANDING, RAW, CURATED = "landing", "raw", "curated"

# CSV settings for a lossless text round trip: blanks are kept, quotes are
# doubled, an empty string stays distinct from NULL, and values may span lines.
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field (a NULL as written) is reported as the
# NUL character, which text data never holds, so it cannot be confused with
# a quoted empty string.
CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# Rows per output file, so files stay bounded however large a partition is.
MAX_RECORDS_PER_FILE = 5_000_000
# Text can't be split where it is compressed or values may span lines, so its files stay small enough for one task each.
MAX_TEXT_RECORDS_PER_FILE = 500_000
# Landed text takes several times the room of the typed tables, so it is compressed, at the fastest level.
TEXT_FILES = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": MAX_TEXT_RECORDS_PER_FILE}
# Formats whose writers can stage one partition and move it in when the whole write has succeeded.
FILE_FORMATS = ("parquet", "orc", "json", "csv")


def dated_schema(schema: StructType) -> StructType:
    """``schema`` with the date columns as text partition columns."""
    fields = [f for f in schema.fields if f.name not in DATE_COLUMNS]
    return StructType(fields + [StructField(c, StringType()) for c in DATE_COLUMNS])


class Lake:
    """Readers and writers for one lake root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def report_path(self, name: str) -> str:
        return self.path(CURATED, f"report={name}")

    # -- existence -----------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def partition_exists(self, layer: str, table: str, ref_date: str | dt.date) -> bool:
        y, m, d = date_parts(ref_date)
        return bool(self._files(f"{self.path(layer, table)}/YEAR={y}/MONTH={m}/DAY={d}"))

    def numbers(self, path: str, key: str) -> list[int]:
        """The numbers of all folders ``<key>=<number>`` right below ``path``, complete or not."""
        fs, p = self._fs(path)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return [int(n.removeprefix(f"{key}=")) for n in names if n.startswith(f"{key}=")]

    # -- writes that replace one partition -----------------------------
    def _files(self, path: str) -> set[str]:
        """The data files right below ``path``."""
        fs, p = self._fs(path)
        names = {s.getPath().getName() for s in fs.listStatus(p)} if fs.exists(p) else set()
        return {n for n in names if not n.startswith(("_", "."))}

    def _replace(self, df: DataFrame, path: str, by: tuple[str, ...], fmt: str, options: dict, partition: str | None) -> None:
        """Write ``df`` below ``path``, replacing the partitions that it has rows for.

        Without rows Spark replaces nothing. So where ``partition``, the folder that all
        rows belong to, holds the same files as before, it is overwritten with none.
        """
        before = partition and self._files(f"{path}/{partition}")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by)
        writer.options(**options).format(fmt).save(path)
        if partition and self._files(f"{path}/{partition}") == before:
            df.drop(*by).where(F.lit(False)).write.mode("overwrite").options(**options).format(fmt).save(f"{path}/{partition}")

    def _write_dated(self, df: DataFrame, layer: str, table: str, fmt: str, options: dict, day: str | dt.date | None) -> None:
        partition = day and "/".join(f"{c}={v}" for c, v in zip(DATE_COLUMNS, date_parts(day)))
        self._replace(df, self.path(layer, table), DATE_COLUMNS, fmt, options, partition)

    # Give ``day`` where all rows carry that load date: it is then replaced even if there are none.
    def write_csv(self, df: DataFrame, table: str, layer: str = LANDING, day: str | dt.date | None = None) -> None:
        self._write_dated(df, layer, table, "csv", CSV_WRITE | TEXT_FILES, day)

    def write_json(self, df: DataFrame, table: str, layer: str = LANDING, day: str | dt.date | None = None) -> None:
        self._write_dated(df, layer, table, "json", {"ignoreNullFields": "true"} | TEXT_FILES, day)

    def write_parquet(self, df: DataFrame, table: str, layer: str = RAW, day: str | dt.date | None = None) -> None:
        self._write_dated(df, layer, table, "parquet", {"maxRecordsPerFile": MAX_RECORDS_PER_FILE}, day)

    # -- dated reads ---------------------------------------------------
    def read_csv(self, table: str, schema: StructType, layer: str = LANDING) -> DataFrame:
        return self.spark.read.schema(dated_schema(schema)).options(**CSV_READ).csv(self.path(layer, table))

    def read_json(self, table: str, schema: StructType, layer: str = LANDING) -> DataFrame:
        return self.spark.read.schema(dated_schema(schema)).option("mode", "FAILFAST").json(self.path(layer, table))

    def read_parquet(self, table: str, schema: StructType | None = None, layer: str = RAW) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(dated_schema(schema))
        return reader.parquet(self.path(layer, table))

    # -- curated reports -----------------------------------------------
    def write_report(self, df: DataFrame, name: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
        """Write a whole report, by default replacing the previous one.

        ``fmt`` is any installed data source and ``mode`` any save mode
        (``overwrite``, ``append``, ``error``, ``ignore``); an unavailable
        format raises instead of falling back. In a file format the previous
        report stays whole until the new one has been written in full.
        """
        path = self.report_path(name)
        if mode == "overwrite" and fmt in FILE_FORMATS:
            self._replace(df.withColumn("report", F.lit(name)), f"{self.root}/{CURATED}", ("report",), fmt, {}, f"report={name}")
        else:
            df.write.mode(mode).format(fmt).save(path)
        return path

    def read_report(self, name: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.report_path(name))

    # -- inventory -----------------------------------------------------
    def partition_counts(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Rows per date partition of one stored table."""
        return df.groupBy(*DATE_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), *DATE_COLUMNS, "rows"
        )

    def report_count(self, df: DataFrame, table: str) -> DataFrame:
        """Rows of an undated report, with NULL date parts."""
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(CURATED).alias("layer"),
            F.lit(table).alias("table_name"),
            *[F.lit(None).cast("string").alias(c) for c in DATE_COLUMNS],
            "rows",
        )
