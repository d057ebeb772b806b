"""Taking CSV exports of the marketplace into the extracts that all jobs read."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeshore.functions.dates import DATE_COLUMNS, snapshot, stamp
from lakeshore.sources.lake import CSV_READ
from lakeshore.sources.tables import LANDING_SCHEMAS, SOURCE_TABLES, Sources, read_source, source_path


def one_row_per_line(spark: SparkSession, path: str, separator: str = ",") -> bool:
    """Whether no value of a CSV file holds a line break, that is whether each line is a whole row by itself.

    A line with quotes is one if each of its values is either free of quotes or quoted from end to end.
    """
    sep = re.escape(separator)
    value = rf'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|(?:(?!{sep})[^"\r])*+)'
    line = F.col("value")
    doubtful = (line.contains('"') | line.contains("\r")) & ~line.rlike(rf"\A{value}(?:{sep}{value})*+\r?\z")
    return spark.read.option("lineSep", "\n").text(path).where(doubtful).isEmpty()


def read_csv_export(spark: SparkSession, path: str, table: str, separator: str = ",") -> DataFrame:
    """A CSV file with a header as rows of ``table``; columns are found by name, text stays text.

    Many tasks share a large file, unless values hold line breaks: then each file is read by one.
    """
    whole_files = not one_row_per_line(spark, path, separator)
    found = spark.read.options(**CSV_READ | {"multiLine": str(whole_files).lower()}).option("sep", separator).csv(path)
    fields = [f for f in LANDING_SCHEMAS[table].fields if f.name not in DATE_COLUMNS]
    return found.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])


def import_csv(spark: SparkSession, csv_root: str, source_root: str, ref_date: str | dt.date, separator: str = ",") -> list[str]:
    """Add ``<csv_root>/<table>.csv`` of all source tables to the extracts, as of ``ref_date``.

    Returns the tables that were added. One that already has rows of that date is left as
    it is, so an import that stopped part-way is finished by running it again.
    """
    added = []
    for table in SOURCE_TABLES:
        try:
            if not snapshot(read_source(spark, source_root, table), ref_date).isEmpty():
                continue
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        rows = stamp(read_csv_export(spark, f"{csv_root.rstrip('/')}/{table}.csv", table, separator), ref_date)
        rows.write.mode("append").parquet(source_path(source_root, table))
        added.append(table)
    return added


class CsvExports(Sources):
    """The six source tables as CSV exports of one load date; there are no service responses."""

    def __init__(self, spark: SparkSession, root: str, ref_date: str | dt.date, separator: str = ","):
        super().__init__(spark, root.rstrip("/"))
        self.ref_date, self.separator = ref_date, separator
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def _read(self, name: str) -> DataFrame:
        try:
            rows = read_csv_export(self.spark, f"{self.root}/{name}.csv", name, self.separator)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], LANDING_SCHEMAS[name])  # counts as a date without rows
        return stamp(rows, self.ref_date)

    def __contains__(self, name: str) -> bool:
        return name in SOURCE_TABLES
