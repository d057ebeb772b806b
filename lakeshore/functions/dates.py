"""Load dates and snapshot stamps.

Every source row carries the load date it arrived in as three text columns,
``YEAR``, ``MONTH`` and ``DAY``. Writers always stamp zero-padded parts, but a
partition read back as an integer loses the padding (``3`` instead of ``03``),
so readers compare the parts as integers and both layouts match.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_COLUMNS = ("YEAR", "MONTH", "DAY")

_ISO_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def parse_ref_date(value: str | dt.date) -> dt.date:
    """Return ``value`` as a date; text must be an ISO ``YYYY-MM-DD`` date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DATE.fullmatch(value):
        raise ValueError(f"not an ISO date (YYYY-MM-DD): {value!r}")
    return dt.date.fromisoformat(value)


def reference_date(run_date: str | dt.date) -> dt.date:
    """The load date a run reports on: the day before the run date."""
    return parse_ref_date(run_date) - dt.timedelta(days=1)


def date_parts(ref_date: str | dt.date) -> tuple[str, str, str]:
    """Zero-padded ``(YEAR, MONTH, DAY)`` text of a date."""
    d = parse_ref_date(ref_date)
    return f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"


def _as_int(name: str) -> Column:
    return F.col(name).try_cast("int")


def snapshot_predicate(ref_date: str | dt.date) -> Column:
    """True for rows stamped with ``ref_date``, padded or not.

    On a partitioned layout this is a partition filter, so only the date's
    folders are listed and read.
    """
    d = parse_ref_date(ref_date)
    return (_as_int("YEAR") == d.year) & (_as_int("MONTH") == d.month) & (_as_int("DAY") == d.day)


def snapshot(df: DataFrame, ref_date: str | dt.date) -> DataFrame:
    """The rows of one load date."""
    return df.where(snapshot_predicate(ref_date))


def load_date() -> Column:
    """The load date of a row as a ``date`` column."""
    return F.make_date(_as_int("YEAR"), _as_int("MONTH"), _as_int("DAY"))


def stamp(df: DataFrame, ref_date: str | dt.date) -> DataFrame:
    """Add or replace the date columns with the padded parts of ``ref_date``."""
    year, month, day = date_parts(ref_date)
    return df.withColumns({"YEAR": F.lit(year), "MONTH": F.lit(month), "DAY": F.lit(day)})


def stamp_from(ts: Column) -> dict[str, Column]:
    """Padded date columns taken from a per-row date or timestamp."""
    return {
        "YEAR": F.date_format(ts, "yyyy"),
        "MONTH": F.date_format(ts, "MM"),
        "DAY": F.date_format(ts, "dd"),
    }


def latest_load_date(df: DataFrame) -> dt.date | None:
    """The most recent load date present in ``df`` (one small aggregate)."""
    row = df.select(F.max(load_date()).alias("d")).first()
    return row["d"] if row else None


def load_dates(df: DataFrame) -> list[dt.date]:
    """Every load date present in ``df``, ascending (one row per date)."""
    rows = df.select(load_date().alias("d")).where(F.col("d").isNotNull()).distinct().collect()
    return sorted(r["d"] for r in rows)
