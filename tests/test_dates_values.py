"""Load-date parsing and value typing."""

import datetime as dt
from decimal import Decimal

import pytest

from lakeshore.functions.dates import date_parts, parse_ref_date, reference_date
from lakeshore.functions.values import money, timestamp_text


def test_ref_dates_must_be_iso():
    with pytest.raises(ValueError):
        parse_ref_date("2025-5-2")
    with pytest.raises(ValueError):
        parse_ref_date("2025-02-30")
    assert parse_ref_date("2025-05-02") == dt.date(2025, 5, 2)


def test_reference_date_is_the_day_before_the_run():
    assert reference_date("2024-03-01") == dt.date(2024, 2, 29)
    assert date_parts("2024-02-09") == ("2024", "02", "09")


def test_money_and_timestamp_text(spark):
    rows = [(" 5.00 ", "2024-01-31 10:00:00"), ("12,50", "2024-13-45 25:61:00"), ("abc", "2024-01-31"), ("", "2024-1-31 10:00:00"), (None, None)]
    df = spark.createDataFrame(rows, "m string, t string").select(money("m").alias("m"), timestamp_text("t").alias("t"))
    got = [tuple(r) for r in df.collect()]
    assert got == [(Decimal("5.00"), dt.datetime(2024, 1, 31, 10)), (None, None), (None, None), (None, None), (None, None)]
