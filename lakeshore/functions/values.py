"""Typing of text values and the money rules of the reports.

Sources hold money and timestamps as text. A money value is its text with the
surrounding blanks removed, read as a decimal with two places; anything else
(``''``, ``'abc'``, ``'n/a'``, a decimal comma as in ``'12,50'``) is NULL. A
timestamp must read exactly ``yyyy-MM-dd HH:mm:ss`` and is kept without a time
zone. Sums are taken over decimals, so they are exact, and rounded half up to
cents once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)

# The only status that counts as a sale; compared exactly, case and blanks included.
DELIVERED = "delivered"

_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def money(c: Column | str) -> Column:
    """Money text -> decimal(18,2), NULL when the text is not a number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c).try_cast(MONEY)


def money_of(df, name: str) -> Column:
    """``name`` of ``df`` as money: typed decimals pass through, text is parsed."""
    from pyspark.sql.types import DecimalType as _Decimal

    if isinstance(df.schema[name].dataType, _Decimal):
        return F.col(name).cast(MONEY)
    return money(name)


def exact_money_of(df, name: str) -> Column:
    """``name`` of ``df`` as money with all its decimals (ten at most), for sums that are rounded at the end."""
    from pyspark.sql.types import DecimalType as _Decimal

    value = F.col(name) if isinstance(df.schema[name].dataType, _Decimal) else F.trim(F.col(name))
    return value.try_cast(DecimalType(26, 10))


def timestamp_of(df, name: str) -> Column:
    """``name`` of ``df`` as timestamp_ntz: typed values pass through, text is parsed."""
    from pyspark.sql.types import StringType as _String

    if isinstance(df.schema[name].dataType, _String):
        return timestamp_text(name)
    return F.col(name).cast("timestamp_ntz")


def timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text -> timestamp_ntz; any other text -> NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def cents(c: Column | str) -> Column:
    """Round an exact decimal sum half up to cents."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def is_delivered(c: Column | str = "order_status") -> Column:
    """True for the exact status ``delivered``."""
    c = F.col(c) if isinstance(c, str) else c
    return c == F.lit(DELIVERED)


def values_agree(c: Column | str) -> Column:
    """Aggregate: the group's single value, or NULL if its rows differ.

    A NULL among non-NULL values counts as a difference. Built on
    ``collect_set`` so it runs as a hash aggregate (min and max of text would
    force a sort-based one); a group's set holds its distinct values only.
    """
    c = F.col(c) if isinstance(c, str) else c
    distinct = F.collect_set(c)
    return F.when((F.count(c) == F.count(F.lit(1))) & (F.size(distinct) == 1), F.get(distinct, 0))
