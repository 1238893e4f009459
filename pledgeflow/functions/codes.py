"""Repair and fill of country and currency codes damaged by shifted CSV fields.

A CSV export parsed with the wrong escape character shifts later fields left, so
the boolean ``disable_communication`` lands in ``country`` as the text ``False``
and the country code lands in ``currency``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal a shifted boolean leaves in the country column.
SHIFTED_COUNTRY = "False"
# Missing codes become this; missing numbers become the numeric sentinel.
UNKNOWN = "unknown"
MISSING_NUMBER = -1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_country(country: Column | str, currency: Column | str) -> Column:
    """The raw currency when country is exactly ``'False'``, else the raw country (null stays null)."""
    country, currency = _col(country), _col(currency)
    return F.when(country == F.lit(SHIFTED_COUNTRY), currency).otherwise(country)


def repaired_currency(currency: Column | str) -> Column:
    """The currency when it is exactly three characters long (no trimming), else null."""
    currency = _col(currency)
    return F.when(F.length(currency) == F.lit(3), currency)


def filled_code(c: Column | str, fill: str = UNKNOWN) -> Column:
    """Null becomes ``fill``; ``''`` stays ``''``."""
    return F.coalesce(_col(c), F.lit(fill))


def filled_number(c: Column | str, fill: int = MISSING_NUMBER) -> Column:
    """Null becomes ``fill``. The sentinel can collide with a real value, so it is a parameter."""
    return F.coalesce(_col(c), F.lit(fill))
