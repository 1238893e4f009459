"""Lenient integer parsing of text columns exported as strings.

A plain cast is wrong both ways on messy exports: under ANSI mode it throws on
``'abc'``, and ``try_cast`` turns ``'20.0'`` into null, which would wipe out a
goal column written with decimals. The lenient rule keeps the integer part of a
plain decimal and turns everything else into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, then optionally a point and more digits.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

INT32 = "int"
INT64 = "bigint"


def lenient_int(c: Column | str, int_type: str = INT32) -> Column:
    """Integer part of a trimmed decimal string, truncated toward zero, else null.

    ``'20.9'`` -> 20, ``'-3.7'`` -> -3, ``' 7 '`` -> 7; ``'abc'``, ``'1e3'``,
    ``'20,000'``, ``''`` and values outside ``int_type`` -> null. Independent of ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    integer_part = F.regexp_extract(F.trim(c.cast("string")), INTEGER_TEXT, 1)
    return integer_part.try_cast(int_type)
