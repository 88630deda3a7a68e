"""Integer parsing as column expressions.

Two rules are needed:

* ``strict_long`` accepts what ``java.lang.Long.parseLong`` accepts: an
  optional sign followed by decimal digits of any script, read by value, with
  no spaces, separators or exponents, within BIGINT. Anything else is NULL, so
  callers can tell a bad field from a good one.
* ``lenient_int`` is the text-table rule: optional sign and ASCII digits,
  within the target type, else NULL.

Both stay JVM-side (``rlike``, ``translate``, ``try_cast``).
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, as translate() arguments."""
    src, dst = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def strict_long(c: Column | str) -> Column:
    """BIGINT of an optionally signed run of decimal digits (any script); NULL otherwise or on overflow."""
    c = F.col(c) if isinstance(c, str) else c
    src, dst = decimal_digit_map()
    ascii_digits = F.translate(c, src, dst)
    return F.when(c.rlike(r"^[+-]?\p{Nd}+\z"), ascii_digits.try_cast("bigint"))


_RANGES = {"tinyint", "smallint", "int", "bigint"}


def lenient_int(c: Column | str, sql_type: str) -> Column:
    """Integer of an optionally signed run of ASCII digits within ``sql_type``; NULL otherwise."""
    if sql_type not in _RANGES:
        raise ValueError(f"not an integer type: {sql_type}")
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(sql_type))
