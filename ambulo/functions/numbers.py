"""Integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ambulo.functions.text import _col

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_int(c: str | Column) -> Column:
    """An optional sign and ASCII digits, after stripping spaces, as a 32-bit int.

    Anything else (``12.5``, ``1,5``, ``n/a``, blank, NULL, out of range) is NULL.
    """
    stripped = F.trim(_col(c))
    return F.when(stripped.rlike(INTEGER_PATTERN), stripped.try_cast("int"))
