"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def clean_text(c: str | Column) -> Column:
    """Strip outer spaces and turn an empty result into NULL; case is kept."""
    stripped = strip_spaces(c)
    return F.when(stripped != F.lit(""), stripped)


def match_key(c: str | Column, case_sensitive: bool = False) -> Column:
    """Key used to match a value against dimension members.

    Upper-cased (full Unicode mapping) unless ``case_sensitive``; NULL is
    compared as empty text so that NULL matches NULL in an equi-join.
    """
    value = _col(c) if case_sensitive else F.upper(_col(c))
    return F.coalesce(value, F.lit(""))
