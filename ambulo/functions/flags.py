"""Yes/no flag normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ambulo.functions.text import _col

# Tokens (after trimming and upper-casing) that mean yes and no.
YES_TOKENS = ("Y", "YES", "1", "TRUE", "T")
NO_TOKENS = ("N", "NO", "0", "FALSE", "F")
INVALID = "X"


def normalize_flag(c: str | Column) -> Column:
    """``Y``, ``N``, NULL for blank or NULL, or ``X`` for any other token."""
    token = F.upper(F.trim(_col(c)))
    return (
        F.when(token.isin(*YES_TOKENS), F.lit("Y"))
        .when(token.isin(*NO_TOKENS), F.lit("N"))
        .when(token.isNull() | (token == F.lit("")), F.lit(None).cast("string"))
        .otherwise(F.lit(INVALID))
    )
