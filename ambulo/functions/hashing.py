"""Record fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ambulo.functions.text import _col


def normalized_values(columns: Sequence[str | Column]) -> list[Column]:
    """Raw values as the fingerprint sees them: stripped, upper-cased, NULL as ''."""
    return [F.coalesce(F.upper(F.trim(_col(c))), F.lit("")) for c in columns]


def record_hash(columns: Sequence[str | Column], separator: str = "|", charset: str = "UTF-16LE") -> Column:
    """SHA-256 of the normalised values joined by ``separator``, as 64 upper-case hex digits.

    The text is hashed as UTF-16LE bytes, the encoding of the source system's
    Unicode strings, so fingerprints stay comparable with it.
    """
    joined = F.concat_ws(separator, *normalized_values(columns))
    return F.upper(F.sha2(F.encode(joined, charset), 256))
