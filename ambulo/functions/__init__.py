"""Column expressions: pure builders of ``pyspark.sql.Column`` values.

Everything here stays inside Spark's JVM expression engine (no Python UDFs),
so it runs under whole-stage code generation.
"""

from ambulo.functions.text import clean_text, match_key, strip_spaces
from ambulo.functions.timestamps import parse_timestamp, timestamp_form
from ambulo.functions.numbers import parse_int
from ambulo.functions.flags import normalize_flag
from ambulo.functions.hashing import record_hash

__all__ = [
    "clean_text",
    "match_key",
    "strip_spaces",
    "parse_timestamp",
    "timestamp_form",
    "parse_int",
    "normalize_flag",
    "record_hash",
]
