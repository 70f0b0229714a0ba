"""Event-time parsing.

Accepted text forms (after stripping outer spaces):

* ``yyyy-MM-dd`` optionally followed by a space or ``T`` and ``H:mm``,
  ``H:mm:ss`` or ``H:mm:ss.fraction``
* ``M/d/yyyy`` optionally followed by ``H:mm[:ss]`` (24-hour) or
  ``h:mm[:ss] AM|PM`` (12-hour, case-insensitive)
* ``yyyyMMdd``

Month, day and hour may have one or two digits. The calendar date and the
time must exist. A date alone means midnight. A fraction rounds half up to
the whole second, which can move the date. Everything else is NULL.

Each accepted form is one regular expression whose groups already enforce
the hour, minute and second ranges. A single replacement rewrites any text
as ``Y-M-D H:m:s|x``, where ``x`` is the tenth of a second or the letter of
AM or PM, and Spark's own cast reads the time from it (and refuses impossible
calendar dates). The expression per column stays small: the machine code
compiler skips generated methods that grow too long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ambulo.functions.text import _col

_H24 = r"(?:[01]?\d|2[0-3])"
_H12 = r"(?:0?[1-9]|1[0-2])"
_MIN = r"[0-5]\d"

ISO_PATTERN = r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](" + _H24 + ":" + _MIN + ")(?:(:" + _MIN + r")(?:\.(\d)\d*)?)?)?"
US24_PATTERN = r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (" + _H24 + ":" + _MIN + "(?::" + _MIN + ")?))?"
US12_PATTERN = r"(\d{1,2})/(\d{1,2})/(\d{4}) (" + _H12 + ":" + _MIN + "(?::" + _MIN + ")?) ([AaPp])[Mm]"
COMPACT_PATTERN = r"(\d{4})(\d{2})(\d{2})"

# One anchored alternation of the four forms, and last of whatever else. Groups:
# ISO 1-6, US 24-hour 7-10, US 12-hour 11-15, compact 16-18. Groups of the
# alternatives that did not match are replaced by empty text, so one template
# serves all forms; other text leaves no date to read.
ANY_PATTERN = r"\A(?:(?:" + "|".join((ISO_PATTERN, US24_PATTERN, US12_PATTERN, COMPACT_PATTERN)) + r")\z|[\s\S]*+\z)"
CANONICAL = "$1$9$13$16-$2$7$11$17-$3$8$12$18 $4$5$10$14|$6$15"

# The commonest form. Such text is canonical but for the mark, so it needs no replacement.
PLAIN_PATTERN = r"\A\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):" + _MIN + ":" + _MIN + r"\z"

# Names of the accepted forms, as reported by :func:`timestamp_form`.
FORMS = ("iso_datetime", "iso_date", "us_24h", "us_12h", "us_date", "compact_date", "blank", "invalid")


def canonical_time(c: str | Column) -> Column:
    """Event-time text as ``Y-M-D H:m:s|x`` (see above), with nothing between the
    signs for parts that are absent; ``-- |`` if the text matches no accepted form."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_PATTERN), F.concat(text, F.lit("|"))).otherwise(F.regexp_replace(text, ANY_PATTERN, CANONICAL))


def time_of(canonical: Column) -> Column:
    """The ``timestamp_ntz`` that a :func:`canonical_time` states; NULL when there is none."""
    stated, mark = F.substring_index(canonical, "|", 1).try_cast("timestamp_ntz"), F.right(canonical, F.lit(1))
    noon_hour = F.hour(stated) == 12
    seconds = (
        F.when(mark.between("5", "9"), 1)
        .when(mark.isin("P", "p") & ~noon_hour, 12 * 3600)
        .when(mark.isin("A", "a") & noon_hour, -12 * 3600)
        .otherwise(0)
    )
    # most texts end in the bare mark and state the time as it is; adding seconds takes longer than all the rest
    return F.when(canonical.endswith("|"), stated).otherwise(F.timestamp_add("SECOND", seconds, stated))


def parse_timestamp(c: str | Column) -> Column:
    """Parse event-time text into a whole-second ``timestamp_ntz``; NULL when invalid."""
    return time_of(canonical_time(c))


def timestamp_form(c: str | Column, canonical: Column | None = None) -> Column:
    """Which accepted form a raw time value takes (see :data:`FORMS`).

    ``canonical`` may give the value's :func:`canonical_time` where a column holds it already.
    """
    text, canonical = F.trim(_col(c)), canonical_time(c) if canonical is None else canonical
    has_time = canonical.contains(":")
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit("blank"))
        .when(F.substring_index(canonical, "|", 1).try_cast("timestamp_ntz").isNull(), F.lit("invalid"))
        .when(text.contains("/"), F.when(text.rlike("[Mm]$"), F.lit("us_12h")).when(has_time, F.lit("us_24h")).otherwise(F.lit("us_date")))
        .when(text.contains("-"), F.when(has_time, F.lit("iso_datetime")).otherwise(F.lit("iso_date")))
        .otherwise(F.lit("compact_date"))
    )
