"""DuckDB statement of silver (a full refresh of all bronze rows), used to state
what the silver-based jobs return.

The statement mirrors the Spark operators: the same accepted event-time
forms, text cleaning, flag tokens, validation rules, and the twin rule (the
run holding the lowest id of each content keeps its rows). Two engine
differences are bridged: DuckDB trims only what it is told to (``trim(x, ' ')``)
and upper-cases ``ß`` to ``ẞ``, so Spark's ``SS`` is applied first.
"""

from __future__ import annotations

from ambulo import spec


def spark_upper(x: str) -> str:
    """Upper-casing as Spark does it for the letters found in the feed."""
    return f"upper(replace({x}, 'ß', 'SS'))"


_H24 = r"([01]?\d|2[0-3])"
_H12 = r"(0?[1-9]|1[0-2])"
_MIN = r"([0-5]\d)"
_FORMS = {
    "iso": (r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]" + _H24 + ":" + _MIN + r"(?::" + _MIN + r"(?:\.(\d)\d*)?)?)?$", ["y", "mo", "d", "h", "mi", "sec", "f"]),
    "us24": (r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: " + _H24 + ":" + _MIN + r"(?::" + _MIN + r")?)?$", ["mo", "d", "y", "h", "mi", "sec"]),
    "us12": (r"^(\d{1,2})/(\d{1,2})/(\d{4}) " + _H12 + ":" + _MIN + r"(?::" + _MIN + r")? ([AaPp])[Mm]$", ["mo", "d", "y", "h", "mi", "sec", "ap"]),
    "compact": (r"^(\d{4})(\d{2})(\d{2})$", ["y", "mo", "d"]),
}


def _ts_from(s: str, form: str) -> str:
    pattern, names = _FORMS[form]
    p = f"regexp_extract({s}, '{pattern}', {names!r})"
    hour = f"coalesce(TRY_CAST(({p}).h AS INTEGER), 0)" if "h" in names else "0"
    if form == "us12":
        hour = f"(({hour}) % 12 + CASE WHEN upper(({p}).ap) = 'P' THEN 12 ELSE 0 END)"
    mins = f"coalesce(TRY_CAST(({p}).mi AS INTEGER), 0)" if "mi" in names else "0"
    secs = f"coalesce(TRY_CAST(({p}).sec AS INTEGER), 0)" if "sec" in names else "0"
    frac = f"CASE WHEN ({p}).f >= '5' THEN 1 ELSE 0 END" if "f" in names else "0"
    day = f"TRY_CAST(({p}).y || '-' || ({p}).mo || '-' || ({p}).d AS DATE)"
    return f"CAST({day} AS TIMESTAMP) + to_seconds(CAST({hour} * 3600 + {mins} * 60 + {secs} + {frac} AS BIGINT))"


def timestamp_sql(col: str) -> str:
    s = f"trim({col}, ' ')"
    branches = " ".join(f"WHEN regexp_full_match({s}, '{_FORMS[f][0]}') THEN {_ts_from(s, f)}" for f in _FORMS)
    return f"CASE {branches} END"


def flag_sql(col: str) -> str:
    t = f"upper(trim({col}, ' '))"
    return (
        f"CASE WHEN {t} IN ('Y', 'YES', '1', 'TRUE', 'T') THEN 'Y' WHEN {t} IN ('N', 'NO', '0', 'FALSE', 'F') THEN 'N' "
        f"WHEN {col} IS NULL OR trim({col}, ' ') = '' THEN NULL ELSE 'X' END"
    )


def _typed_columns() -> str:
    cols = [
        "bronze_id AS silver_id", "run_id", "file_name", "load_utc", "source_row_num",
        *[f"{timestamp_sql(raw)} AS {typed}" for raw, typed in spec.TIMESTAMP_COLUMNS.items()],
        *[f"nullif(trim({c}, ' '), '') AS {c}" for c in spec.TEXT_COLUMNS],
        *[f"{flag_sql(c)} AS {c}" for c in spec.FLAG_COLUMNS],
        *[
            f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END AS {c}"
            for c in spec.MINUTE_COLUMNS
        ],
        "concat_ws('|', " + ", ".join(f"coalesce({spark_upper(f'trim({c}, chr(32))')}, '')" for c in spec.HASH_ORDER) + ") AS content",
        "incident_dt AS raw_incident_dt",
    ]
    return ",\n  ".join(cols)


def _reject_sql() -> str:
    parts = []
    for error_type, column, test in spec.REJECT_RULES:
        cond = f"{column} IS NULL" if test == "null" else f"{column} = 'X'"
        parts.append(f"WHEN {cond} THEN '{error_type}'")
    return "CASE " + " ".join(parts) + " END"


# Every bronze row typed and classified.
TYPED_SQL = f"""
typed AS (
  SELECT *, {_reject_sql()} AS error_type FROM (
  SELECT
  {_typed_columns()}
  FROM ems_raw))"""

# The silver clean rows of a full refresh (run twin rule).
SILVER_SQL = f"""{TYPED_SQL},
silver AS (
  SELECT *, CAST(incident_dttm AS DATE) AS incident_date FROM (
    SELECT *, arg_min(run_id, silver_id) OVER (PARTITION BY content) AS first_run
    FROM typed WHERE error_type IS NULL)
  WHERE run_id = first_run)"""
