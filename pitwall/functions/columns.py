"""Built-in-only column expressions used by the loads and reports.

Everything here is a Catalyst expression, so it runs inside whole-stage
codegen; no Python is evaluated per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The source's null marker: the two characters backslash and N.
NULL_MARKER = "\\N"


def marker_to_null(col: Column | str) -> Column:
    """NULL where the value is exactly the null marker, else the value itself."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(c)


def clean_markers(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn the null marker into NULL in the given (default: all top-level string) columns.

    Values that only contain the marker, or pad it with spaces, are kept.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    columns = list(columns)
    if not columns:
        return df
    return df.withColumns({c: marker_to_null(c) for c in columns})


def full_name(name: Column | str) -> Column:
    """'forename surname'; NULL when the struct or either part is NULL."""
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(n.getField("forename"), F.lit(" "), n.getField("surname"))


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Start instant from a date and an ``HH:mm:ss`` clock text, read in UTC.

    NULL when the time is NULL or does not parse; never an error under ANSI mode.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t)
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def drop_midnight(file_date: Column | str) -> Column:
    """The drop date at 00:00 UTC, the run time of that drop's scheduled load."""
    c = F.col(file_date) if isinstance(file_date, str) else file_date
    return F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))


# Lap time text: minutes, colon, two-digit seconds, dot, three-digit milliseconds.
_LAP_TIME = r"^(\d+):([0-5]\d)\.(\d{3})$"
# Stop duration text: seconds with a fraction, or minutes:seconds with a fraction.
_SECONDS = r"^(\d+)\.(\d{1,3})$"
_MIN_SECONDS = r"^(\d+):([0-5]\d)\.(\d{1,3})$"


def _int_group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def _millis_group(c: Column, pattern: str, idx: int) -> Column:
    # A fraction of 1-3 digits is read to the millisecond: '.5' is 500 ms.
    return F.rpad(F.regexp_extract(c, pattern, idx), 3, "0").try_cast("int")


def lap_time_ms(col: Column | str) -> Column:
    """'M:SS.SSS' to milliseconds; NULL for NULL, empty or any other form."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(_LAP_TIME)
    ms = (_int_group(c, _LAP_TIME, 1) * 60000 + _int_group(c, _LAP_TIME, 2) * 1000
          + _int_group(c, _LAP_TIME, 3))
    return F.when(ok, ms)


def duration_ms(col: Column | str) -> Column:
    """A stop duration to milliseconds: 'S.SSS' seconds or 'M:SS.SSS'; NULL if unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    secs = _int_group(c, _SECONDS, 1).cast("long") * 1000 + _millis_group(c, _SECONDS, 2)
    mins = (_int_group(c, _MIN_SECONDS, 1).cast("long") * 60000
            + _int_group(c, _MIN_SECONDS, 2) * 1000 + _millis_group(c, _MIN_SECONDS, 3))
    return F.when(c.rlike(_SECONDS), secs).when(c.rlike(_MIN_SECONDS), mins)


def load_clock(now: Column | str, zone: str = "UTC") -> Column:
    """A UTC instant shown as wall-clock time in ``zone`` (no shift for 'UTC')."""
    c = F.col(now) if isinstance(now, str) else now
    return F.from_utc_timestamp(c, zone)
