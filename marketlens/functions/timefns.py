"""Time helpers for zone-less wall-clock timestamps (``timestamp_ntz``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_HOURS = 4
_TIME_RE = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"


def _int_part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, _TIME_RE, group).try_cast("int")


def combine_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """Publication date plus a clock time given as text.

    The time is trimmed of blanks; ``HH:MM`` gets seconds ``00``.  The result is
    null when either part is missing or the time does not parse.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.trim(F.col(time_col) if isinstance(time_col, str) else time_col)
    secs = F.when(F.regexp_extract(t, _TIME_RE, 3) == "", F.lit(0)).otherwise(_int_part(t, 3))
    return F.when(
        d.isNotNull() & t.rlike(_TIME_RE) & (secs < 60),
        F.try_make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d), _int_part(t, 1), _int_part(t, 2), secs
        ),
    )


def normalise_time_text(time_col: Column | str) -> Column:
    """Trimmed clock text with seconds: ``' 9:05'`` -> ``'9:05:00'``."""
    t = F.trim(F.col(time_col) if isinstance(time_col, str) else time_col)
    return F.when(F.regexp_extract(t, _TIME_RE, 3) == "", F.concat(t, F.lit(":00"))).otherwise(t)


def floor_hours(ts: Column | str, hours: int = BLOCK_HOURS) -> Column:
    """Start of the ``hours``-wide block holding ``ts`` (blocks start at midnight)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour_start = F.date_trunc("hour", c).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", -(F.hour(c) % F.lit(hours)), hour_start)


def floor_minute(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("minute", c).cast("timestamp_ntz")


def block_label(block_start: Column | str, hours: int = BLOCK_HOURS) -> Column:
    """Label of a block such as ``08:00–12:00`` (en dash; the last one ends ``00:00``)."""
    c = F.col(block_start) if isinstance(block_start, str) else block_start
    h = F.hour(c)
    end = (h + F.lit(hours)) % F.lit(24)
    return F.format_string("%02d:00–%02d:00", h, end)


def block_key(block_start: Column | str, hours: int = BLOCK_HOURS) -> Column:
    """``YYYY-MM-DD HH:00–HH:00``: the block's date, a space and its label."""
    c = F.col(block_start) if isinstance(block_start, str) else block_start
    return F.concat(F.date_format(c, "yyyy-MM-dd"), F.lit(" "), block_label(c, hours))


def split_block_key(key: Column | str) -> tuple[Column, Column]:
    """``'2025-03-03 08:00–12:00'`` -> (date, label), split at the first space."""
    c = F.col(key) if isinstance(key, str) else key
    parts = F.split(c, " ", 2)
    return F.to_date(parts[0]).alias("date"), parts[1].alias("interval_4h")


def to_wall_clock(ts: Column | str, zone: str | None = None) -> Column:
    """Zone-less wall-clock time: an instant shown in ``zone``, or a zoned text's
    local reading with its offset dropped when ``zone`` is None."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if zone is None:
        return F.to_timestamp_ntz(F.regexp_replace(c.cast("string"), r"([+-]\d{2}:?\d{2}|Z)$", ""))
    return F.convert_timezone(F.lit(zone), c.cast("timestamp")).cast("timestamp_ntz")
