"""Record datetimes are text of variable precision, from a year alone to seconds.

Text keeps the precision a timestamp would lose and sorts in time order for
equal precision, so bounds compare as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five allowed shapes: YYYY, YYYY-MM, YYYY-MM-DD, YYYY-MM-DD HH:MM and
# YYYY-MM-DD HH:MM:SS, with ASCII digits only. ``\z`` rather than ``$``
# because a Java ``$`` also matches before a trailing newline.
DATETIME_SHAPE = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_datetime_shape(c: Column | str) -> Column:
    return _col(c).rlike(DATETIME_SHAPE)


def _part(c: Column, start: int, length: int) -> Column:
    return F.when(F.length(c) >= start + length - 1, F.substring(c, start, length).cast("int"))


def is_calendar_valid(c: Column | str) -> Column:
    """True when well-shaped text names a real Gregorian moment (null parts are not checked)."""
    s = _col(c)
    year = F.substring(s, 1, 4).cast("int")
    month = _part(s, 6, 2)
    day = _part(s, 9, 2)
    hour = _part(s, 12, 2)
    minute = _part(s, 15, 2)
    second = _part(s, 18, 2)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(month.isin(4, 6, 9, 11), 30)
        .when(month == 2, F.when(leap, 29).otherwise(28))
    )
    ok_month = month.isNull() | month.between(1, 12)
    ok_day = day.isNull() | (month.between(1, 12) & day.between(1, month_days))
    ok_hour = hour.isNull() | hour.between(0, 23)
    ok_minute = minute.isNull() | minute.between(0, 59)
    ok_second = second.isNull() | second.between(0, 59)
    return ok_month & ok_day & ok_hour & ok_minute & ok_second


def render_datetime(c: Column | str, pattern: str | None = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a date or timestamp column as record datetime text at the given precision.

    Without a pattern a timestamp shows its seconds and, where there is one, its
    fraction, which the shape check then rejects. Timestamps without a zone
    render the same under any session time zone.
    """
    if pattern is not None:
        return F.date_format(_col(c), pattern)
    fraction = F.date_format(_col(c), ".SSSSSS")
    return F.concat(F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss"), F.when(fraction == ".000000", "").otherwise(F.rtrim(fraction, F.lit("0"))))
