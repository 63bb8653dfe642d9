"""Local-time text to instants and back, independent of the session time zone.

Log lines carry wall-clock times of a fixed zone (UTC+8 by default). Parsing
appends that offset to the text and reads it with an offset pattern, so the
instant never depends on ``spark.sql.session.timeZone``. Rendering shifts the
epoch by the offset and formats a zone-free timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_OFFSET = "+08:00"

LOG_PATTERN = "dd/MMM/yyyy:HH:mm:ss"
LOG_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

ZH_SHAPE = r"^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日,星期.,[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ZH_WEEKDAY = r",星期.,"

# Chinese weekday names in dayofweek() order: Sunday first, then Monday..Saturday.
ZH_WEEKDAYS = ["日", "一", "二", "三", "四", "五", "六"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _offset_minutes(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 60 + int(minutes))


def _parse_at_offset(text: Column, pattern: str, offset: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit(" " + offset)), F.lit(pattern + " XXX"))


def parse_log_time(text: Column | str, offset: str = DEFAULT_OFFSET) -> Column:
    """'05/Mar/2026:14:03:09' at the given offset to a TIMESTAMP; NULL if malformed."""
    t = _c(text)
    return F.when(t.rlike(LOG_SHAPE), _parse_at_offset(t, LOG_PATTERN, offset))


def parse_zh_time(text: Column | str, offset: str = DEFAULT_OFFSET) -> Column:
    """'2026年3月5日,星期四,14:03:09' at the given offset to a TIMESTAMP.

    The weekday is dropped unread, so a wrong weekday does not matter; an
    impossible date such as 2月30日 or any other form gives NULL.
    """
    t = _c(text)
    no_weekday = F.regexp_replace(t, ZH_WEEKDAY, ",")
    return F.when(t.rlike(ZH_SHAPE), _parse_at_offset(no_weekday, "yyyy年M月d日,HH:mm:ss", offset))


def local_wall_clock(epoch_ms: Column | str, offset: str = DEFAULT_OFFSET) -> Column:
    """The zone-free local date-time (TIMESTAMP_NTZ) of an epoch at the offset."""
    shift = _offset_minutes(offset) * 60_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _c(epoch_ms) + F.lit(shift), epoch)


def local_date(instant: Column | str, offset: str = DEFAULT_OFFSET) -> Column:
    """Calendar date of an instant at the offset."""
    return F.to_date(local_wall_clock(F.unix_millis(_c(instant)), offset))


def local_hour(instant: Column | str, offset: str = DEFAULT_OFFSET) -> Column:
    """Hour of the day, 0 to 23, of an instant at the offset."""
    return F.hour(local_wall_clock(F.unix_millis(_c(instant)), offset))


def render_log_style(epoch_ms: Column | str, offset: str = DEFAULT_OFFSET) -> Column:
    """Epoch milliseconds as 'dd/MMM/yyyy:HH:mm:ss' local time."""
    return F.date_format(local_wall_clock(epoch_ms, offset), LOG_PATTERN)


def render_zh_style(epoch_ms: Column | str, offset: str = DEFAULT_OFFSET) -> Column:
    """Epoch milliseconds as 'yyyy年MM月dd日,星期X,HH:mm:ss' with the true weekday."""
    wall = local_wall_clock(epoch_ms, offset)
    weekday = F.element_at(F.array(*[F.lit(d) for d in ZH_WEEKDAYS]), F.dayofweek(wall))
    return F.concat(
        F.date_format(wall, "yyyy年MM月dd日"), F.lit(",星期"), weekday, F.lit(","),
        F.date_format(wall, "HH:mm:ss"),
    )
