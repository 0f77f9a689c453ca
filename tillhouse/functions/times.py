"""Convert epoch milliseconds to days and tumbling window bounds.

``zone`` is an offset such as ``+08:00`` or a region such as ``Europe/Berlin``. The session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

DAY_MS = 86_400_000
UTC_ZONE = "UTC"

# The epoch days of 0001-01-01 and 9999-12-31.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def _to_local_time(epoch_ms: ColumnOrName, zone: str) -> Column:
    """Shift epoch milliseconds by the zone's UTC offset to get local wall-clock time."""
    epoch_ms = as_column(epoch_ms)
    if zone == UTC_ZONE:
        return epoch_ms
    is_in_range = epoch_ms.between(_FIRST_DAY * DAY_MS, (_LAST_DAY + 1) * DAY_MS)
    return F.when(
        is_in_range,
        F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone)),
    )


def to_epoch_day(epoch_ms: ColumnOrName, zone: str = UTC_ZONE) -> Column:
    """Return days since 1970-01-01, which are cheaper to group by and compare than formatted dates."""
    return F.floor(_to_local_time(epoch_ms, zone) / DAY_MS)


def epoch_day_to_date(day: ColumnOrName) -> Column:
    """Convert an epoch day to a date, or null outside the years 1 to 9999."""
    day = as_column(day)
    return F.when(
        day.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(day.try_cast("int"))
    )


def format_epoch_day(day: ColumnOrName) -> Column:
    """Format an epoch day as yyyy-MM-dd."""
    return epoch_day_to_date(day).cast("string")


def format_epoch_day_compact(day: ColumnOrName) -> Column:
    """Format an epoch day as yyyyMMdd."""
    return F.replace(format_epoch_day(day), F.lit("-"))


def format_date(epoch_ms: ColumnOrName, zone: str = UTC_ZONE) -> Column:
    """Format epoch milliseconds as yyyy-MM-dd."""
    return format_epoch_day(to_epoch_day(epoch_ms, zone))


def format_datetime(epoch_ms: ColumnOrName, zone: str = UTC_ZONE) -> Column:
    """Format epoch milliseconds as yyyy-MM-dd HH:mm:ss."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add(
        "SECOND", F.floor(_to_local_time(epoch_ms, zone) / 1000), epoch
    ).cast("string")


def window_start(epoch_ms: ColumnOrName, length_ms: int) -> Column:
    """Return the start of the epoch-aligned window that contains ``epoch_ms``."""
    return as_column(epoch_ms) - F.pmod(epoch_ms, F.lit(length_ms))


def window_labels(
    start_ms: ColumnOrName, length_ms: int, zone: str = UTC_ZONE
) -> dict[str, Column]:
    """Return a window's formatted start (``stt``), end (``edt``) and start date (``cur_date``)."""
    start_ms = as_column(start_ms)
    bounds = {
        "stt": format_datetime(start_ms, zone),
        "edt": format_datetime(start_ms + length_ms, zone),
    }
    return bounds | {"cur_date": format_date(start_ms, zone)}
