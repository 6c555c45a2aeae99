"""Time arithmetic on integer Unix microseconds, which is exact and independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_JULIAN_DATE_OF_UNIX_EPOCH = 2440587.5
_J2000 = datetime(2000, 1, 1, 12, tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - UNIX_EPOCH) // timedelta(microseconds=1)


# The end of year 9999. Later ticks cannot be represented as timestamps.
MAX_TIMESTAMP_US = to_micros(datetime.max)


def instant(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down even for negative dividends. The divisor must be positive."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up. The divisor must be positive."""
    return -floor_div(-dividend, divisor)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(ts: Column | str, period_us: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    return floor_div(F.unix_micros(ts), period_us)


def period_start(ts: Column | str, period_us: int) -> Column:
    """Round ``ts`` down to the start of its period."""
    return F.timestamp_micros(period_index(ts, period_us) * period_us)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, MICROS_PER_DAY).cast("int"))


def julian_midnight(ts: Column | str) -> Column:
    """Return the Julian date of the UTC midnight at or before ``ts``."""
    return period_index(ts, MICROS_PER_DAY) + _JULIAN_DATE_OF_UNIX_EPOCH


def day_fraction(ts: Column | str) -> Column:
    """Return the fraction of the UTC day elapsed at ``ts``, in [0, 1)."""
    return F.pmod(F.unix_micros(ts), MICROS_PER_DAY) / MICROS_PER_DAY


def sidereal_degrees_sql(ts: str) -> str:
    """Build SQL for Greenwich mean sidereal time in degrees, from 0 to 360 (IAU 1982, approximating UT1 by UTC)."""
    centuries = (
        f"((unix_micros({ts}) - {to_micros(_J2000)}) / {36525 * MICROS_PER_DAY}d)"
    )
    seconds = f"67310.54841d + {centuries} * (3164400184.812866d + {centuries} * (0.093104d - 6.2e-6 * {centuries}))"
    revolutions = f"({seconds}) / 86400"
    return f"(({revolutions} - floor({revolutions})) * 360)"


def sidereal_degrees(ts: str) -> Column:
    """Return :func:`sidereal_degrees_sql` as a column."""
    return F.expr(sidereal_degrees_sql(ts))
