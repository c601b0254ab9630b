"""Column expressions over readings: validity, parsing and the small scalar transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorfield import config
from sensorfield.config import Box


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Characters of white space in any script, as header names, fields and handles may carry them.
WHITE_SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def stripped(c: Column | str) -> Column:
    """Text without white space of any kind at either end."""
    return F.trim(col(c), F.lit(WHITE_SPACE))


def is_finite(c: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def in_box(lon: Column | str = "lon", lat: Column | str = "lat", box: Box = config.BOX) -> Column:
    """True when both coordinates are non-null and inside the inclusive box."""
    lon, lat = col(lon), col(lat)
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & lon.between(box.lon_min, box.lon_max)
        & lat.between(box.lat_min, box.lat_max)
    )


def id_in_range(c: Column | str = "sensor_id", lo: int = config.MOBILE_ID_MIN,
                hi: int = config.MOBILE_ID_MAX) -> Column:
    c = col(c)
    return c.isNotNull() & c.between(lo, hi)


def log_safe(c: Column | str = "cpm", floor: float = config.LOG_FLOOR) -> Column:
    """Replace readings <= 0 by ``floor`` so they can be drawn on a log axis; others stay."""
    c = col(c)
    return F.when(c <= 0, F.lit(floor)).otherwise(c)


def severity(c: Column | str = "cpm", lo: float = config.SEVERITY_LO, hi: float = config.SEVERITY_HI,
             exponent: float = config.SEVERITY_EXPONENT) -> Column:
    """Hotspot score in [0, 1]: the reading's place between ``lo`` and ``hi`` on a power scale."""
    clipped = F.least(F.greatest(col(c), F.lit(lo)), F.lit(hi))
    return F.pow((clipped - F.lit(lo)) / F.lit(hi - lo), F.lit(exponent))


def user_or_null(c: Column | str = "user_id",
                 missing: Sequence[str] = config.MISSING_USER_TOKENS) -> Column:
    """The user handle as given, or null when it is one of the tokens that mean "no user"."""
    c = col(c)
    return F.when(c.isNull() | c.isin(*missing), F.lit(None).cast("string")).otherwise(c)


# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A wall-clock time: date, a space or T, time, optional fraction of a second.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def decimal_or_null(text: Column) -> Column:
    """The double written by decimal text, else null; may be infinite for a huge exponent."""
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def finite_or_null(value: Column) -> Column:
    """The value when it is finite, else null."""
    return F.when(is_finite(value), value)


def integral_or_null(value: Column) -> Column:
    """The value as a bigint when it is a whole number within range, else null."""
    ok = (value == F.floor(value)) & (F.abs(value) < F.lit(9.2e18))
    return F.when(ok, value.cast("long"))


def whole_number_or_null(text: Column) -> Column:
    """The bigint written by digits with no fraction or one of zeros (``7``, ``7.0``), exact where a
    double would round it, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.substring_index(text, ".", 1)).try_cast("bigint")


def parse_time(text: Column) -> Column:
    """A ``timestamp_ntz`` from ``YYYY-MM-DD HH:MM:SS[.fff]`` (space or T), else null."""
    return F.when(text.rlike(TIME_PATTERN), F.regexp_replace(text, "T", " ")).try_cast("timestamp_ntz")
