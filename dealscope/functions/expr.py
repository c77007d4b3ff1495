"""Column expressions shared by many operators.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# "Now" for the stored data set; every job takes as_of as a parameter with this default.
DEFAULT_AS_OF = "2026-07-01 00:00:00"

# The primary store: shop id 61, or any shop whose lower-cased name contains "steam".
PRIMARY_SHOP_ID = 61
PRIMARY_SHOP_NAME = "steam"

MICROS_PER_DAY = 86_400_000_000


def ts_literal(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with stored times need no zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_micros(ts: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since the epoch, with no time-zone conversion."""
    return F.timestamp_diff("MICROSECOND", ts_literal(EPOCH_NTZ), ts)


def ntz_from_micros(micros: Column) -> Column:
    """TIMESTAMP_NTZ at ``micros`` after the epoch."""
    return F.timestamp_add("MICROSECOND", micros, ts_literal(EPOCH_NTZ))


def utc_wall_time(instant: Column) -> Column:
    """The UTC wall time (TIMESTAMP_NTZ) of an instant, whatever the session time zone."""
    return ntz_from_micros(F.unix_micros(instant))


def parse_utc_timestamp(text: Column) -> Column:
    """ISO text to its UTC wall time: text with a zone offset (or Z) is converted to UTC;
    text without one is taken as UTC already. NULL when it does not parse."""
    zoned = text.rlike(r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)$")
    return F.when(zoned, utc_wall_time(F.try_to_timestamp(text))).otherwise(
        text.try_cast("timestamp_ntz"))


def is_primary_store(shop_id: str | Column = "shop_id", shop_name: str | Column = "shop_name",
                     primary_id: int = PRIMARY_SHOP_ID, name: str = PRIMARY_SHOP_NAME) -> Column:
    """True when the shop id matches or the lower-cased name contains ``name``.

    A comparison with NULL counts as false, so a row with neither test true is excluded.
    """
    sid = F.col(shop_id) if isinstance(shop_id, str) else shop_id
    sname = F.col(shop_name) if isinstance(shop_name, str) else shop_name
    return F.coalesce(sid == F.lit(primary_id), F.lit(False)) | F.coalesce(
        F.lower(sname).contains(name.lower()), F.lit(False))


def shop_order(shop_id: str | Column = "shop_id") -> Column:
    """Shop id used for ordering and keys: NULL reads as -1."""
    sid = F.col(shop_id) if isinstance(shop_id, str) else shop_id
    return F.coalesce(sid, F.lit(-1))


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Fractional days between two timestamps, as elapsed time (not calendar midnights)."""
    return _micros_between(earlier, later) / F.lit(float(MICROS_PER_DAY))


def _micros_between(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later)


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole elapsed days, floored (a gap of 23 hours is 0 days; -1 hour is -1)."""
    micros = _micros_between(earlier, later)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def round_even(x: Column, decimals: int) -> Column:
    """Round a double half to even at ``decimals`` places on its binary value."""
    scale = float(10 ** decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column) -> Column:
    """Round to a whole number, halves up."""
    return F.floor(x + F.lit(0.5))


def to_double(x: Column) -> Column:
    return x.cast("double")
