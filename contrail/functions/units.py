"""Unit conversions and rounding rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors: metres to feet, metres per second to knots and to feet per minute.
FEET_PER_METRE = 3.28084
KNOTS_PER_MPS = 1.94384
FPM_PER_MPS = 196.85


def round_whole(c: Column) -> Column:
    """Round a double half away from zero to a whole number (bigint); null beyond its range."""
    return F.round(c, 0).try_cast("long")


def altitude_ft(baro_altitude: Column) -> Column:
    return round_whole(baro_altitude * F.lit(FEET_PER_METRE))


def speed_kts(velocity: Column) -> Column:
    return round_whole(velocity * F.lit(KNOTS_PER_MPS))


def vertical_rate_fpm(vertical_rate: Column) -> Column:
    return round_whole(vertical_rate * F.lit(FPM_PER_MPS))


def pct_tenths(k: Column, n: Column) -> Column:
    """100·k/n rounded half up to one decimal in exact integer arithmetic."""
    k = k.cast("long")
    n = n.cast("long")
    return (F.floor((F.lit(2000) * k + n) / (F.lit(2) * n)) / F.lit(10.0)).cast("double")


def round_half_even_whole(c: Column) -> Column:
    """Round to six decimals first (so interpolation noise cannot decide a tie),
    then half to even to a whole number."""
    return F.bround(F.round(c, 6), 0).try_cast("long")


def epoch_to_ts(c: Column) -> Column:
    return F.timestamp_seconds(c)
