"""Time expressions: epoch microseconds, windows, local calendar fields, keys.

Windows are aligned to the Unix epoch and computed from the event's instant,
so results do not depend on the session time zone.  Local calendar fields and
snapshot keys are computed with an explicit zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Snapshot key formats: second key (smallest unit first), minute key, day key.
SECOND_KEY = "ss/mm/HH/dd/MM/yyyy"
MINUTE_KEY = "yyyy/MM/dd/HH/mm"
DAY_KEY = "dd/MM/yyyy"


def micros(ts: Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(ts)


def instant(epoch_micros: Column) -> Column:
    """Timestamp of epoch microseconds."""
    return F.timestamp_micros(epoch_micros)


def floor_to(x: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``x`` (integers, any sign)."""
    return x - F.pmod(x, F.lit(step))


def ceil_to(x: Column, step: int) -> Column:
    """Smallest multiple of ``step`` not below ``x`` (integers, any sign)."""
    return x + F.pmod(-x, F.lit(step))


def tumbling_end(ts: Column, seconds: int) -> Column:
    """Exclusive end of the epoch-aligned tumbling window holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").end


def lookback_ticks(epoch_micros: Column, span_s: int, every_s: int) -> Column:
    """Ticks T (multiples of ``every_s``) whose closed lookback [T - span, T] holds the instant.

    A lookback longer than the tick period covers an instant from more than
    one tick, so the result is an array to explode; it holds at most
    ``span_s // every_s + 1`` ticks.
    """
    step = every_s * MICROS_PER_SECOND
    span = span_s * MICROS_PER_SECOND
    first = ceil_to(epoch_micros, step)
    last = floor_to(epoch_micros + F.lit(span), step)
    return F.when(first <= last, F.sequence(first, last, F.lit(step))).otherwise(
        F.array().cast("array<bigint>")
    )


def closed_lookback_window(ts: Column, span_s: int, every_s: int) -> Column:
    """Sliding ``window()`` whose windows are the closed lookbacks [T - span, T].

    ``window()`` windows exclude their end, so the window is one microsecond
    longer than the lookback and shifted so that its start plus the span falls
    on a tick T (a multiple of ``every_s``).  Streaming aggregations need a
    ``window()`` on the watermarked column to emit closed windows; the tick is
    ``start + span``.
    """
    offset = (-span_s) % every_s
    return F.window(ts, f"{span_s * MICROS_PER_SECOND + 1} microseconds", f"{every_s} seconds", f"{offset} seconds")


def local_wall_clock(ts: Column, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone``, as a TIMESTAMP_NTZ.

    UTC time is counted from the epoch, not taken from the session's wall clock,
    which shows an hour twice when daylight saving time ends.
    """
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(ts: Column, zone: str) -> Column:
    """``yyyy-MM-dd`` of an instant in ``zone``."""
    return F.date_format(local_wall_clock(ts, zone), "yyyy-MM-dd")


def local_hour(ts: Column, zone: str) -> Column:
    """Hour of day of an instant in ``zone``."""
    return F.hour(local_wall_clock(ts, zone))


def time_key(ts: Column, fmt: str, zone: str = "UTC") -> Column:
    """Format an instant as a snapshot key in ``zone``."""
    return F.date_format(local_wall_clock(ts, zone), fmt)


def seconds_interval(seconds: int) -> Column:
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")
