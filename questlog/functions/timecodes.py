"""Time offsets into a recording, and UTC instants.

Game time ``t`` is elapsed time written ``HH:MM:SS`` (hours may pass 99); it has
no date, so it is converted to whole seconds rather than cast to a time type.
Instants are handled as microseconds since the epoch so that days and buckets do
not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# An ISO-8601 instant as produced by the enrichment: date 'T' time, an optional
# fraction of up to six digits, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


def offset_to_seconds(t: Column) -> Column:
    """``HH:MM:SS``, ``MM:SS`` or ``SS`` to whole seconds, with no range check.

    Each part is an optionally signed ASCII integer. More than three parts, an
    empty or non-integer part, a total beyond BIGINT, an empty string or null give null.
    """
    parts = F.split(t, ":", -1)
    well_formed = (F.size(parts) <= 3) & F.forall(parts, lambda p: p.rlike(r"^[+-]?[0-9]+\z"))
    total = F.aggregate(parts, F.lit(0).cast("bigint"), lambda acc, p: F.try_add(F.try_multiply(acc, F.lit(60)), p.try_cast("bigint")))
    return F.when(well_formed, total)


def seconds_to_offset(seconds: Column) -> Column:
    """Seconds to ``HH:MM:SS``: truncates the fraction, never wraps the hours."""
    s = seconds.cast("bigint")
    text = F.format_string(
        "%02d:%02d:%02d",
        F.floor(s / 3600).cast("bigint"),
        F.floor((s % 3600) / 60).cast("bigint"),
        s % 60,
    )
    return F.when(s.isNotNull(), text)


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant with 'Z' or an offset; null when it does not parse."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def bucket_start(ts: Column, width_micros: int) -> Column:
    """Start of the fixed-width bucket holding ``ts``, aligned to the epoch in UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_micros)))


def utc_iso_micros(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` in UTC."""
    in_utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(in_utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def interval_micros(interval: str) -> int:
    """Width of a fixed interval such as ``'1 hour'``, ``'15 minutes'`` or ``'1 day'``."""
    amount, unit = interval.strip().split(None, 1)
    unit = unit.strip().lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": MICROS_PER_DAY,
        "week": 7 * MICROS_PER_DAY,
    }[unit]
    return int(float(amount) * scale)
