"""Tolerant date parsing: the first format that parses wins, else NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = ("yyyy-MM-dd",)
# Accepted order-date spellings, in the order they are tried.
ORDER_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy/MM/dd")
# Ship dates also accept day-first spellings.
SHIP_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy", "yyyy/MM/dd", "d-M-yyyy")
# Web orders try day-first before month-first.
SCREEN_DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "MM/dd/yyyy", "yyyy/MM/dd")
# Epoch-aware order dates: the text formats tried before epoch seconds.
EPOCH_TEXT_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy/MM/dd", "dd-MM-yyyy")
BIRTH_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy/MM/dd", "dd-MM-yyyy", "d-M-yyyy")

# Last day Spark's DateType holds (9999-12-31), in days since 1970-01-01.
_MAX_EPOCH_DAY = 2932896


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: Sequence[str] = ISO_DATE) -> Column:
    """Parse text with the first matching format; unparseable text gives NULL.

    Parsing is strict: two-letter fields need two digits, impossible calendar
    dates fail, and padding is not removed.
    """
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def epoch_seconds_to_date(c: Column | str) -> Column:
    """UTC calendar day of digit-only text read as seconds since 1970-01-01.

    Uses whole-day arithmetic, so the session time zone cannot change it.
    Non-digit text, or a day outside the date range, gives NULL.
    """
    c = _col(c)
    secs = F.when(c.rlike(r"^[0-9]+$"), c.try_cast("decimal(38,0)"))
    days = F.floor(secs / F.lit(86400))
    return F.when(
        days <= F.lit(_MAX_EPOCH_DAY), F.date_from_unix_date(days.cast("int"))
    )


def parse_date_or_epoch(
    c: Column | str, formats: Sequence[str] = EPOCH_TEXT_FORMATS
) -> Column:
    """``parse_date`` with Unix epoch seconds as an opt-in last format."""
    return F.coalesce(parse_date(c, formats), epoch_seconds_to_date(c))


def microseconds(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone, whatever the session's time zone."""
    c = _col(c)
    days = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = days * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
