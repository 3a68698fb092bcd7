"""Column expressions shared by the loaders, the mart and the reports.

Every builder returns a ``Column`` made only of built-in Spark functions, so
it stays inside whole-stage code generation. Time expressions are computed
from the instant itself (microseconds since the epoch) rather than through the
session time zone, so the results are the same in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival codes that count as domestic flights (upper-case IATA codes).
DOMESTIC_CODES = (
    "AKX", "ALA", "ATX", "AYK", "BXH", "CIT", "DMB", "DZN", "EKB",
    "GUW", "HSA", "KGF", "KOV", "KSN", "KZO", "NQZ", "PLX", "PPK",
    "PWQ", "SAH", "SCO", "SZI", "TDK", "UKK", "URA", "USJ", "UZR",
)
# Labels of the destination type.
HOME_LABEL = "Kazakhstan"
FOREIGN_LABEL = "International"

# English day names in ISO order, Monday first.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Text patterns the loader accepts before casting.
DIGITS_PATTERN = r"^[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_delay(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, negatives included, passes."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def fill_delay(c: str | Column) -> Column:
    """Delay with NULL and NaN counted as zero, as the mart stores it."""
    return F.coalesce(clean_delay(c), F.lit(0.0))


def utc_hour(c: str | Column) -> Column:
    """Hour 0-23 of an instant in UTC, as BIGINT; NULL stays NULL."""
    micros_of_day = F.pmod(F.unix_micros(_col(c)), F.lit(MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)).cast("long")


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC; NULL stays NULL."""
    micros = F.unix_micros(_col(c))
    day = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def weekday_label(c: str | Column) -> Column:
    """``1_Monday`` ... ``7_Sunday`` for a date; a NULL date gives NULL.

    The leading ISO day number makes text order equal calendar order.
    """
    day = F.weekday(_col(c)) + 1
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.concat(day.cast("string"), F.lit("_"), F.element_at(names, day))


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date."""
    c = _col(c)
    return F.date_sub(c, F.weekday(c))


def destination_type(
    c: str | Column,
    domestic_codes: tuple[str, ...] = DOMESTIC_CODES,
    home_label: str = HOME_LABEL,
) -> Column:
    """Home label for a listed arrival code (case-sensitive), else international.

    A NULL code is international, so the result is never NULL.
    """
    return F.when(_col(c).isin(*domestic_codes), F.lit(home_label)).otherwise(F.lit(FOREIGN_LABEL))


def date_text(c: str | Column) -> Column:
    """A date rendered as ``yyyy-MM-dd`` text (the standard date-to-text cast; no time zone involved)."""
    return _col(c).cast("string")


def is_digits(c: str | Column) -> Column:
    return _col(c).rlike(DIGITS_PATTERN)


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; anything else, including impossible dates, is NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_instant(c: str | Column) -> Column:
    """ISO 8601 date-time with a UTC offset or ``Z`` to TIMESTAMP; otherwise NULL.

    Text without an offset is rejected rather than read in the session zone.
    """
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_number(c: str | Column) -> Column:
    """Digit-only text to BIGINT (leading zeros allowed); otherwise NULL."""
    c = _col(c)
    return F.when(is_digits(c), c.try_cast("long"))
