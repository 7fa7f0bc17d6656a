"""Date parsing and date part extraction, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

ISO_DATE = "yyyy-MM-dd"

# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, fmt: str = ISO_DATE) -> Column:
    """Parse ``text`` strictly, returning null unless the entire string is a valid date in ``fmt``.

    The format must contain ``yyyy``, ``MM`` and ``dd`` and may contain ``HH``, ``mm`` and ``ss``. Each
    field letter matches one digit, and all other characters match literally. The input is not trimmed and
    the format is never inferred, since confusing day-first and month-first dates silently corrupts data.
    """
    tokens = re.split(f"({'|'.join(_FIELD_PATTERNS)})", fmt)
    date_fields = ISO_DATE.split("-")
    if any(tokens.count(field) != 1 for field in date_fields):
        raise ValueError(
            f"A date layout needs yyyy, MM and dd once each, unlike {fmt!r}."
        )
    pattern = "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
    date_parts = [
        F.substring(text, fmt.index(field) + 1, len(field)) for field in date_fields
    ]
    iso_text = text if fmt == ISO_DATE else F.concat_ws("-", *date_parts)
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def detect_date_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the first format that parses ``text`` as a valid date, or null if none does."""
    return F.coalesce(
        *[F.when(parse_date(text, fmt).isNotNull(), fmt) for fmt in formats]
    )


def as_date(
    value: Column, data_type: DataType, formats: Sequence[str] = (ISO_DATE,)
) -> Column:
    """Convert to a date, in UTC for ``TimestampType``. Parse non-temporal types with the first matching format."""
    if isinstance(data_type, TimestampType):
        return to_utc_date(value)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return value.cast("date")
    return F.coalesce(*[parse_date(value.cast("string"), fmt) for fmt in formats])


def extract_date_parts(date: Column, prefix: str) -> dict[str, Column]:
    """Return month, day of month and day of week (Monday is 0) columns, named ``<prefix>_<part>``."""
    return {
        f"{prefix}_month": F.month(date),
        f"{prefix}_day": F.dayofmonth(date),
        f"{prefix}_dayofweek": F.weekday(date),
    }


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
