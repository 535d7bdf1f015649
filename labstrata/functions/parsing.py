"""Parse manually entered text into typed values. Malformed or overflowing values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}"
NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Numbers that round to zero at any scale but have an exponent that a decimal cast cannot handle.
ZERO_OR_UNDERFLOW = r"^[+-]?(?:[0.]++[eE].*|[\d.]++[eE]-0*+\d{6,})\z"


def parse_iso_date(text: Column | str) -> Column:
    """Parse a string that consists entirely of a valid ``yyyy-MM-dd`` date."""
    return regexp_extract(text, ISO_DATE + r"\z", 0).try_cast("date")


def parse_leading_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date at the start of a string."""
    return regexp_extract(text, ISO_DATE, 0).try_cast("date")


def parse_unsigned_int(text: Column | str) -> Column:
    """Parse a string of one to nine ASCII digits as an integer."""
    return regexp_extract(text, r"^\d{1,9}\z", 0).try_cast("int")


def parse_decimal(text: Column | str, data_type: str) -> Column:
    """Parse a number (sign and exponent optional) as ``data_type``, rounding half away from zero."""
    number = regexp_replace(regexp_extract(text, NUMBER, 0), ZERO_OR_UNDERFLOW, "0")
    return number.try_cast(data_type)
