"""Strict field parsing for price CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.schema import CSV_HEADER_NAMES

# Accepted formats. A cast alone would also accept timestamps, type suffixes, NaN and Infinity.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
NULL_MARKERS = ("", "null", "NaN", "N/A")

# Numbers must fit in float32, the type used in TFRecord files.
NUMBER_LIMIT = 1e38

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"({_QUOTED}|[^,]*+),"
_VALID_FIELD = rf'(?:{_QUOTED}|[^",]*+)'


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding, returning null if invalid."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column, limit: float = NUMBER_LIMIT) -> Column:
    """Parse a decimal number as a double, allowing surrounding spaces.

    Returns null if the text is invalid or the absolute value is not below ``limit``.
    """
    value = text.try_cast("double")
    return F.when((F.abs(value) < limit) & text.rlike(NUMBER_PATTERN), value)


def split_quoted_fields(line: Column | str) -> Column:
    """Split a CSV line into fields. Quoted fields may contain commas and escaped (doubled) quotes."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.transform(
        fields,
        lambda field: F.when(
            field.rlike(rf"\A{_QUOTED}\z"),
            F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"'),
        ).otherwise(field),
    )


def has_valid_quoting(line: Column | str) -> Column:
    """Check that every field either has no quotes or is fully quoted with inner quotes doubled."""
    return F.rlike(line, F.lit(rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"))


def strip_bom(first_line: Column | str) -> Column:
    """Remove one leading byte order mark from a file's first line."""
    return F.regexp_replace(first_line, r"\A\x{FEFF}", "")


def parse_header(first_line: Column | str) -> Column:
    """Split a file's first line into column names."""
    return F.split(strip_bom(first_line), ",")


def get_header_positions(header: Column, allow_extra: bool = False) -> Column:
    """Return the 1-based positions of the date and the six measure columns in ``header``.

    Returns null if a required column is missing or duplicated, or if the header has extra columns
    and ``allow_extra`` is false.
    """
    positions = F.array(
        *(F.array_position(header, name) for name in CSV_HEADER_NAMES)
    ).cast("array<int>")
    checked_names = (
        F.filter(header, lambda name: name.isin(*CSV_HEADER_NAMES))
        if allow_extra
        else header
    )
    return F.when(
        (F.size(checked_names) == len(CSV_HEADER_NAMES)) & (F.array_min(positions) > 0),
        positions,
    )
