"""Strict field parsers for text exports. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf'\G({_QUOTED_FIELD}|(?!")[^,]*+),'
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_SINGLE_WORD_PATTERN = r"(?U)\A\s*+(\S++)\s*+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_csv_fields(line: str) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quoted field is not closed properly.

    ``from_csv`` needs the field count in advance, but here it depends on each file's header.
    """
    tokens = f"regexp_extract_all(concat({line}, ','), r'{_FIELD_AND_COMMA}', 1)"
    unquoted = """if(startswith(t, '"'), replace(substring(t, 2, length(t) - 2), '""', '"'), t)"""
    return F.expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                 WHEN array_join({tokens}, ',') = {line} THEN transform({tokens}, t -> {unquoted}) END"""
    )


def decimal_numeral(text: str) -> Column:
    """Parse a decimal string as a double. Unlike a plain cast, this rejects ``4d``, ``NaN`` and hex floats."""
    return F.expr(
        f"try_cast(regexp_extract({text}, r'{_DECIMAL_PATTERN}', 1) AS double)"
    )


def iso_date(text: str) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, or return null if the format or date is invalid."""
    return F.expr(
        f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"
    )


def extract_single_word(text: str) -> Column:
    """Return the trimmed text if it is a single word, otherwise an empty string."""
    return F.regexp_extract(text, _SINGLE_WORD_PATTERN, 1)


def format_plain_decimal(number: str) -> Column:
    """Format a double of magnitude 1 or more in its shortest form without scientific notation, e.g. ``91.0``."""
    return F.expr(f"format_number({number}, '0.0################')")
