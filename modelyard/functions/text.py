"""Validation of delimited text. Unlike Spark's casts, the patterns accept only ASCII."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in the length of a field.
INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
BYTE_VALUE_PATTERN = r"(?:[01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"

# Candidate types for CSV schema inference, from narrowest to widest.
FIELD_TYPES = ("int", "bigint", "double", "string")


def full_match(text: Column, pattern: str) -> Column:
    """Check that the entire text, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column | str, separator: str = ",") -> Column:
    """Split a line on every separator. Quoting is not supported."""
    return F.split(line, separator if separator in ",;" else re.escape(separator))


def field_count(line: Column | str) -> Column:
    """Return the number of comma-separated fields."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def fields_after_first_match(
    line: Column, pattern: str, separator: str = ","
) -> Column:
    """Check that every field after the first matches ``pattern``.

    Searching for a separator not followed by a valid field takes a single pass with no recursion,
    so there is no limit on the number of fields.
    """
    escaped_sep = re.escape(separator)
    return ~line.rlike(rf"{escaped_sep}(?!{pattern}(?:{escaped_sep}|\z))")


def all_fields_match(line: Column, pattern: str, separator: str = ",") -> Column:
    """Check that every field matches ``pattern``."""
    return fields_after_first_match(
        F.concat(F.lit(separator), line), pattern, separator
    )


def normalize_digit_runs(line: Column | str) -> Column:
    """Replace each run of up to nine digits with '0', preserving every field's inferred type."""
    return F.regexp_replace(line, "(?<![0-9])(?!0,)[0-9]{1,9}+(?![0-9])", "0")


def narrowest_type(value: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type for a value, or null if empty."""
    integer_type_index = (
        F.when(value.try_cast("int").isNotNull(), FIELD_TYPES.index("int"))
        .when(value.try_cast("bigint").isNotNull(), FIELD_TYPES.index("bigint"))
        .otherwise(FIELD_TYPES.index("double"))
    )
    return (
        F.when(full_match(value, INTEGER_PATTERN), integer_type_index)
        .when(full_match(value, DECIMAL_PATTERN), FIELD_TYPES.index("double"))
        .when(value != "", FIELD_TYPES.index("string"))
    )
