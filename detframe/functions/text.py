"""Text expressions for label files and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between label fields: runs of space, tab, carriage return, newline.
WHITESPACE_RUN = "[ \t\r\n]+"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The run of digits right before a final ".txt" of a label file name.
IMAGE_ID_PATTERN = r"([0-9]+)\.txt$"


def image_id_from_path(path: Column | str, pattern: str = IMAGE_ID_PATTERN) -> Column:
    """Image id taken from a label file path; '' when the name does not fit."""
    col = F.col(path) if isinstance(path, str) else path
    # regexp_extract's "$" also matches before a final line break, so insist on
    # the true end of the text by rejecting names that end in one.
    return F.when(col.rlike("[\r\n]$"), F.lit("")).otherwise(F.regexp_extract(col, pattern, 1))


def label_tokens(value: Column | str) -> Column:
    """Split a label line on whitespace runs, keeping leading/trailing empties."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(col, WHITESPACE_RUN)


def is_decimal_number(token: Column) -> Column:
    return F.coalesce(token.rlike(DECIMAL_NUMBER), F.lit(False))


def to_float_or_null(token: Column) -> Column:
    """32-bit float of a decimal-number token, else NULL."""
    return F.when(is_decimal_number(token), token.try_cast("float"))


def integer_part_or_null(token: Column) -> Column:
    """Integer part (towards zero) of a decimal-number token, else NULL."""
    return F.when(is_decimal_number(token), token.try_cast("double").try_cast("int"))
