"""Binary expressions: PNG headers and strict base64."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight signature bytes every PNG file starts with.
PNG_SIGNATURE_HEX = "89504E470D0A1A0A"

# Strict base64: standard alphabet, at most two '=' of padding at the very end,
# no whitespace; together with a length that is a multiple of four.  A plain
# character class keeps the check linear on multi-megabyte bodies.
STRICT_BASE64 = r"^[A-Za-z0-9+/]*={0,2}\z"


def is_png_header(head: Column) -> Column:
    """True when the bytes hold a PNG signature and a full IHDR size field."""
    return F.coalesce(
        (F.octet_length(head) >= 24) & (F.hex(F.substring(head, 1, 8)) == F.lit(PNG_SIGNATURE_HEX)),
        F.lit(False),
    )


def _u32_big_endian(head: Column, start: int) -> Column:
    return F.conv(F.hex(F.substring(head, start, 4)), 16, 10).cast("bigint")


def png_dimensions(head: Column) -> tuple[Column, Column, Column]:
    """(valid, width, height) read from bytes 17-24 of a PNG header."""
    valid = is_png_header(head)
    return valid, F.when(valid, _u32_big_endian(head, 17)), F.when(valid, _u32_big_endian(head, 21))


def strict_base64_length(text: Column) -> Column:
    """Decoded byte length of strict base64 text, NULL when not strict.

    The length follows from the text alone (three bytes per group minus the
    padding), so the payload never has to be decoded.
    """
    padding = F.length(text) - F.length(F.regexp_replace(text, "=", ""))
    decoded = (F.length(text) / 4 * 3 - padding).cast("bigint")
    strict = text.rlike(STRICT_BASE64) & (F.length(text) % 4 == 0)
    return F.when(F.coalesce(strict, F.lit(False)), decoded)
