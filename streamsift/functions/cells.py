"""Cell value codecs: UTF-8 text and 4-byte big-endian two's-complement integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_bytes(text: Column | str) -> Column:
    """Text to its UTF-8 bytes."""
    return F.encode(_col(text), "UTF-8")


def int32_from_bytes(value: Column | str) -> Column:
    """The first 4 bytes of a value as a big-endian signed 32-bit integer.

    Null for a null value or one shorter than 4 bytes; longer values are
    read from their first 4 bytes.
    """
    v = _col(value)
    unsigned = F.conv(F.hex(F.substring(v, 1, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(v) >= 4, signed.cast("int"))


def int64_from_bytes(value: Column | str) -> Column:
    """An 8-byte big-endian value as a signed 64-bit integer; null for any other length."""
    v = _col(value)
    return F.when(F.octet_length(v) == 8, F.conv(F.hex(v), 16, -10).cast("bigint"))


def int32_hex(number: Column | str) -> Column:
    """A 32-bit integer as 8 upper-case hex digits of its two's-complement form."""
    n = _col(number).cast("bigint")
    return F.lpad(F.hex(n.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")


def int32_to_bytes(number: Column | str) -> Column:
    """A 32-bit integer to its 4-byte big-endian two's-complement form."""
    return F.unhex(int32_hex(number))
