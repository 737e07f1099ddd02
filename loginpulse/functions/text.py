"""Byte-to-text decoding of message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Read bytes as UTF-8 text, replacing each invalid sequence with U+FFFD.

    Null stays null and empty bytes give ''.  Kafka keys and values are opaque
    bytes, so a producer bug must not make a downstream cast fail or smuggle
    invalid UTF-8 into later stages.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_utf8(col: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null input)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))
