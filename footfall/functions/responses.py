"""Parse HTTP response sizes and status codes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, substring, trim, when


def response_size(text: Column | str) -> Column:
    """Parse the logged size as a finite decimal, defaulting to 0 so that sums stay finite.

    A sign, an exponent and surrounding spaces are allowed.
    """
    # A regex would cost four times as much as the cast, so make the cast strict instead. The cast
    # accepts one type suffix, so appending one rejects `1d`, `nan` and trailing tabs.
    text = trim(text)
    size = concat(text, lit("d")).try_cast("double")
    has_leading_control_char = text < "+"
    is_hex = text.contains("x") | text.contains("X")
    is_finite_decimal = (F.abs(size) < math.inf) & ~has_leading_control_char & ~is_hex
    return when(is_finite_decimal, size).otherwise(0.0)


def response_status(text: Column | str) -> Column:
    """Parse an HTTP status such as `404` or `404.0` as an integer, or return null if invalid."""
    digits = substring(text, 1, 3)
    suffix = substring(text, 4, 3)
    status = digits.try_cast("int")
    return when(suffix.isin("", ".0") & status.between(100, 599), status)
