"""Parsing of the raw catalogue price field.

The field arrives as JSON text: a number, a string such as ``"$1,299.99"`` or
``"$10.00 - $20.00"``, JSON null, or absent. Numbers are kept when positive.
Strings yield the midpoint of their first range, else their first number token;
signs are ignored and zero is kept. Everything runs as JVM column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number token: digits and commas, then an optional dot and digits.
NUMBER_TOKEN = r"[0-9,]+(?:\.[0-9]+)?"
# A range: optional $, token, optional spaces, hyphen or en dash, optional spaces,
# optional $, token.
RANGE_PATTERN = r"\$?(" + NUMBER_TOKEN + r")\s*[-\x{2013}]\s*\$?(" + NUMBER_TOKEN + r")"


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _token_value(token: Column) -> Column:
    """Value of a number token with commas dropped; null for commas only or no token."""
    digits = F.regexp_replace(token, ",", "")
    return F.when(digits == "", _null_double()).otherwise(digits.try_cast("double"))


def price_from_text(text: Column) -> Column:
    """Price of a decoded JSON string value."""
    trimmed = F.trim(text)
    has_range = F.regexp_extract(trimmed, RANGE_PATTERN, 0) != ""
    range_lo = F.regexp_extract(trimmed, RANGE_PATTERN, 1)
    range_hi = F.regexp_extract(trimmed, RANGE_PATTERN, 2)
    first = F.regexp_extract(trimmed, NUMBER_TOKEN, 0)
    midpoint = (_token_value(range_lo) + _token_value(range_hi)) / F.lit(2.0)
    return (
        F.when(trimmed == "", _null_double())
        .when(has_range, midpoint)
        .when(first == "", _null_double())
        .otherwise(_token_value(first))
    )


def parse_price(raw: Column) -> Column:
    """Price as a double from the JSON text of the raw price field, or null."""
    variant = F.try_parse_json(raw)
    kind = F.schema_of_variant(variant)
    number = F.try_variant_get(variant, "$", "double")
    text = F.try_variant_get(variant, "$", "string")
    is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return (
        F.when(raw.isNull(), _null_double())
        .when(is_number, F.when(number > 0, number))
        .when(kind == "STRING", price_from_text(text))
        .otherwise(_null_double())
    )
