"""Strict parsing of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_whole(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else; null otherwise.

    Spark's parser stops after the first value. Inside an object and inside a list of one,
    anything that follows it makes the text invalid.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_list = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(as_field.isNotNull() & (F.size(as_list) == 1), F.try_parse_json(text))
