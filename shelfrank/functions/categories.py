"""Reduction of the raw catalogue category field to one leaf name.

The field is JSON text: a list of category paths (list of lists), a flat path, a
mixed list, an empty list, a bare string or null. The list is flattened one level
and its last element is the leaf; anything else gives ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.json_text import parse_whole

UNKNOWN = "Unknown"


def leaf_category(raw: Column) -> Column:
    """Leaf category name from the JSON text of the raw category field."""
    elements = F.try_variant_get(parse_whole(raw), "$", "array<variant>")
    flattened = F.flatten(
        F.transform(
            elements,
            lambda e: F.when(
                F.schema_of_variant(e).startswith("ARRAY"),
                F.try_variant_get(e, "$", "array<variant>"),
            ).otherwise(F.array(e)),
        )
    )
    last = F.try_element_at(flattened, F.lit(-1))
    return F.coalesce(
        F.when(F.size(flattened) > 0, F.try_variant_get(last, "$", "string")), F.lit(UNKNOWN)
    )
