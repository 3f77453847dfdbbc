"""The incoming JSON-lines feed: classify each raw line, then type its records.

Most lines are JSON and are parsed by Spark's own JSON-to-VARIANT parser. Only the
lines it rejects (Python-literal records with single quotes, ``True``/``None`` or
``\\x`` escapes, and broken lines) go through an Arrow-batched Python fallback,
which re-serialises literal dicts as JSON so every good record ends up as one
VARIANT-parsable text. Parsing never changes the text and never stops the job:
lines that parse as neither are kept with a reason for quarantine.
"""

from __future__ import annotations

import ast
import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from shelfrank.functions.categories import leaf_category
from shelfrank.functions.json_text import parse_whole
from shelfrank.functions.prices import parse_price

FALLBACK_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("keys", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)


def _jsonable(value):
    if isinstance(value, dict):
        return {str(k): _jsonable(v) for k, v in value.items()}
    if isinstance(value, (list, tuple, set, frozenset)):
        return [_jsonable(v) for v in value]
    if isinstance(value, bytes):
        return value.decode("latin-1")
    if isinstance(value, complex):
        return str(value)
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value


def classify_text(text: str) -> tuple[str, int | None, str | None]:
    """Status, key count and JSON rendering of one trimmed, non-blank line."""
    try:
        value = json.loads(text)
        if isinstance(value, dict):
            return "json", len(value), json.dumps(_jsonable(value))
        return "rejected", None, None
    except (ValueError, RecursionError):
        pass
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return "rejected", None, None
    if isinstance(value, dict):
        return "literal", len(value), json.dumps(_jsonable(value), default=str)
    return "rejected", None, None


@pandas_udf(FALLBACK_TYPE)
def _fallback(texts: pd.Series) -> pd.DataFrame:
    out = [classify_text(t) if t is not None else ("rejected", None, None) for t in texts]
    return pd.DataFrame(out, columns=["status", "keys", "record"]).astype({"keys": "Int32"})


def trimmed(line: Column) -> Column:
    """The line without white space at either end."""
    return F.regexp_replace(line, r"(?U)^\s+|\s+$", "")


def classify_feed_lines(raw: DataFrame) -> DataFrame:
    """Add status ('json', 'literal', 'blank', 'rejected'), keys, record and reason.

    ``record`` is the JSON text of a good record; ``reason`` says why a line was
    rejected ('unparseable' or 'not_an_object').
    """
    text = trimmed(F.col("line"))
    staged = raw.withColumn("_text", text).withColumn(
        "_kind", F.schema_of_variant(parse_whole(F.col("_text")))
    )
    is_blank = F.col("_text") == ""
    is_object = F.coalesce(F.col("_kind").startswith("OBJECT"), F.lit(False))
    needs_fallback = ~is_blank & ~is_object
    # Lines that need no fallback reach Python as nulls.
    fb = _fallback(F.when(needs_fallback, F.col("_text")))
    staged = staged.withColumn("_fb", fb)
    status = (
        F.when(is_blank, F.lit("blank"))
        .when(is_object, F.lit("json"))
        .otherwise(F.col("_fb.status"))
    )
    keys = F.when(is_object, F.size(F.json_object_keys(F.col("_text")))).otherwise(F.col("_fb.keys"))
    record = F.when(is_object, F.col("_text")).otherwise(F.col("_fb.record"))
    reason = F.when(
        status == "rejected",
        F.when(F.col("_kind").isNotNull() | F.col("_fb.record").isNotNull(), F.lit("not_an_object")).otherwise(
            F.lit("unparseable")
        ),
    )
    return staged.select(
        *raw.columns,
        status.alias("status"),
        keys.cast("int").alias("keys"),
        record.alias("record"),
        reason.alias("reason"),
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, raw text and reason."""
    return classified.where(F.col("status") == "rejected").select("feed", "src_file", "line_no", "line", "reason")


def review_rows(classified: DataFrame) -> DataFrame:
    """Typed review rows of the good 'reviews' records; absent fields get defaults."""
    good = classified.where((F.col("feed") == "reviews") & F.col("status").isin("json", "literal"))
    v = F.try_parse_json(F.col("record"))

    def get(key, kind):
        return F.try_variant_get(v, f"$.{key}", kind)

    return good.select(
        "src_file",
        "line_no",
        F.coalesce(get("reviewerID", "string"), F.lit("")).alias("reviewer_id"),
        F.coalesce(get("asin", "string"), F.lit("")).alias("asin"),
        F.coalesce(get("overall", "double"), F.lit(0.0)).alias("rating"),
        F.coalesce(get("unixReviewTime", "bigint"), F.lit(0).cast("bigint")).alias("timestamp"),
        F.coalesce(get("reviewText", "string"), F.lit("")).alias("review_text"),
    )


def metadata_rows(classified: DataFrame, category_key: str = "category") -> DataFrame:
    """Catalogue rows of the good 'metadata' records with cleaned price, brand and
    leaf category. The category field name is a parameter."""
    good = classified.where((F.col("feed") == "metadata") & F.col("status").isin("json", "literal"))
    v = F.try_parse_json(F.col("record"))
    brand = F.try_variant_get(v, "$.brand", "string")
    price_json = F.to_json(F.try_variant_get(v, "$.price", "variant"))
    category_json = F.to_json(F.try_variant_get(v, f"$.{category_key}", "variant"))
    return good.select(
        "src_file",
        "line_no",
        F.coalesce(F.try_variant_get(v, "$.asin", "string"), F.lit("")).alias("asin"),
        F.coalesce(F.try_variant_get(v, "$.title", "string"), F.lit("")).alias("title"),
        parse_price(price_json).alias("price"),
        F.when(brand.isNull() | (brand == ""), F.lit("Unknown")).otherwise(brand).alias("brand"),
        leaf_category(category_json).alias("category"),
    )
