"""The turns of conversations: their order, identity and length."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.text import word_counts
from shelfrank.session import ship_package

#: Leading characters of a text that decide the order of turns with the same number.
LEADING = 32


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.arrow_udf(lambda column: pa.array(word_counts(column)), "long")(text)


def with_identity(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with ``identity``, 16 bytes that only equal role and text share.

    Null roles and texts count as empty. Rows without a conv_id belong to none and are left out.
    ``leading`` holds the first characters of the text, for ``ordered``.
    """
    ship_package(turns.sparkSession)
    whole = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
        .withColumn("identity", F.substring(F.unhex(F.sha2(whole, 256)), 1, 16))
        .withColumn("leading", F.substring("text", 1, LEADING))
    )


def ordered() -> list[Column]:
    """Sort order of a conversation: by turn, nulls first, then by role, first characters and identity.

    Sorting needs no texts, so they need not be shuffled for it.
    """
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("leading"), F.col("identity")]
