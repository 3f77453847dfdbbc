"""Column expressions over embedding vectors stored as ``array<float|double>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSION = 64
MIN_NORM = 1e-12


def squared_norm(vec: Column) -> Column:
    """Sum of squares in double precision, left to right."""
    return F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(vec: Column) -> Column:
    return F.sqrt(squared_norm(vec))


def inner_product(a: Column, b: Column) -> Column:
    """Sum of products of two vectors of the same length, in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda total, x: total + x)


def has_non_finite(vec: Column) -> Column:
    """Whether an element is null, NaN or infinite."""
    return F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == F.lit(float("inf"))))


def invalid_reason(vec: Column, dimension: int = DIMENSION) -> Column:
    """First failed check among 'null', 'length', 'non_finite', 'zero'; null if valid."""
    return (
        F.when(vec.isNull(), F.lit("null"))
        .when(F.size(vec) != dimension, F.lit("length"))
        .when(has_non_finite(vec), F.lit("non_finite"))
        .when(norm(vec) <= 0, F.lit("zero"))
    )


def normalized(vec: Column, vec_norm: Column) -> Column:
    """Elements divided by max(norm, 1e-12), as doubles, order kept."""
    denom = F.greatest(vec_norm, F.lit(MIN_NORM))
    return F.transform(vec, lambda x: x.cast("double") / denom)
