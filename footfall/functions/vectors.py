"""Vector operations on numeric array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays of equal length."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def length(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm of an array."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
