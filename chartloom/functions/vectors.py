"""Vector arithmetic on embeddings stored as arrays, always in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSAGE_DIMENSION = 64


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two equal-length arrays."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    )


def unit(vector: Column) -> Column:
    """Normalize the vector to unit length; a zero vector stays zero."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda total, x: total + x.cast("double") * x,
        lambda squared_norm: F.transform(
            vector,
            lambda x: F.when(squared_norm > 0, x / F.sqrt(squared_norm)).otherwise(0.0),
        ),
    )


def vector_sum(column: str, dimension: int) -> Column:
    """Aggregate a column of equal-length arrays into their element-wise sum."""
    return F.expr(
        f"array({', '.join(f'sum({column}[{axis}])' for axis in range(dimension))})"
    )


def vector_validation_error(
    vector: Column, dimension: int = PASSAGE_DIMENSION
) -> Column:
    """Return the reason an embedding is invalid for cosine search, or null if it is valid."""
    return (
        F.when(vector.isNull(), "null_embedding")
        .when(F.size(vector) != dimension, "wrong_length")
        .when(F.sort_array(vector)[0].isNull(), "null_value")
        .when(F.array_max(vector) >= float("inf"), "not_finite")
        .when(F.array_min(vector) == float("-inf"), "not_finite")
        .when((F.array_max(vector) == 0) & (F.array_min(vector) == 0), "all_zero")
    )
