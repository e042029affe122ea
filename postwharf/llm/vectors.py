"""Vector validation and matrix helpers shared by the two vector search implementations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    greatest,
    isnull,
    size,
    when,
)
from pyspark.sql.types import ArrayType, FloatType


def validate_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select ``id`` and ``vector``, nulling vectors that are all zero, have null or non-finite values, or lack an id."""
    input_type = df.select(vector_column).schema[0].dataType
    is_float32 = isinstance(input_type, ArrayType) and isinstance(
        input_type.elementType, FloatType
    )
    vector = col(vector_column).cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~exists(vector, isnull)
        & col(id_column).isNotNull()
    )
    return df.select(col(id_column).alias("id"), when(is_valid, vector).alias("vector"))


def get_most_common_length(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector length in ``validate_vectors`` output and its count. Ties go to the shorter."""
    length_counts = vectors.dropna().groupBy(size("vector").alias("length")).count()
    return tuple(length_counts.orderBy(desc("count"), "length").first() or (1, 0))


def to_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert an Arrow column of vectors of the given ``length`` to a float64 matrix with one row per vector."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().reshape(-1, length).astype(np.float64)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
