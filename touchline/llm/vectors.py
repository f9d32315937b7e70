"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN components."""
    # Spark orders NaN above infinity.
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to a 64-bit floor(scale * x); non-finite vectors become null."""
    quantized = transform(vector, lambda value: floor(value.cast("double") * scale))
    return when(is_finite(vector), quantized)
