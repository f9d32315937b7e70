"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
)

from touchline.functions.columns import bind


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def utf8(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def word_count(name: str = "text") -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(text_or_empty(name), lit(r"\S+")).cast("long")


def pack_row(without: str | None = None) -> Column:
    """Pack the columns into a ``row`` struct to avoid name collisions with temporary columns."""
    row = struct("*")
    return (row.dropFields(without) if without else row).alias("row")


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, replacing columns of the same name."""
    passthrough_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    result_df = df.select(
        "row", *(column.alias(name) for name, column in results.items())
    )
    return result_df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *results
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(elements: Column) -> Column:
        max_exponent = floor(log2(greatest(size(elements), lit(1))))
        strides = transform(
            sequence(lit(0), max_exponent), lambda n: F.pow(2.0, n).cast("int")
        )
        return aggregate(strides, elements, scan_step)

    return bind(values, scan)
