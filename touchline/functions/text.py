"""Strict parsers for string columns. Malformed values become null."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, when

from touchline.functions.columns import ColumnOrName, as_column

# A cast alone would also accept "NaN", "1d", ".5" or a date without a time.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"
KICKOFF_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, allowing an optional sign and surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def number(text: ColumnOrName) -> Column:
    """Parse a finite double: an integer part with an optional fraction and exponent."""
    text = as_column(text)
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def boolean(text: ColumnOrName) -> Column:
    """Parse a boolean, accepting exactly ``true`` or ``false``."""
    text = as_column(text)
    return when(text.isin("true", "false"), text == "true")


def kickoff_time(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    text = as_column(text)
    return when(text.rlike(KICKOFF_PATTERN), text.try_cast("timestamp_ntz"))


def malformed_fields(parsed_columns: Mapping[str, Column]) -> Column:
    """Return the names of the string columns that are non-null but failed to parse."""
    malformed_names = (
        when(col(name).isNotNull() & value.isNull(), name).otherwise("")
        for name, value in parsed_columns.items()
    )
    return array_remove(array(*malformed_names), "")
