"""Calendar arithmetic that doesn't depend on the session's time zone."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    hour,
    least,
    lit,
    make_dt_interval,
    month,
    next_day,
    sequence,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from touchline.functions.columns import ColumnOrName, as_column

# A fixed time for the whole job, or a per-row time when replaying past weeks in one batch.
TimestampLike = datetime | date | Column

SEASON_FIRST_MONTH = 6


def as_timestamp_ntz(value: TimestampLike) -> Column:
    """Cast to a timestamp without time zone. Dates are treated as midnight."""
    column = value if isinstance(value, Column) else lit(value.isoformat())
    return column.cast("timestamp_ntz")


def as_date(value: ColumnOrName) -> Column:
    return as_column(value).cast("date")


def days_since(value: ColumnOrName, as_of: TimestampLike) -> Column:
    return datediff(as_date(as_timestamp_ntz(as_of)), as_date(value)).cast("bigint")


def hour_start(value: ColumnOrName) -> Column:
    return as_timestamp_ntz(as_date(value)) + make_dt_interval(hours=hour(value))


def week_start(value: ColumnOrName) -> Column:
    """Return the Monday on or before the given date."""
    return trunc(as_date(value), "week")


def month_start(value: ColumnOrName) -> Column:
    return trunc(as_date(value), "month")


def season_of(value: ColumnOrName) -> Column:
    """Return the start year of the season that contains the given date."""
    day = as_date(value)
    return year(day) - (month(day) < SEASON_FIRST_MONTH).cast("int")


@dataclass(frozen=True)
class Weeks:
    """An inclusive range of weeks from ``first`` to ``last``, each identified by its Monday."""

    first: date
    last: date

    @classmethod
    def completed(cls, season_start: date, today: date) -> "Weeks":
        """Return the weeks of the season that ended before ``today``."""
        return cls(
            season_start + timedelta(days=-season_start.weekday() % 7),
            today - timedelta(days=today.weekday() + 7),
        )

    def each(self, after: ColumnOrName, through: ColumnOrName) -> Column:
        """Explode this range to one row per Monday in ``(after, through]``, ignoring null bounds."""
        start = greatest(lit(self.first), next_day(after, "Mon"))
        end = least(lit(self.last), through)
        epoch_days = when(
            start <= end, sequence(unix_date(start), unix_date(end), lit(7))
        )
        return explode(transform(epoch_days, lambda day: date_from_unix_date(day)))
