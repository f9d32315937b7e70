"""A typed archive of the match logs, partitioned by season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from touchline.functions.aggregates import sum_or_zero
from touchline.functions.dates import as_date, season_of
from touchline.sources.tables import PLAYER_MATCHES
from touchline.sources.warehouse import StoredTable


def write_archive(
    table: StoredTable, logs: DataFrame, seasons: Sequence[int] | None = None
) -> None:
    """Write the deduplicated logs. If ``seasons`` is given, overwrite only those partitions."""
    if seasons is not None:
        logs = logs.filter(season_of("match_date").isin(list(seasons)))
    typed_logs = PLAYER_MATCHES.distinct(
        logs.withColumn("match_date", as_date("match_date"))
    )
    table.replace_parts(
        typed_logs.withColumn("season", season_of("match_date")), "season", seasons
    )


def read_archive(table: StoredTable, seasons: Sequence[int] | None = None) -> DataFrame:
    """Read the whole archive, or only the partitions for the given seasons."""
    return table.read(seasons).withColumn("season", season_of("match_date"))


def archive_summary(archive: DataFrame) -> DataFrame:
    return archive.groupBy("season", "league").agg(
        count("*").alias("row_count"),
        count_distinct("player_id").alias("players"),
        F.min("match_date").alias("first_match"),
        F.max("match_date").alias("last_match"),
        sum_or_zero("xg").alias("xg"),
    )
