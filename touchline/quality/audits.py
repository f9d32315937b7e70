"""Data quality checks on individual raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    struct,
    when,
)

from touchline.form.matches import SCORE_COLUMNS
from touchline.functions.football import expected_total
from touchline.functions.text import (
    kickoff_time,
    malformed_fields,
    number,
    whole_number,
)
from touchline.sources.screened import Screened
from touchline.sources.tables import (
    PLAYER_MATCHES,
    TEAM_MATCH_DATA,
    TEAM_PAST_MATCHES,
    TEAM_ROSTERS,
    RawTable,
)

ROSTER_PARSERS = {
    "games": whole_number,
    "minutes_played": whole_number,
    "goals": whole_number,
    "assists": whole_number,
    "xg": number,
    "xa": number,
}


def audit_raw_tables(
    logs: DataFrame, history: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Count duplicates, sequence gaps and incomplete rows per table and league."""
    has_venue = coalesce(col("h_a").isin("h", "a"), lit(False))
    log_audit = _audit_table(
        PLAYER_MATCHES, logs, "player_id", expected_total().isNull()
    )
    history_audit = _audit_table(
        TEAM_PAST_MATCHES, history, "team", isnull("xg") | isnull("xga") | ~has_venue
    )
    fixture_audit = _audit_table(
        TEAM_MATCH_DATA,
        fixtures,
        "team",
        isnull("is_result") | kickoff_time("kickoff").isNull(),
    )
    # A player's log spans leagues, so sequence gaps within one league are not meaningful.
    log_audit = log_audit.withColumn("missing_positions", lit(None).cast("bigint"))
    return log_audit.unionByName(history_audit).unionByName(fixture_audit)


def _audit_table(
    table: RawTable, df: DataFrame, entity_col: str, is_incomplete: Column
) -> DataFrame:
    sequence_col = table.key[-1]
    return (
        df.groupBy(
            "league", entity_col, sequence_col, is_incomplete.alias("incomplete")
        )
        .agg(count("*").alias("copies"))
        .groupBy("league", entity_col)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("rows"),
            count_if("incomplete").alias("incomplete"),
            (F.max(sequence_col).cast("bigint") + 1).alias("positions"),
        )
        .groupBy(lit(table.name).alias("table_name"), "league")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - col("rows")).alias("repeated_rows"),
            count("*").alias("entities"),
            F.sum("incomplete").alias("incomplete_rows"),
            F.sum(col("positions") - col("rows")).alias("missing_positions"),
        )
    )


def find_mirror_mismatches(fixtures: DataFrame) -> DataFrame:
    """Return matches that are not listed exactly once by each team with the same result."""
    match_key = ["kickoff", "home_team", "away_team"]
    is_home = col("team") == col("home_team")
    is_away = col("team") == col("away_team")
    listings = TEAM_MATCH_DATA.distinct(
        fixtures, *match_key, struct("is_result", *SCORE_COLUMNS).alias("result")
    )
    grouped = listings.groupBy("league", *match_key).agg(
        count("*").alias("listings"),
        (
            (count_if(is_home) > 0)
            & (count_if(is_away) > 0)
            & (count_if(is_home | is_away) == 2)
            & (count("*") == 2)
        ).alias("paired"),
        (F.min("result") == F.max("result")).alias("alike"),
    )
    mismatch_type = (
        when(col("listings") == 1, "one_sided")
        .when(col("paired"), "conflict")
        .otherwise("ambiguous")
    )
    mismatches = grouped.filter(~(col("paired") & col("alike")))
    return mismatches.select(
        "league", *match_key, "listings", mismatch_type.alias("problem")
    )


def typed_rosters(rosters: DataFrame) -> DataFrame:
    """Cast roster metrics to numeric types and list malformed columns in ``bad_fields``."""
    metrics = {name: parse(name) for name, parse in ROSTER_PARSERS.items()}
    typed = TEAM_ROSTERS.distinct(rosters).withColumns(
        {**metrics, "bad_fields": _bad_fields()}
    )
    return typed.select(
        *TEAM_ROSTERS.key, *metrics, expected_total().alias("xtotal"), "bad_fields"
    )


def validate_rosters(rosters: DataFrame) -> Screened:
    """Split rosters into typed valid rows and rejected rows that keep their raw strings."""
    is_invalid = size(_bad_fields()) > 0
    return Screened(
        typed_rosters(rosters.filter(~is_invalid)).drop("bad_fields"),
        TEAM_ROSTERS.distinct(rosters.filter(is_invalid)).withColumn(
            "bad_fields", _bad_fields()
        ),
    )


def _bad_fields() -> Column:
    return malformed_fields(
        {name: parse(name) for name, parse in ROSTER_PARSERS.items()}
    )
