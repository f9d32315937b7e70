"""Schemas, keys and readers for the raw tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.columns import ColumnOrName
from touchline.session import create_stream_session
from touchline.sources.database import DatabaseTables
from touchline.sources.files import StoragePath
from touchline.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000

Store = Warehouse | DatabaseTables
# Either a path to a directory of Parquet tables, or a store of previously ingested tables.
Source = str | Store

RECENT_MATCHES_TABLE = "player_recent_matches"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def validate_schema(
    name: str, rows: DataFrame, expected_types: Mapping[str, str]
) -> None:
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class RawTable:
    """A Parquet file or directory named ``<name>.parquet``. Rows sharing a ``key`` are duplicates.

    Ingestion stores the same rows in full in the ``ingested_as`` table.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    ingested_as: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        if isinstance(source, Store):
            return self._ingested(source).select(self.columns)
        return spark.read.schema(self.schema).parquet(self.path(source))

    def check(self, spark: SparkSession, source: Source) -> None:
        """Validate that the stored table has all the declared columns and types."""
        is_store = isinstance(source, Store)
        rows = (
            self._ingested(source)
            if is_store
            else spark.read.parquet(self.path(source))
        )
        validate_schema(self.name, rows, self.types)

    def _ingested(self, store: Store) -> DataFrame:
        if self.ingested_as is None:
            raise FileNotFoundError(
                f"no ingestion stores {self.name} as it is needed here"
            )
        table = store.table(self.ingested_as)
        if not table.exists():
            raise FileNotFoundError(
                f"all of {self.name} is needed: ingest {self.ingested_as}"
            )
        return table.read()

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a file stream in a dedicated session."""
        path = self.path(data_dir)
        if StoragePath(spark, path).is_file():
            # The streaming file source requires a directory or glob pattern, not a single file.
            path = f"{data_dir}/{{{self.name}}}.parquet"
        reader = create_stream_session(spark).readStream.schema(self.schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def narrow(self, rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """Select the key and ``columns`` (all by default), so only duplicates compare equal."""
        return rows.select(*((*self.key, *columns) if columns else self.columns))

    def distinct(self, rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """Select the key and ``columns`` (all by default), then deduplicate."""
        return self.narrow(rows, *columns).distinct()


_FIXTURE_SCHEMA = """
    league string, team string, fixture_seq int, kickoff string, is_result boolean, side string,
    home_team string, away_team string, goals_home string, goals_away string,
    xgoals_home string, xgoals_away string, updated_at timestamp_ntz"""

SITE_PAGES = RawTable(
    "site_pages",
    ("fetch_id",),
    "fetch_id bigint, url string, http_status int, html string, fetched_at timestamp_ntz",
    ingested_as="site_pages",
)
SEASON_PLAYERS = RawTable(
    "season_players",
    ("league", "player_id"),
    """league string, player_id string, player_name string, games bigint, minutes_played bigint,
    goals bigint, xg double, assists bigint, xa double, shots bigint, key_passes bigint,
    yellow_cards string, red_cards string, positions string, team_title string, xg_chain double,
    xg_buildup string, updated_at timestamp_ntz""",
    ingested_as="player",
)
TEAM_ROSTERS = RawTable(
    "team_rosters",
    ("league", "team", "player_id"),
    """league string, team string, player_id string, player_name string, positions string,
    games string, minutes_played string, goals string, assists string, xg string, xa string""",
)
PLAYER_MATCHES = RawTable(
    "player_matches",
    ("player_id", "match_seq"),
    """player_id string, match_seq int, league string, match_date string, h_team string,
    a_team string, minutes_played double, xg double, xa double, goals double, assists double,
    key_passes double, shots double""",
    ingested_as="player_match_logs",
)
TEAM_PAST_MATCHES = RawTable(
    "team_past_matches",
    ("league", "team", "match_seq"),
    """league string, team string, match_seq int, h_a string, xg double, xga double, npxg double,
    npxga double, scored bigint, missed bigint, xpts double, outcome string,
    updated_at timestamp_ntz""",
    ingested_as="team_past_matches",
)
TEAM_MATCH_DATA = RawTable(
    "team_match_data",
    ("league", "team", "fixture_seq"),
    _FIXTURE_SCHEMA,
    ingested_as="team_match_data",
)
FIXTURE_UPDATES = RawTable(
    "fixture_updates",
    ("update_id",),
    f"update_id bigint, {_FIXTURE_SCHEMA}, received_at timestamp_ntz",
)
TEAM_MATCH_DATES = RawTable(
    "team_match_dates",
    ("league", "team", "match_seq"),
    "league string, team string, match_seq int, kickoff_at timestamp_ntz",
)
PLAYER_SPELLS = RawTable(
    "player_spells",
    ("spell_id",),
    """spell_id bigint, player_id string, league string, team string, joined_at timestamp_ntz,
    left_at timestamp_ntz""",
)

# Names can repeat across leagues, so teams and season players need composite keys.
TEAM = ["league", "team"]
PLAYER = ["league", "player_id"]
