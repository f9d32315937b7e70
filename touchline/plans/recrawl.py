"""Update stored tables from a newer crawl and compute changes between crawls."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from touchline.ingest.crawl import extract_player_rows
from touchline.ingest.pages import get_successful_fetches
from touchline.ingest.payloads import PLAYERS, validate_payloads
from touchline.operators.joins import filter_to_groups
from touchline.operators.ordered import GroupOrder
from touchline.sources.scratch import materialize
from touchline.sources.site import DEFAULT_SITE, Site
from touchline.sources.tables import PLAYER, SEASON_PLAYERS
from touchline.sources.warehouse import KeyedTable

CHANGE_DECIMALS = 6

_COUNT_COLUMNS = ("games", "minutes_played", "goals", "assists")
_EXPECTED_STAT_COLUMNS = ("xg", "xa")


def merge_players(table: KeyedTable, crawled: DataFrame) -> DataFrame:
    """Upsert the crawled totals that are newer; return the table with each row's ``merge_action``.

    A newer row with identical values is ``confirmed``. Players absent from the crawl are ``kept``.
    """
    content = struct(*(name for name in SEASON_PLAYERS.columns if name != "updated_at"))
    existing = table.read_buckets(crawled).select(
        *PLAYER, content.alias("stored"), col("updated_at").alias("stored_at")
    )
    is_newer = col("updated_at") > col("stored_at")
    action = (
        when(isnull("stored"), "inserted")
        .when(is_newer & (content == col("stored")), "confirmed")
        .when(is_newer, "updated")
    )
    upserts = materialize(
        crawled.join(existing, PLAYER, "left")
        .select(*SEASON_PLAYERS.columns, action.alias("merge_action"))
        .filter(isnotnull("merge_action"))
    )
    table.replace_groups(upserts.select(PLAYER), upserts.drop("merge_action"))
    merged = table.read().join(upserts.select(*PLAYER, "merge_action"), PLAYER, "left")
    return merged.fillna({"merge_action": "kept"})


def with_origin(df: DataFrame, origin: str) -> DataFrame:
    """Fill in ``origin`` where it is missing, such as on rows written by an ingestion run."""
    if "origin" in df.columns:
        return df.fillna({"origin": origin})
    return df.withColumn("origin", lit(origin))


def replace_fresher_leagues(table: KeyedTable, crawled: DataFrame) -> None:
    """Atomically replace the leagues whose crawl is newer than all of their stored rows."""

    def get_latest_load_times(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("league").agg(F.max("updated_at").alias(alias))

    leagues_to_replace = materialize(
        get_latest_load_times(crawled, "crawled_at")
        .join(
            get_latest_load_times(table.read_buckets(crawled), "stored_at"),
            "league",
            "left",
        )
        .filter(isnull("stored_at") | (col("crawled_at") > col("stored_at")))
        .select("league")
    )
    table.replace_groups(
        leagues_to_replace, filter_to_groups(crawled, leagues_to_replace)
    )


def total_changes(fetches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute each player's stat deltas between consecutive valid fetches of a league page."""

    def build_comparison_keys(window: WindowSpec) -> dict[str, Column]:
        fetch = struct("fetch_id", "fetched_at")
        return {
            "as_later": when(lag("fetch_id").over(window).isNotNull(), fetch),
            "as_earlier": lead(fetch).over(window),
        }

    validated = validate_payloads(get_successful_fetches(fetches), [PLAYERS], site)
    validated = materialize(validated.filter(isnull("reason")))
    snapshots = validated.select("url", "fetch_id", "fetched_at")
    ordering = GroupOrder(snapshots, ["url"], ["fetched_at", "fetch_id"])
    comparisons = ordering.with_neighbours(snapshots, 1, build_comparison_keys).drop(
        "url", "fetched_at"
    )
    totals = extract_player_rows(validated, site).join(comparisons, "fetch_id")

    # Each snapshot is the later side of its own comparison and the earlier side of the next one.
    later, earlier = (
        totals.filter(isnotnull(f"as_{side}")).select(
            *PLAYER,
            f"as_{side}.*",
            struct(*_COUNT_COLUMNS, *_EXPECTED_STAT_COLUMNS).alias(side),
        )
        for side in ("later", "earlier")
    )

    def compute_delta(name: str) -> Column:
        return coalesce(f"later.{name}", lit(0)) - coalesce(f"earlier.{name}", lit(0))

    change_kind = when(isnull("earlier"), "added").when(isnull("later"), "removed")
    join_keys = ["league", "fetch_id", "player_id", "fetched_at"]
    return (
        later.join(earlier, join_keys, "full")
        .filter(~col("later").eqNullSafe(col("earlier")))
        .select(
            *join_keys,
            change_kind.otherwise("changed").alias("change_kind"),
            *(compute_delta(name).alias(name) for name in _COUNT_COLUMNS),
            *(
                F.round(compute_delta(name), CHANGE_DECIMALS).alias(name)
                for name in _EXPECTED_STAT_COLUMNS
            ),
        )
    )
