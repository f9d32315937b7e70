"""The crawl frontier: the detail pages required for a refresh and their fetch state."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from touchline.ingest.pages import fetch_succeeded
from touchline.operators.joins import lookup
from touchline.sources.site import DEFAULT_SITE, Site
from touchline.sources.tables import TEAM
from touchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def get_required_pages(
    teams: DataFrame, shortlist: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return one URL per team and per shortlisted player in each league."""

    def select_pages(
        entities: DataFrame, kind: str, entity_col: str, url: Column
    ) -> DataFrame:
        return entities.select(
            "league",
            lit(kind).alias("kind"),
            col(entity_col).alias("entity"),
            url.alias("url"),
        )

    return select_pages(teams, "team", "team", site.team_url("team")).unionByName(
        select_pages(shortlist, "player", "player_id", site.player_url("player_id"))
    )


def with_fetch_state(required_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Mark each URL as ``fetched``, ``failed`` or ``new`` without reading the archived HTML."""
    fetch_stats = fetches.groupBy("url").agg(
        count("*").alias("attempts"),
        F.max(when(fetch_succeeded(), col("fetched_at"))).alias("fetched_at"),
    )
    state = (
        when(col("fetched_at").isNotNull(), "fetched")
        .when(col("attempts").isNull(), "new")
        .otherwise("failed")
    )
    return lookup(required_pages, fetch_stats, ["url"], "left").select(
        *required_pages.columns,
        coalesce("attempts", lit(0)).alias("attempts"),
        state.alias("fetch_state"),
        "fetched_at",
    )


def urls_to_fetch(frontier: DataFrame) -> DataFrame:
    return frontier.filter(col("fetch_state") != "fetched").select("url").distinct()


def find_stale_pages(
    updates: DataFrame,
    shortlist: DataFrame,
    fetches: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the pages that have not been fetched since the last feed update affecting them.

    Any update invalidates the team's page. A result also invalidates its shortlisted players'
    pages and the league page, which holds the team histories and season totals.
    """
    changes = updates.groupBy(TEAM).agg(
        F.max("updated_at").alias("any_change"),
        F.max(when(col("is_result"), col("updated_at"))).alias("last_result"),
    )
    results = changes.filter(isnotnull("last_result"))
    players = lookup(shortlist, results, TEAM)
    changed_pages = (
        changes.select(site.team_url("team").alias("url"), "any_change")
        .union(players.select(site.player_url("player_id"), "last_result"))
        .union(results.select(site.league_url("league"), "last_result"))
        .groupBy("url")
        .agg(F.max("any_change").alias("changed_at"))
    )
    is_stale = isnull("fetched_at") | (col("fetched_at") < col("changed_at"))
    return with_fetch_state(changed_pages, fetches).filter(is_stale)


def report_shortlist(
    shortlist: DataFrame, warehouse: Warehouse, table_name: str
) -> None:
    """Write the shortlisted player count per league to ``table_name`` and log the total."""
    player_counts = shortlist.groupBy("league").agg(count("*").alias("players"))
    stored = warehouse.table(table_name).replace(player_counts)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%d players are shortlisted", stored.agg(F.sum("players")).first()[0] or 0
        )
