"""Reports comparing the season and roster shortlists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from touchline.sources.tables import PLAYER

# Crawl delay between page requests.
SECONDS_PER_PAGE = 3


def build_watch_list(
    season_shortlist: DataFrame, roster_shortlist: DataFrame
) -> DataFrame:
    """Union the two shortlists by column name. A player on both appears twice."""
    player_cols = [*PLAYER, "player_name", "team"]
    season = season_shortlist.select(
        lit("season").alias("origin"), *player_cols, "games"
    )
    roster = roster_shortlist.select(
        lit("roster").alias("origin"), *player_cols, "xtotal"
    )
    return season.unionByName(roster, allowMissingColumns=True)


def compute_shortlist_sizes(
    watch_list: DataFrame, leagues: DataFrame, seconds_per_page: int = SECONDS_PER_PAGE
) -> DataFrame:
    """Count watch list players and estimate the crawl time for each league in ``leagues``."""
    membership = watch_list.groupBy(PLAYER).agg(
        *(
            bool_or(col("origin") == origin).alias(origin)
            for origin in ("season", "roster")
        )
    )
    sizes = membership.groupBy("league").agg(
        count_if("season").alias("season_shortlist"),
        count_if("roster").alias("roster_shortlist"),
        count_if(col("season") & col("roster")).alias("on_both"),
        (seconds_per_page * count("*")).alias("crawl_seconds"),
    )
    return leagues.distinct().join(sizes, "league", "left").fillna(0)
