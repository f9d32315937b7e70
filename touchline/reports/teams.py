"""Team rankings within each league by form and schedule. Ties break by team name, ascending."""

from pyspark.sql import DataFrame

from touchline.functions.ordering import highest_first, lowest_first
from touchline.operators.ordered import with_row_numbers
from touchline.operators.top import top_n

# Number of candidate teams for the main report and the two squad reports.
PICK_TEAMS_LIMIT = 6
SQUAD_TEAMS_LIMIT = 20
BEST_SQUAD_TEAMS_LIMIT = 5


def rank_defences(team_form: DataFrame) -> DataFrame:
    """Rank teams by defence, best first in ``place`` and worst first in ``worst_place``."""
    orderings = {
        "place": [lowest_first("defending_rating"), "team"],
        "worst_place": [highest_first("defending_rating"), "team"],
    }
    return with_row_numbers(team_form, ["league"], orderings)


def rank_by_weakest_opponent_attack(venue_schedules: DataFrame) -> DataFrame:
    """Rank teams by weakest upcoming attacks (``place``) and defences (``defence_place``)."""
    orderings = {
        "place": [lowest_first("sum_of_attack_against"), "team"],
        "defence_place": [highest_first("sum_of_defence_against"), "team"],
    }
    return with_row_numbers(venue_schedules, ["league"], orderings)


def get_easiest_schedules(
    schedules: DataFrame, limit: int = PICK_TEAMS_LIMIT, *, unrated_first: bool = True
) -> DataFrame:
    """Return the teams facing the weakest defences. Unrated schedules rank first by default."""
    easiest_first = highest_first(
        "overall_opponent_defending_rating", nulls_first=unrated_first
    )
    return top_n(schedules, ["league"], [easiest_first, "team"], limit, "place")


def get_teams_facing_weakest_defences(
    venue_schedules: DataFrame, limit: int = SQUAD_TEAMS_LIMIT
) -> DataFrame:
    """Return the teams facing the weakest defences by venue. Unrated schedules rank last."""
    order_by = [highest_first("sum_of_defence_against"), "team"]
    return top_n(venue_schedules, ["league"], order_by, limit, "place")
