"""Write the report tables for the main and squad refreshes."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.form import players, schedule, teams
from touchline.form.schedule import SCHEDULE_TABLE
from touchline.ingest.crawl import Crawl, get_distinct_teams
from touchline.ingest.frontier import report_shortlist
from touchline.ingest.payloads import FIXTURES, PLAYERS, ROSTER, TEAM_HISTORY
from touchline.plans.run import Run
from touchline.reports import leaders, picks
from touchline.reports import teams as team_reports
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.site import Site
from touchline.sources.tables import Store

# Maps each main report to its (player or team column, score column).
MAIN_REPORTS = {
    "fixture_picks": ("player_id", "xtotal"),
    "form_leaders": ("player_id", "xtotal"),
    "best_defences": ("team", "defending_rating"),
    "per_game_leaders": ("player_id", "xtotal_per_game"),
}


def store_main_reports(run: Run, source: Store) -> None:
    """Write the four main reports from the stored form tables and the ``player`` table.

    All four plans are built first, so a missing table or column fails before anything is written.
    """
    if run.has_stored(*MAIN_REPORTS):
        return
    table_names = ("team_form", SCHEDULE_TABLE, "player_form", "player")
    team_form, schedules, player_form, totals = (
        source.table(name).read() for name in table_names
    )
    reports = run_concurrently(
        run.spark,
        lambda: picks.fixture_picks(schedules, player_form),
        lambda: leaders.get_form_leaders(player_form),
        lambda: team_reports.rank_defences(team_form.select(teams.FORM_COLUMNS)),
        lambda: leaders.get_per_game_leaders(totals),
    )

    def store_report(name: str, df: DataFrame) -> None:
        run.store(name, lambda: df)

    run_concurrently(
        run.spark,
        *(partial(store_report, *report) for report in zip(MAIN_REPORTS, reports)),
    )


def report_summary(run: Run) -> DataFrame:
    """Return the rank, entity and score of every row in the stored main reports."""
    rankings = (
        run.read(name)
        .select(lit(name), "league", "place", *columns)
        .toDF("report", "league", "place", "entity", "score")
        for name, columns in MAIN_REPORTS.items()
    )
    return reduce(DataFrame.union, rankings)


def store_squad_reports(
    run: Run, fetches: DataFrame, site: Site, as_of: datetime
) -> None:
    """Write the squad report, three related tables and their rejects from the crawled pages."""
    crawl = Crawl(fetches, [TEAM_HISTORY, PLAYERS, FIXTURES, ROSTER], site)
    history = crawl.team_history()
    totals = crawl.players()
    form = run.store(
        "weighted_team_form", lambda: teams.weighted_team_form(history.rows)
    )

    fixtures = crawl.fixtures(get_distinct_teams(form))
    rosters = crawl.rosters(get_distinct_teams(form))
    venue_totals, shortlist = run_concurrently(
        run.spark,
        lambda: materialize(
            schedule.aggregate_venue_totals(fixtures.rows, form, as_of)
        ),
        lambda: materialize(players.roster_shortlist(rosters.rows)),
    )
    schedules = schedule.split_valid_schedules(venue_totals)
    recent_matches = crawl.recent_matches(shortlist, players.ROSTER_FORM_MATCHES)
    report_builders = {
        "squad_picks": lambda: picks.squad_picks(
            schedules.rows, players.player_form(recent_matches.rows, as_of)
        ),
        "attacking_leaders": lambda: leaders.attacking_leaders(totals.rows),
        "weakest_attacks_ahead": lambda: team_reports.rank_by_weakest_opponent_attack(
            schedules.rows
        ),
        "venue_schedules_rejects": lambda: schedules.rejects,
        "squad_page_rejects": lambda: recent_matches.after(
            history, totals, fixtures, rosters
        ).rejects,
    }
    run_concurrently(
        run.spark,
        lambda: report_shortlist(shortlist, run.warehouse, "squad_shortlist_size"),
        *(partial(run.store, *report) for report in report_builders.items()),
    )
