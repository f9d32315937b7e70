"""Jobs that each run one data quality check on the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from touchline.defaults import SEASON_START
from touchline.form.schedule import aggregate_schedule_totals, split_valid_schedules
from touchline.form.season import Season
from touchline.quality import audits, pages, reconcile
from touchline.sources.site import DEFAULT_SITE, Site
from touchline.sources.tables import SITE_PAGES, Source
from touchline.sources.warehouse import Warehouse


def page_quarantine(
    spark: SparkSession,
    data_dir: Source,
    output: str | None = None,
    *,
    site: Site = DEFAULT_SITE
) -> DataFrame:
    """Quarantine the latest pages that fail validation, with their HTML and rejection reason.

    Pages that ingestion does not need are also checked, to catch site changes before rows are lost.
    """
    invalid_pages = pages.unusable_pages(SITE_PAGES.read(spark, data_dir), site)
    return (
        Warehouse(spark, output)
        .table("page_quarantine")
        .replace(invalid_pages)
        .drop("html")
    )


def payload_field_drift(
    spark: SparkSession, data_dir: Source, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report when and how often each payload field was seen with each JSON type.

    Covers all successful fetches. A field that disappears or gains a new type indicates schema
    drift on the site.
    """
    return pages.field_drift(SITE_PAGES.read(spark, data_dir), site)


def cast_roster_metrics(
    spark: SparkSession, data_dir: Source, output: str | None = None
) -> DataFrame:
    """Cast roster metrics to numeric types and list malformed columns in ``bad_fields``.

    Valid rows are written to ``typed_rosters``. Invalid rows are written to
    ``typed_rosters_rejects`` with their raw strings so that they can be corrected.
    """
    warehouse = Warehouse(spark, output)
    rosters = audits.validate_rosters(Season(spark, data_dir).rosters())
    valid = rosters.store(warehouse, "typed_rosters").withColumn("bad_fields", array())
    return valid.unionByName(
        audits.typed_rosters(warehouse.table("typed_rosters_rejects").read())
    )


def audit_raw_tables(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count duplicates, sequence gaps and incomplete rows in the match tables by league.

    Useful for diagnosing null ratings in a league and for detecting bad loads.
    """
    season = Season(spark, data_dir)
    return audits.audit_raw_tables(season.logs(), season.history(), season.fixtures())


def fixture_mirror_check(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find matches that are inconsistent between the two teams' fixture lists.

    A mismatch is labelled ``one_sided`` if only one team lists the match, ``conflict`` if the
    results differ, and ``ambiguous`` otherwise.
    """
    return audits.find_mirror_mismatches(Season(spark, data_dir).fixtures())


def unknown_team_names(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find team names in fixtures that have no form data, and suggest corrections.

    A single unmatched name causes a team's schedule to be rejected. Suggestions are within an edit
    distance of two, ignoring case and leading or trailing spaces.
    """
    season = Season(spark, data_dir)
    return reconcile.unknown_team_names(season.fixtures(), season.history())


def corrected_schedule_strength(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute schedule strength after correcting misspelt opponent names.

    Recovers teams that ``schedule_strength`` rejects because of a typo, with a small risk of an
    incorrect fuzzy match.
    """
    season = Season(spark, data_dir)
    fixtures = reconcile.with_corrected_names(season.fixtures(), season.history())
    return split_valid_schedules(
        aggregate_schedule_totals(fixtures, season.team_form())
    ).rows


def reconcile_team_results(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each team's match and goal totals between the league page and the team page.

    The sources are loaded separately, so a mismatch means that one is stale or missing rows.
    """
    season = Season(spark, data_dir)
    return reconcile.compare_team_results(season.history(), season.fixtures())


def reconcile_player_totals(
    spark: SparkSession, data_dir: Source, *, season_start: date = SEASON_START
) -> DataFrame:
    """Find players whose season totals are inconsistent with their match logs.

    The shortlist is derived from season totals and form from match logs, so an error in either can
    put the wrong player in a report.
    """
    season = Season(spark, data_dir)
    return reconcile.find_player_total_mismatches(
        season.season_players(), season.logs_since(season_start)
    )
