"""Data quality checks on the crawl archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_from_arrays,
    schema_of_variant,
    struct,
    substring,
    when,
)

from touchline.form.players import FORM_MATCHES
from touchline.functions.columns import bind
from touchline.functions.embedded import script_payload, extract_scripts
from touchline.ingest.pages import get_successful_fetches, get_latest_pages
from touchline.ingest.payloads import (
    FIXTURES,
    MATCH_LOG,
    PLAYERS,
    ROSTER,
    TEAM_HISTORY,
    Payload,
    validate_payloads,
    parse_json_objects,
    parse_json_teams,
)
from touchline.sources.site import DEFAULT_SITE, Site

ALL_PAYLOADS = (TEAM_HISTORY, PLAYERS, FIXTURES, ROSTER, MATCH_LOG.first(FORM_MATCHES))


def unusable_pages(fetches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per invalid payload in the latest pages, including the page's HTML."""
    validated = validate_payloads(
        get_latest_pages(fetches), ALL_PAYLOADS, site, keep=["html"]
    )
    return validated.filter(col("reason").isNotNull()).select(
        "url", "script_index", site.kind().alias("kind"), "fetch_id", "reason", "html"
    )


def field_drift(fetches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return counts and first and last seen timestamps per payload, field and JSON type."""

    def parse_payloads(page_scripts: Column) -> Column:
        def to_struct(payload: Payload) -> Column:
            records = when(
                site.is_kind(payload.kind), _typed_records(payload, page_scripts)
            )
            return struct(
                lit(payload.name).alias("payload_name"), records.alias("records")
            )

        return array(*map(to_struct, ALL_PAYLOADS))

    fetch_cols = ["fetch_id", "fetched_at"]
    field_cols = ["payload_name", "field_name", "json_type"]
    return (
        get_successful_fetches(fetches.filter(site.kind() != "other"))
        .select(*fetch_cols, inline(bind(extract_scripts("html"), parse_payloads)))
        .select(*fetch_cols, "payload_name", explode("records").alias("record"))
        .select(
            *fetch_cols, "payload_name", explode("record").alias("field_name", "value")
        )
        .withColumn("json_type", _json_type(col("value")))
        .groupBy(*fetch_cols, *field_cols)
        .count()
        .groupBy(field_cols)
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("fetches"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _typed_records(payload: Payload, page_scripts: Column) -> Column:
    json = script_payload(get(page_scripts, payload.script_index))
    if payload is TEAM_HISTORY:
        return flatten(parse_json_teams(json, "variant")["history"])
    return parse_json_objects(json, "variant")


def _json_type(value: Column) -> Column:
    """Return a variant's JSON type, defaulting to number since Spark has many numeric types."""
    json_types = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    prefix_map = map_from_arrays(lit(list(json_types)), lit(list(json_types.values())))
    return coalesce(
        prefix_map[substring(schema_of_variant(value), 1, 3)], lit("number")
    )
