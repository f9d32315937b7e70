"""Schemas and validation for the site's five payloads.

A payload is first parsed into an array of ``(seq, team, values)``, where ``values`` maps a record's
keys to strings. Unlike a struct, a map distinguishes a missing key from a null value. The records
are then cast and validated in the same expression, so no page is decoded twice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    flatten,
    forall,
    get,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_variant_get,
    when,
    zip_with,
)

from touchline.functions.columns import any_of, bind
from touchline.functions.embedded import (
    parse_json,
    quote_numbers,
    script_payload,
    extract_scripts,
)
from touchline.functions.text import boolean, number, whole_number
from touchline.session import run_concurrently
from touchline.sources.site import DEFAULT_SITE, Site


def parse_json_objects(json: Column, value_type: str = "string") -> Column:
    """Parse a JSON array of objects into an array of maps. Return null for any other input."""
    parsed = parse_json(json, f"array<map<string,{value_type}>>")
    return bind(parsed, lambda objects: when(forall(objects, isnotnull), objects))


def parse_json_teams(json: Column, value_type: str = "string") -> Column:
    """Parse a JSON object of teams into an array of ``(title, history)``, or null if malformed."""

    def is_well_formed(team: Column) -> Column:
        return team.isNotNull() & coalesce(
            forall(team["history"], isnotnull), lit(True)
        )

    schema = f"map<string,struct<title:string,history:array<map<string,{value_type}>>>>"
    parsed = map_values(parse_json(json, schema))
    return bind(parsed, lambda teams: when(forall(teams, is_well_formed), teams))


def _index_records(objects: Column, team: Column | None = None) -> Column:
    team = lit(None).cast("string") if team is None else team
    return transform(
        objects,
        lambda values, seq: struct(
            seq.alias("seq"), team.alias("team"), values.alias("values")
        ),
    )


def _parse_flat_records(json: Column) -> Column:
    return _index_records(parse_json_objects(quote_numbers(json)))


def _parse_dynamic_records(json: Column) -> Column:
    """Parse records, keeping any nested values as JSON strings with unquoted numbers."""

    def merge_values(quoted: Column, unquoted: Column) -> Column:
        return transform_values(
            quoted,
            lambda key, text: when(text.rlike(r"\A[\[{]"), unquoted[key]).otherwise(
                text
            ),
        )

    return _index_records(
        zip_with(
            parse_json_objects(quote_numbers(json)),
            parse_json_objects(json),
            merge_values,
        )
    )


def _parse_history_records(json: Column) -> Column:
    """Flatten all team histories. A team with no title or history yields one empty record."""

    def get_team_records(team: Column) -> Column:
        is_complete = team["title"].isNotNull() & team["history"].isNotNull()
        placeholder = array(create_map().cast("map<string,string>"))
        return _index_records(
            when(is_complete, team["history"]).otherwise(placeholder), team["title"]
        )

    return flatten(transform(parse_json_teams(quote_numbers(json)), get_team_records))


def _parse_fixture_records(json: Column) -> Column:
    """Flatten fixtures into records with dotted keys. A quoted ``isResult`` keeps its quotes."""

    def get_value(record: Column, key: str) -> Column:
        outer, _, inner = key.partition(".")
        return (
            try_variant_get(record[outer], f"$.{inner}", "variant")
            if inner
            else record[outer]
        )

    def to_string(key: Column, value: Column) -> Column:
        keep_as_json = (key == "isResult") & ~is_variant_null(value)
        return when(keep_as_json, to_json(value)).otherwise(value.cast("string"))

    def flatten_record(record: Column) -> Column:
        values = array(*(get_value(record, key) for key in FIXTURES.keys))
        values_by_key = map_from_arrays(lit(FIXTURES.keys), values)
        return transform_values(
            map_filter(values_by_key, lambda _, v: v.isNotNull()), to_string
        )

    return _index_records(
        transform(parse_json_objects(quote_numbers(json), "variant"), flatten_record)
    )


@dataclass(frozen=True)
class Field:
    """A required key and its target column. Without a ``reader``, the value stays a string."""

    key: str
    column: str
    reader: Callable[[Column], Column] | None = None

    def value(self, values: Column) -> Column:
        return self.reader(values[self.key]) if self.reader else values[self.key]


@dataclass(frozen=True)
class Payload:
    """A payload's location in a page and the validation rules all its records must pass."""

    name: str
    kind: str
    script_index: int
    fields: tuple[Field, ...]
    parse: Callable[[Column], Column] = _parse_flat_records
    allows_null_figures: bool = True
    first_record_sets_keys: bool = False
    records_taken: int | None = None

    @property
    def keys(self) -> list[str]:
        return [field.key for field in self.fields]

    def first(self, limit: int) -> "Payload":
        """Return a copy that validates and loads only the first ``limit`` records."""
        return replace(self, records_taken=limit)

    def verdict(self, json: Column) -> Column:
        """Return a struct of the typed ``rows`` and the first rejection ``reason``, if any."""

        def validate_records(records: Column) -> Column:
            first_keys = array_distinct(map_keys(get(records, 0)["values"]))
            has_missing_keys = exists(
                records, lambda record: self._lacks_a_key(record, first_keys)
            )

            def with_reason(rows: Column) -> Column:
                bad_value_flags = zip_with(records, rows, self._has_a_bad_value)
                reason = (
                    when(json.isNull(), "no_payload")
                    .when(records.isNull(), "bad_json")
                    .when(has_missing_keys, "missing_field")
                    .when(array_contains(bad_value_flags, True), "bad_value")
                )
                return struct(reason.alias("reason"), rows.alias("rows"))

            typed_rows = transform(
                records, lambda record: self._typed(record, first_keys)
            )
            return bind(typed_rows, with_reason)

        parsed = self.parse(json)
        selected = (
            parsed
            if self.records_taken is None
            else F.slice(parsed, 1, self.records_taken)
        )
        return bind(selected, validate_records)

    def _lacks_a_key(self, record: Column, first_keys: Column) -> Column:
        required = lit(self.keys).cast("array<string>")
        if self.first_record_sets_keys:
            required = concat(required, first_keys)
        return size(array_except(required, map_keys(record["values"]))) > 0

    def _typed(self, record: Column, first_keys: Column) -> Column:
        values = record["values"]
        columns = {field.column: field.value(values) for field in self.fields}
        if self.first_record_sets_keys:
            raw_values = transform(first_keys, lambda key: values[key])
            columns["fields"] = map_from_arrays(first_keys, raw_values)
        columns |= {"seq": record["seq"], "listed_under": record["team"]}
        return struct(*(value.alias(name) for name, value in columns.items()))

    def _has_a_bad_value(self, record: Column, row: Column) -> Column:
        def is_invalid(field: Field) -> Column:
            parsed_is_null = row[field.column].isNull()
            has_raw_value = record["values"][field.key].isNotNull()
            return (
                parsed_is_null & has_raw_value
                if self.allows_null_figures
                else parsed_is_null
            )

        return any_of(is_invalid(field) for field in self.fields if field.reader)


# Payload definitions: script positions and mappings from source keys to target columns.
TEAM_HISTORY = Payload(
    "history",
    "league",
    2,
    (
        Field("h_a", "h_a"),
        Field("xG", "xg", number),
        Field("xGA", "xga", number),
        Field("npxG", "npxg", number),
        Field("npxGA", "npxga", number),
        Field("scored", "scored", whole_number),
        Field("missed", "missed", whole_number),
        Field("xpts", "xpts", number),
        Field("result", "outcome"),
    ),
    parse=_parse_history_records,
)
PLAYERS = Payload(
    "players",
    "league",
    3,
    (
        Field("id", "player_id"),
        Field("player_name", "player_name"),
        Field("games", "games", whole_number),
        Field("time", "minutes_played", whole_number),
        Field("goals", "goals", whole_number),
        Field("xG", "xg", number),
        Field("assists", "assists", whole_number),
        Field("xA", "xa", number),
        Field("shots", "shots", whole_number),
        Field("key_passes", "key_passes", whole_number),
        Field("yellow_cards", "yellow_cards"),
        Field("red_cards", "red_cards"),
        Field("position", "positions"),
        Field("team_title", "team_title"),
        Field("xGChain", "xg_chain", number),
        Field("xGBuildup", "xg_buildup"),
    ),
    allows_null_figures=False,
)
FIXTURES = Payload(
    "fixtures",
    "team",
    1,
    (
        Field("datetime", "kickoff"),
        Field("isResult", "is_result", boolean),
        Field("side", "side"),
        Field("h.title", "home_team"),
        Field("a.title", "away_team"),
        Field("goals.h", "goals_home"),
        Field("goals.a", "goals_away"),
        Field("xG.h", "xgoals_home"),
        Field("xG.a", "xgoals_away"),
    ),
    parse=_parse_fixture_records,
)
ROSTER = Payload(
    "roster",
    "team",
    3,
    (
        Field("id", "player_id"),
        Field("player_name", "player_name"),
        Field("goals", "goals"),
        Field("assists", "assists"),
        Field("xG", "xg", number),
        Field("xA", "xa", number),
    ),
    parse=_parse_dynamic_records,
    first_record_sets_keys=True,
)
MATCH_LOG = Payload(
    "matches",
    "player",
    4,
    (
        Field("time", "minutes_played", number),
        Field("xG", "xg", number),
        Field("xA", "xa", number),
        Field("goals", "goals", number),
        Field("assists", "assists", number),
        Field("key_passes", "key_passes", number),
        Field("shots", "shots", number),
        Field("h_team", "h_team"),
        Field("a_team", "a_team"),
        Field("date", "match_date"),
    ),
)


@cache
def _validation_column(payload: Payload) -> Column:
    """Build the validation expression. Cached because building it takes thousands of JVM calls."""
    result = payload.verdict(col("json"))
    return when(col("payload_name") == payload.name, result).alias(payload.name)


def validate_payloads(
    pages: DataFrame,
    payloads: Sequence[Payload],
    site: Site = DEFAULT_SITE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per page and expected payload, with a ``reason`` if validation fails.

    The typed records are in the column named after the payload. No shuffle is involved, so
    ``pages`` may be a streaming DataFrame. ``keep`` lists additional page columns to pass through.
    """

    def select_payload_scripts(page_scripts: Column) -> Column:
        def build_script_struct(payload: Payload) -> Column:
            return struct(
                lit(payload.name).alias("payload_name"),
                lit(payload.script_index).alias("script_index"),
                get(page_scripts, payload.script_index).alias("script"),
            )

        scripts = (
            when(site.is_kind(payload.kind), build_script_struct(payload))
            for payload in payloads
        )
        return F.filter(array(*scripts), isnotnull)

    page_columns = ["url", "fetch_id", "fetched_at", *keep]
    kinds = sorted({payload.kind for payload in payloads})
    builders = (partial(_validation_column, payload) for payload in payloads)
    results = struct(*run_concurrently(pages.sparkSession, *builders))
    return (
        pages.filter(any_of(map(site.is_kind, kinds)))
        .select(
            *page_columns, inline(bind(extract_scripts("html"), select_payload_scripts))
        )
        .withColumn("json", script_payload(col("script")))
        .select(*page_columns, "payload_name", "script_index", inline(array(results)))
        .withColumn(
            "reason", coalesce(*(f"{payload.name}.reason" for payload in payloads))
        )
        .withColumns({payload.name: col(payload.name)["rows"] for payload in payloads})
    )


def explode_valid_records(validated_df: DataFrame, payload: Payload) -> DataFrame:
    """Explode valid payloads into one row per record, with ``seq`` and the typed columns."""
    valid_df = validated_df.filter(isnull("reason")).withColumn(
        "updated_at", col("fetched_at")
    )
    return valid_df.select("*", inline(payload.name)).drop(payload.name)
