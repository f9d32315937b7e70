"""Player lists with a dynamic schema, inferred from the first record of each page."""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, map_keys, posexplode

from touchline.functions.football import attacking_rating
from touchline.ingest.payloads import PLAYERS, ROSTER, explode_valid_records
from touchline.sources.site import Site

ATTACKING_METRICS = ("xg", "xa", "goals", "assists", "shots")

DYNAMIC_ROSTER = replace(ROSTER, fields=())
DYNAMIC_PLAYERS = replace(
    PLAYERS,
    fields=tuple(
        field for field in PLAYERS.fields if field.column in ATTACKING_METRICS
    ),
    parse=ROSTER.parse,
    first_record_sets_keys=True,
)


def extract_dynamic_records(validated: DataFrame) -> DataFrame:
    """Return one row per roster record, with a ``fields`` map ordered as in the page's first."""
    records = explode_valid_records(validated, DYNAMIC_ROSTER)
    return records.select("url", col("seq").alias("record_seq"), "fields")


def extract_league_records(validated: DataFrame, site: Site) -> DataFrame:
    """Return league player records with a ``fields`` map, typed attacking metrics and a rating."""
    return explode_valid_records(validated, DYNAMIC_PLAYERS).select(
        site.league().alias("league"),
        col("seq").alias("record_seq"),
        "fields",
        *ATTACKING_METRICS,
        attacking_rating().alias("attacking_rating"),
    )


def explode_fields(records: DataFrame) -> DataFrame:
    fields = posexplode("fields").alias("field_seq", "field_name", "field_value")
    return records.select("url", "record_seq", fields).select(
        "url", "record_seq", "field_name", "field_seq", "field_value"
    )


def pivot_fields(records: DataFrame) -> DataFrame:
    """Pivot ``fields`` into one column per key, most frequent first, with null for missing keys.

    Only the distinct field names are collected to the driver, as they define the schema.
    """
    key_counts = (
        records.select(explode(map_keys("fields")).alias("key")).groupBy("key").count()
    )
    keys = [
        key
        for key, _ in sorted(key_counts.collect(), key=lambda row: (-row[1], row[0]))
    ]
    base_cols = records.drop("fields").columns
    names = _unique_column_names(keys, base_cols)
    return records.select(
        *base_cols, *(col("fields")[k].alias(n) for k, n in zip(keys, names))
    )


def _unique_column_names(
    keys: Sequence[str], reserved_names: Sequence[str]
) -> list[str]:
    """Return unique, sanitized column names. Spark ignores case, and a site may send xG and xg."""
    names: list[str] = []
    used_names = set(reserved_names)
    for key in keys:
        name = base_name = re.sub(r"\W", "_", key) or "_"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names
