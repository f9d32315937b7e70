"""Tests for the column expressions. The malformed numbers, HTML and JSON are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, element_at, transform

from tests.support import pages
from touchline.functions import dates, embedded, text
from touchline.functions.aggregates import collect_ordered_list, strict_sum, sum_or_zero
from touchline.functions.ordering import highest_first, lowest_first
from touchline.sources.site import Site


def apply_to_values(spark, column_fn, values, dtype="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"url {dtype}").coalesce(
        1
    )
    return [result for (result,) in df.select(column_fn(col("url"))).collect()]


def assert_maps(spark, column_fn, cases: dict, dtype="string") -> None:
    assert dict(zip(cases, apply_to_values(spark, column_fn, cases, dtype))) == cases


def test_integer_parsing(spark):
    valid = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [None, "", " ", "1.0", "1e2", "٣", "7\n", "\t7", "1 2", "--1", str(2**63)]
    assert_maps(spark, text.whole_number, valid | dict.fromkeys(invalid))


def test_float_parsing(spark):
    valid = {
        "7": 7.0,
        " -1.25 ": -1.25,
        "125e-4": 0.0125,
        "+1.5E+2": 150.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        "n/a",
        "-",
        "1,25",
        ".5",
        "5.",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
        "1\n",
    ]
    assert_maps(spark, text.number, valid | dict.fromkeys(invalid))


def test_kickoff_timestamp_parsing(spark):
    # The second timestamp falls in a DST gap in the session time zone and must still parse.
    valid = {
        str(t): t
        for t in (datetime(2024, 2, 29, 23, 59, 59), datetime(2024, 10, 6, 2, 15))
    }
    invalid = [
        "TBC",
        "2025-02-29 12:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01T12:00:00",
    ]
    invalid += [
        "2025-1-1 12:00:00",
        "2025-01-01",
        "2025-01-01 12:00:00 ",
        "0000-01-01 00:00:00",
        None,
    ]
    assert_maps(spark, text.kickoff_time, valid | dict.fromkeys(invalid))


def test_season_week_and_hour_boundaries(spark):
    assert_maps(
        spark,
        dates.season_of,
        {"2024-05-31": 2023, "2024-06-01": 2024, "2025-01-01": 2024},
    )
    week_starts = {"2024-12-30": date(2024, 12, 30), "2025-01-05": date(2024, 12, 30)}
    assert_maps(spark, dates.week_start, week_starts)
    hour_starts = {datetime(2024, 10, 6, 2, 15, 1, 5): datetime(2024, 10, 6, 2)}
    assert_maps(spark, dates.hour_start, hour_starts, "timestamp_ntz")


def test_aggregate_null_handling(spark):
    df = spark.createDataFrame(
        [
            ("whole", 2, 1.0),
            ("whole", 1, 2.0),
            ("gap", 1, None),
            ("gap", 0, 1.0),
            ("none", 0, None),
        ],
        "name string, position int, value double",
    )
    aggregated_df = df.groupBy("name").agg(
        strict_sum("value"),
        sum_or_zero("value"),
        collect_ordered_list("value", "position"),
    )
    assert sorted(map(tuple, aggregated_df.collect())) == [
        ("gap", None, 1.0, [1.0, None]),
        ("none", None, 0.0, [None]),
        ("whole", 3.0, 3.0, [2.0, 1.0]),
    ]


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        (highest_first, "dabec"),
        (lambda score: highest_first(score, nulls_first=True), "cdabe"),
        (lowest_first, "eabdc"),
    ],
)
def test_ordering_treats_rounding_differences_as_ties(spark, key, expected):
    scores_df = spark.createDataFrame(
        zip("abcde", [0.3, 0.1 + 0.2, None, 1.0, 0.0]), ["name", "score"]
    )
    assert (
        "".join(row.name for row in scores_df.orderBy(key("score"), "name").collect())
        == expected
    )


def test_site_classifies_and_builds_urls(spark):
    site = Site("https://a.example/", "2021")
    expected_kinds = {
        "https://a.example/league/Zoë 1/": "league",
        "https://a.example/team/A%20&%20B/2021": "team",
        "https://a.example/player/7": "player",
    }
    unmatched_paths = [
        "league/x",
        "league//",
        "team/x/24",
        "player/7?tab=all",
        "player/7/",
        "league/x/\n",
        "",
    ]
    expected_kinds |= {f"https://a.example/{path}": "other" for path in unmatched_paths}
    assert_maps(
        spark,
        lambda _: site.kind(),
        expected_kinds | {"https://axexample/player/7": "other"},
    )
    assert_maps(
        spark, site.team_url, {"A & Bé+c": "https://a.example/team/A%20&%20Bé+c/2021"}
    )


def test_script_extraction_matches_browser_parsing(spark):
    def extract_payloads(html):
        return transform(embedded.extract_scripts(html), embedded.script_payload)

    cases = {
        "<script src=x></script><SCRIPT\n>f('a')</ScRiPt >": [None, "a"],
        "<!-- <script>f('no')</script> --><script>f('a')</script>": ["a"],
        "<script><!-- f('a') </script><script>f('b') --></script>": ["a", "b"],
        """<script data-x="f('no')>">f('a<b>')</script>""": ["a<b>"],
        "<scripts>f('no')</scripts><script>f('')</script>": [""],
        "<script>f('a')</script><script>f('never closed')": ["a"],
        "<script>f('a')</script><!-- <script>f('no')</script>": ["a"],
        "<script>') f('late')</script><script>f('open</script><script>(')</script>": [
            None
        ]
        * 3,
        "<script>f(' a\n') g('b')</script>": [" a\n"],
        "": [],
        None: None,
    }
    assert_maps(spark, extract_payloads, cases)


def test_unescaping(spark):
    backslash = "\\"
    cases = {
        r"O\x27Neil \xE9 é": "O'Neil é é",
        r"\\x41 \x5Cx41": r"\x41 \x41",
        r"\b \/ \xZZ \x4 \0": r"\b \/ \xZZ \x4 \0",
        f"{backslash}ud83d{backslash}ude00 ends in {backslash}": f"😀 ends in {backslash}",
    }
    assert_maps(spark, embedded.unescape, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_unescaping_matches_single_pass_reference(spark, random):
    tokens = [*"\\\\\\xu0025Cc'\"nrtb/ é😀\n\0]", "x5C", "u0041"]
    literals = [
        "".join(random.choices(tokens, k=random.randint(0, 14))) for _ in range(2000)
    ]
    assert apply_to_values(spark, embedded.unescape, literals) == list(
        map(pages.unescape, literals)
    )


def test_parse_json_requires_valid_json_matching_schema(spark):
    invalid = [
        '[{"a":1}] x',
        '[{"a":1}]]',
        '{"a":1}',
        '[{"a":1},3]',
        "[{'a':1}]",
        '[{"a":NaN}]',
    ]
    invalid += ['[{"a":01}]', '[{"a":1.}]', '[{"a":1},]', '[{"a":1}', "", "null"]
    valid = {
        " [] ": [],
        '[{"a": 1.50, "b.": -0, "c":1e-4, "d": null}]': [
            {"a": "1.50", "b.": "-0", "c": "1e-4", "d": None}
        ],
        r'[{"a": "x\":1,", "b\\":2, "c": ":3}"}]': [
            {"a": 'x":1,', "b\\": "2", "c": ":3}"}
        ],
    }

    def parse_records(json):
        return embedded.parse_json(
            embedded.quote_numbers(json), "array<map<string,string>>"
        )

    assert_maps(spark, parse_records, valid | dict.fromkeys(invalid))


def test_parse_json_rejects_json_injection(spark):
    # Synthetic injection attempts: none of them is valid JSON.
    suffixes = [
        '"x":1',
        '"value":[]',
        '"x":[]',
        '"x":null},"sealed":{"y":[]',
        '"x":null}}',
    ]
    payloads = [f'[{{"a":"1"}}],{suffix}' for suffix in suffixes]
    schema = "array<map<string,string>>"
    assert (
        apply_to_values(spark, lambda json: embedded.parse_json(json, schema), payloads)
        == [None] * 5
    )


def test_large_page_is_parsed_without_truncation(spark):
    records = [
        {"name": f"<b>{number}</b>", "number": number} for number in range(100_000)
    ]

    def get_last_record_number(html):
        json = embedded.quote_numbers(
            embedded.script_payload(embedded.extract_scripts(html)[3])
        )
        return element_at(embedded.parse_json(json, "array<map<string,string>>"), -1)[
            "number"
        ]

    assert apply_to_values(
        spark, get_last_record_number, [pages.build_page(players=records)]
    ) == ["99999"]
