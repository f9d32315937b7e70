"""A small synthetic season with as many edge cases as the table schemas allow.

All data here, including the malformed pages, is synthetic. Metrics are drawn from a few values so
that ties are common. The data is also skewed: one league, team, player, fixture and URL each get
far more rows than the others.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from tests.support.pages import SITE, build_page, team_url
from tests.support.tables import write_table
from touchline.defaults import CRAWL_AS_OF, TABLES_AS_OF
from touchline.sources import tables

LEAGUES = {
    "Big": [
        "Alpha City",
        "Bêta",
        "Miners' Club",
        "Ωmega",
        "alpha",
        "𝔄 FC",
        "Ｚ",
        "A & B",
        "alpha\0b",
    ],
    "Small League": ["Alpha City", "Delta", "Echo/Town", "Fox"],
    "Zoë's": ["Golf", "Hotel"],
}
HOT_PLAYER_ID = "1"

_POSITIONS = [
    "GK",
    "GK S",
    "D",
    "D M",
    "D S",
    "M",
    "M S",
    "M F",
    "F",
    "F S",
    "S",
    "",
    " D",
]
_EDGE_CASE_METRICS = [
    None,
    "",
    "n/a",
    "1,25",
    "125e-4",
    " 2 ",
    "+3",
    "-1",
    "NaN",
    "1e999",
    ".5",
    "4\n",
]
_EDGE_CASE_KICKOFFS = [
    None,
    "TBC",
    "2025-02-30 12:00:00",
    "2025-02-01",
    "2025-01-18 12:00:00",
]


class EdgeCaseSeason:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.teams = [
            (league, team) for league, teams in LEAGUES.items() for team in teams
        ]
        player_ids = iter(range(1, 10_000))
        self.squads = {
            team: [str(next(player_ids)) for _ in range(9)] for team in self.teams
        }
        self.squads["Small League", "Delta"].append(HOT_PLAYER_ID)

    def write(self, data_dir: Path) -> str:
        fixtures = self.fixtures()
        rows_by_table = {
            tables.SEASON_PLAYERS: self.players(),
            tables.TEAM_ROSTERS: self.rosters(),
            tables.PLAYER_MATCHES: self.logs(),
            tables.TEAM_PAST_MATCHES: self.history(),
            tables.TEAM_MATCH_DATA: fixtures,
            tables.FIXTURE_UPDATES: self.updates(fixtures),
        }
        for table, rows in rows_by_table.items():
            with_duplicates = (
                rows + self.random.sample(rows, len(rows) // 10) + rows[:1] * 30
            )
            write_table(
                data_dir,
                table,
                self.random.sample(with_duplicates, len(with_duplicates)),
            )
        write_table(
            data_dir,
            tables.SITE_PAGES,
            self.fetches(rows_by_table[tables.SEASON_PLAYERS]),
        )
        dates = self.match_dates(rows_by_table[tables.TEAM_PAST_MATCHES])
        spells = self.spells()
        write_table(data_dir, tables.TEAM_MATCH_DATES, dates + dates[::9])
        write_table(data_dir, tables.PLAYER_SPELLS, spells + spells[::9])
        return str(data_dir)

    def usually(self, value: Any, *alternatives: Any, odds: float = 0.04) -> Any:
        return (
            self.random.choice(alternatives or [None])
            if self.random.random() < odds
            else value
        )

    def figure(self, max_value: float = 3) -> float:
        return self.random.randint(0, int(max_value * 5)) / 5

    def positions(self, count: int) -> list[int]:
        """Return ascending zero-based sequence numbers, with gaps."""
        return sorted(self.random.sample(range(count + 2), count))

    def players(self) -> list[dict]:
        return [
            {
                "league": league,
                "player_id": player_id,
                "player_name": self.usually(f'Zoé "{player_id}" O\'Neil \\'),
                "games": self.random.choice([0, 3, 4, 5, 5, 10, 10, 20]),
                "minutes_played": self.random.choice([0, 449, 450, 900, 900, 1800]),
                **{name: self.figure(2) for name in ("xg", "xa", "xg_chain")},
                **{
                    name: self.random.randint(0, 9)
                    for name in ("goals", "assists", "shots", "key_passes")
                },
                **{
                    name: self.usually("0")
                    for name in ("yellow_cards", "red_cards", "xg_buildup")
                },
                "positions": self.usually(self.random.choice(_POSITIONS)),
                "team_title": self.usually(team, None, f"{team},Fox"),
                "updated_at": TABLES_AS_OF + timedelta(days=self.usually(0, 400)),
            }
            for (league, team), squad in self.squads.items()
            for player_id in squad
        ]

    def rosters(self) -> list[dict]:
        squads = {
            **self.squads,
            ("Big", "Loaners"): ["2", "3"],
            ("Rosters Only", "Lone"): ["999"],
        }
        return [
            {
                "league": league,
                "team": team,
                "player_id": player_id,
                "player_name": self.usually(f"Player {player_id}"),
                **{
                    name: self.usually(
                        str(self.figure(5)), *_EDGE_CASE_METRICS, odds=0.1
                    )
                    for name in ("xg", "xa")
                },
                **{
                    name: self.usually("7", "9" * 19, *_EDGE_CASE_METRICS, odds=0.1)
                    for name in ("games", "minutes_played", "goals", "assists")
                },
            }
            for (league, team), squad in squads.items()
            for player_id in squad + (["2"] if team == "Bêta" else [])
        ]

    def logs(self, as_of: datetime = TABLES_AS_OF) -> list[dict]:
        player_teams = {
            player_id: team
            for team, squad in self.squads.items()
            for player_id in squad[1:]
        }
        player_teams |= {
            HOT_PLAYER_ID: self.teams[0],
            "777": self.teams[1],
            "": self.teams[2],
        }
        rows = []
        for player_id, (league, team) in player_teams.items():
            match_date = as_of.date() - timedelta(
                days=self.random.choice([0, 1, 5, 14, 15])
            )
            for seq in self.positions(
                300 if player_id == HOT_PLAYER_ID else self.random.randint(1, 22)
            ):
                sides = self.random.sample(
                    [team, self.random.choice(LEAGUES[league])], 2
                )
                rows.append(
                    {
                        "player_id": player_id,
                        "match_seq": seq,
                        "league": self.usually(league, "Big", "Logs Only"),
                        "match_date": str(
                            match_date - timedelta(days=self.usually(0, 20, 800))
                        ),
                        "h_team": self.usually(sides[0], None, "Old Club"),
                        "a_team": self.usually(sides[1]),
                        "minutes_played": self.usually(
                            self.random.choice([10.0, 59.0, 60.0, 90.0])
                        ),
                        **{
                            name: self.usually(self.figure(1), odds=0.02)
                            for name in ("xg", "xa")
                        },
                        **{
                            name: self.usually(
                                float(self.random.randint(0, 2)), odds=0.02
                            )
                            for name in ("goals", "assists", "key_passes", "shots")
                        },
                    }
                )
                match_date -= timedelta(
                    days=self.random.choice([0, 3, 7, 7, 7, 14, 21])
                )
        return rows

    def history(self) -> list[dict]:
        match_counts = {"Alpha City": 90, "Fox": 1, "Hotel": 0}
        return [
            {
                "league": league,
                "team": team,
                "match_seq": seq,
                "h_a": self.usually(self.random.choice("ha"), None, "n", "H"),
                **{
                    name: self.usually(self.figure(0.6), odds=0.01)
                    for name in ("xg", "xga", "npxg", "npxga", "xpts")
                },
                **{
                    name: self.usually(self.random.randint(0, 2))
                    for name in ("scored", "missed")
                },
                "outcome": self.usually(self.random.choice("wdl")),
                "updated_at": TABLES_AS_OF + timedelta(days=400 * (team == "Fox")),
            }
            for league, team in [*self.teams, ("History Only", "Idle")]
            for seq in self.positions(
                match_counts.get(team, self.random.randint(5, 16))
            )
        ]

    def match_dates(self, history: list[dict]) -> list[dict]:
        return [
            match
            | {"kickoff_at": TABLES_AS_OF - timedelta(days=self.random.randint(0, 60))}
            for match in history
            if self.usually(True)
        ]

    def spells(self) -> list[dict]:
        rows = []
        for squad_team, squad in self.squads.items():
            for player_id in squad * 3:
                league, team = self.usually(squad_team, *self.teams, odds=0.4)
                joined_at = datetime(2024, 11, 1) + timedelta(
                    days=10 * self.random.randint(0, 7)
                )
                left_at = joined_at + timedelta(days=10 * self.random.randint(0, 4))
                rows.append(
                    {
                        "spell_id": len(rows),
                        "player_id": player_id,
                        "league": league,
                        "team": team,
                    }
                    | {
                        "joined_at": joined_at,
                        "left_at": self.usually(left_at, odds=0.4),
                    }
                )
        return rows

    def result(self, played: bool) -> dict:
        scores = {
            name: str(self.random.randint(0, 3))
            for name in ("goals_home", "goals_away")
        }
        scores |= {name: str(self.figure()) for name in ("xgoals_home", "xgoals_away")}
        return {"is_result": self.usually(played, None, False)} | {
            name: self.usually(text, *_EDGE_CASE_METRICS, odds=0.02) if played else None
            for name, text in scores.items()
        }

    def fixtures(self) -> list[dict]:
        fixtures_by_team: dict[tuple[str, str], list[dict]] = {
            team: [] for team in self.teams
        }
        for league, teams in LEAGUES.items():
            for _ in range(16 * len(teams)):
                home, away = self.random.sample(teams + teams[:1] * 3, 2)
                kickoff = datetime(2024, 10, 6, 15) + timedelta(
                    days=4 * self.random.randint(0, 40)
                )
                match = self.result(kickoff < TABLES_AS_OF)
                match["kickoff"] = self.usually(str(kickoff), *_EDGE_CASE_KICKOFFS)
                for side, team in (("h", home), ("a", away)):
                    team_names = {
                        column: self.usually(
                            name, None, f" {name.upper()}", name[1:], odds=0.012
                        )
                        for column, name in (("home_team", home), ("away_team", away))
                    }
                    fixture = (
                        match | team_names | {"side": self.usually(side, None, "H")}
                    )
                    fixtures_by_team[league, team].append(
                        fixture | self.usually({}, self.result(True))
                    )
        return [
            fixture
            | {
                "league": league,
                "team": team,
                "fixture_seq": seq,
                "updated_at": TABLES_AS_OF,
            }
            for (league, team), team_fixtures in fixtures_by_team.items()
            for seq, fixture in enumerate(
                sorted(team_fixtures, key=lambda m: self.usually(m["kickoff"]) or "")
            )
            if self.usually(True)
        ]

    def updates(self, fixtures: list[dict]) -> list[dict]:
        hot_fixtures = [
            f for f in fixtures if (f["home_team"], f["away_team"]) == ("Golf", "Hotel")
        ]
        feed_fixtures = [f for f in fixtures if f["league"] != "Small League"]
        to_update = (
            self.random.choices(feed_fixtures, k=120)
            + hot_fixtures * 4
            + feed_fixtures[:1] * 40
        )
        rows = []
        for update_id, fixture in enumerate(
            self.random.sample(to_update, len(to_update))
        ):
            updated_at = TABLES_AS_OF + timedelta(
                minutes=30 * self.random.randint(-1, 8)
            )
            change = self.random.choice(
                [{}, self.result(True), self.result(True), self.result(False)]
            )
            rows.append(
                fixture
                | change
                | self.usually(
                    {}, {"fixture_seq": 500}, {"team": "Newcomers"}, {"kickoff": None}
                )
                | {
                    "update_id": update_id,
                    "updated_at": updated_at,
                    "received_at": updated_at,
                }
            )
        return rows

    def fetches(self, stored_players: list[dict]) -> list[dict]:
        pages = [
            (f"{SITE}/", "<p>Scores</p>"),
            (f"{SITE}/player/1?tab=all", build_page(matches=[])),
        ]
        pages += [
            (f"{SITE}/league/Empty/", build_page(history={}, players=[])),
            (f"{SITE}/league/No/", ""),
        ]
        for crawl in range(6):
            totals = [
                self.usually(*pair, odds=0.3)
                for pair in zip(stored_players, self.players())
            ]
            history = self.history()
            for league in LEAGUES:
                payloads = self.league_payloads(league, totals, history)
                if crawl < 5 or league == "Zoë's":
                    payloads = {
                        name: self.damaged(value, 0.3)
                        for name, value in payloads.items()
                    }
                pages.append((f"{SITE}/league/{league}/", build_page(**payloads)))
        pages.append(
            (
                f"{SITE}/league/New/",
                build_page(**self.league_payloads("Big", totals, history)),
            )
        )
        pages += self.team_pages() + self.player_pages()

        start = TABLES_AS_OF + timedelta(days=1)
        rows = [
            {
                "url": url,
                "http_status": 200,
                "html": html,
                "fetched_at": start + timedelta(hours=index // 7),
            }
            for index, (url, html) in enumerate(pages)
        ]
        for url, _ in (
            self.random.choices(pages, k=60) + pages[:1] * 80 + [(team_url("Fox"), "")]
        ):
            failed_at = start + timedelta(minutes=15 * self.random.randint(0, 160))
            rows.append(
                {
                    "url": url,
                    "http_status": self.random.choice([None, 404, 429, 503]),
                    "html": self.random.choice([None, "", 'Busy\r\n"später" \\ \0 😀']),
                    "fetched_at": failed_at
                    + timedelta(microseconds=self.usually(0, 1, odds=0.2)),
                }
            )
        rows_with_ids = [
            row | {"fetch_id": fetch_id} for fetch_id, row in enumerate(rows)
        ]
        return self.random.sample(rows_with_ids, len(rows_with_ids))

    def record(self, row: dict, field_specs: str) -> dict:
        """Map a row to the site's JSON keys ("key" or "key=column"), sometimes quoting numbers."""
        mappings = (field.partition("=") for field in field_specs.split())
        values = {key: row.get(column or key.lower()) for key, _, column in mappings}
        quoted = {key: str(v) for key, v in values.items() if type(v) in (int, float)}
        return values | self.random.choice([{}, quoted])

    def league_payloads(
        self, league: str, totals: list[dict], history: list[dict]
    ) -> dict:
        history_fields = "h_a xG xGA npxG npxGA scored missed xpts result=outcome"
        player_fields = (
            "id=player_id player_name games time=minutes_played goals xG assists xA shots "
            "key_passes yellow_cards red_cards position=positions team_title xGChain=xg_chain "
            "xGBuildup=xg_buildup"
        )
        league_history = [row for row in history if row["league"] == league]
        return {
            "players": [
                self.record(r, player_fields)
                for r in totals
                if r["league"] == league and self.usually(1)
            ],
            "history": {
                str(index): {
                    "title": team,
                    "history": [
                        self.record(r, history_fields)
                        for r in league_history
                        if r["team"] == team
                    ],
                }
                for index, team in enumerate(LEAGUES[league])
            },
        }

    def team_pages(self) -> list[tuple[str, str]]:
        fixtures, pages = self.fixtures(), []
        for league, team in reversed(self.teams):
            team_fixtures = [
                self.record(row, "datetime=kickoff isResult=is_result side")
                | {
                    "h": {"title": row["home_team"]},
                    "a": {"id": 1, "title": row["away_team"]},
                }
                | {"goals": self.record(row, "h=goals_home a=goals_away")}
                | {"xG": self.record(row, "h=xgoals_home a=xgoals_away")}
                for row in fixtures
                if (row["league"], row["team"]) == (league, team)
            ]
            extra_fields = self.random.choice(
                [{}, {"shirt no.": 0.0001}, {"xg": True, "url": None}]
            )
            roster = [
                {
                    "id": player_id,
                    "player_name": f"Player {player_id}",
                    "goals": "1",
                    "assists": 2,
                }
                | {"xG": str(self.figure(5)), "xA": self.usually(self.figure(5))}
                | extra_fields
                for player_id in self.squads[league, team]
            ]
            if team != "Fox":
                html = build_page(
                    fixtures=self.damaged(team_fixtures, 0.15),
                    roster=self.damaged(roster, 0.2),
                )
                pages.append((team_url(team), html))
        return pages

    def player_pages(self) -> list[tuple[str, str | None]]:
        match_fields = "time=minutes_played xG xA goals assists key_passes shots h_team a_team date=match_date"
        logs: dict[str, list[dict]] = {}
        for row in self.logs(CRAWL_AS_OF):
            logs.setdefault(row["player_id"], []).append(self.record(row, match_fields))
        pages = {
            player_id: build_page(matches=self.damaged(log, 0.35))
            for player_id, log in logs.items()
        }
        return [
            (
                f"{SITE}/player/{player_id}",
                self.usually(html, None, html[:-40], html.replace("script", "SCRIPT")),
            )
            for player_id, html in pages.items()
        ]

    def damaged(self, payload: list | dict, odds: float) -> Any:
        """Return the payload or, with probability ``odds``, a copy with one injected fault."""
        if self.random.random() >= odds:
            return payload
        text = json.dumps(payload)
        corrupted = json.loads(text)
        records = (
            corrupted if isinstance(corrupted, list) else corrupted["0"]["history"]
        )
        record = self.random.choice(records[:7])
        key = self.random.choice(list(record))
        fault = self.random.choice(["text", "text", "element", "key", "value", "value"])
        if fault == "text":
            return self.random.choice(
                [text[:-1], text + "]", text.replace('"', "'"), "{}", "[]", "null"]
            )
        if fault == "element":
            records.append(self.random.choice([None, 1, "", []]))
        elif fault == "key":
            record[key.swapcase()] = record.pop(key)
        else:
            record[key if key not in ("id", "date") else "xG"] = self.random.choice(
                ["true", *_EDGE_CASE_METRICS]
            )
        return corrupted
