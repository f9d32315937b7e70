"""Site page builders and a reference parser that uses only the standard library."""

import json
import math
import re
from html.parser import HTMLParser
from typing import Any

SITE = "https://stats.example"

_PAGE_KIND_PATTERNS = {
    "league": r"/league/([^/?]+)/",
    "team": r"/team/([^/?]+)/24",
    "player": r"/player/([^/?]+)",
}

# Maps each payload name to its page kind and script index.
PAYLOAD_LOCATIONS = {
    "history": ("league", 2),
    "players": ("league", 3),
    "fixtures": ("team", 1),
    "roster": ("team", 3),
    "matches": ("player", 4),
}


def build_page(**payloads: Any) -> str:
    """Build a page with the given payloads. Strings are embedded as is, other values as JSON."""
    scripts = ['<script src="/tables.js"></script>'] * 5
    for name, value in payloads.items():
        text = (
            value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
        )
        literal = re.sub(
            r"""[\[\]{}"'\\<>:é]""", lambda match: f"\\x{ord(match[0]):02X}", text
        )
        _, index = PAYLOAD_LOCATIONS[name]
        scripts[index] = (
            f"<script>var data = JSON.parse('{literal}'); show('data');</script>"
        )
    return "<html><!-- <script>old('x');</script> -->" + "\n".join(scripts) + "</html>"


def team_url(team: str) -> str:
    return f"{SITE}/team/{team.replace(' ', '%20')}/24"


def parse_page_url(url: str) -> tuple[str, str | None]:
    for kind, pattern in _PAGE_KIND_PATTERNS.items():
        if match := re.fullmatch(re.escape(SITE) + pattern, url):
            return kind, match[1]
    return "other", None


class _ScriptParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.bodies: list[str] = []
        self._open: str | None = None
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self._open = "" if tag == "script" else None

    def handle_data(self, data):
        if self._open is not None:
            self._open += data

    def handle_endtag(self, tag):
        if tag == "script" and self._open is not None:
            self.bodies.append(self._open)
            self._open = None


def unescape(literal: str) -> str:
    def decode_escape(match: re.Match) -> str:
        code = match[1]
        return (
            chr(int(code[1:], 16))
            if code[1:]
            else {"n": "\n", "r": "\r", "t": "\t"}.get(code, code)
        )

    return re.sub(
        r"""\\(x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|[\\'"nrt])""", decode_escape, literal
    )


def extract_literals(html: str | None) -> dict[int, str]:
    literals = {}
    for index, body in enumerate(_ScriptParser(html or "").bodies):
        head, close_delimiter, _ = body.partition("')")
        _, open_delimiter, literal = head.partition("('")
        if open_delimiter and close_delimiter:
            literals[index] = unescape(literal)
    return literals


class PayloadRejectedError(Exception):
    """Raised when a payload fails validation. The message is the rejection reason."""


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_raw_records(
    fetch: dict, payload_name: str
) -> list[tuple[str | None, int, dict]]:
    """Validate a payload's structure and return its records as (team, seq, record) tuples."""
    text = extract_literals(fetch["html"]).get(PAYLOAD_LOCATIONS[payload_name][1])
    if text is None:
        raise PayloadRejectedError("no_payload")
    try:
        value = json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        raise PayloadRejectedError("bad_json") from None
    if payload_name != "history":
        groups = [(None, value)]
    elif isinstance(value, dict) and all(
        isinstance(team, dict) for team in value.values()
    ):
        groups = [(team["title"], team.get("history", [{}])) for team in value.values()]
    else:
        raise PayloadRejectedError("bad_json")
    if not all(
        isinstance(records, list) and all(isinstance(r, dict) for r in records)
        for _, records in groups
    ):
        raise PayloadRejectedError("bad_json")
    return [
        (team, seq, record)
        for team, records in groups
        for seq, record in enumerate(records)
    ]


def _parse_text(value: Any) -> str | None:
    return json.dumps(value) if isinstance(value, bool) else value and str(value)


def _count(value: Any) -> int | None:
    if value is None:
        return None
    if re.fullmatch(r" *[+-]?[0-9]+ *", str(value)) and -(2**63) <= int(value) < 2**63:
        return int(value)
    raise PayloadRejectedError("bad_value")


def _parse_float(value: Any) -> float | None:
    if value is None:
        return None
    if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", str(value)):
        if math.isfinite(float(value)):
            return float(value)
    raise PayloadRejectedError("bad_value")


def _parse_bool(value: Any) -> bool | None:
    if value is None or isinstance(value, bool):
        return value
    raise PayloadRejectedError("bad_value")


# For each payload, maps a parser to the fields it parses, given as "key" or "key=column".
_FIELD_PARSERS = {
    "history": {
        _parse_text: "h_a result=outcome",
        _count: "scored missed",
        _parse_float: "xG xGA npxG npxGA xpts",
    },
    "players": {
        _parse_text: "id=player_id player_name yellow_cards red_cards position=positions team_title "
        "xGBuildup=xg_buildup",
        _count: "games time=minutes_played goals assists shots key_passes",
        _parse_float: "xG xA xGChain=xg_chain",
    },
    "fixtures": {
        _parse_text: "datetime=kickoff side h.title=home_team a.title=away_team goals.h=goals_home "
        "goals.a=goals_away xG.h=xgoals_home xG.a=xgoals_away",
        _parse_bool: "isResult=is_result",
    },
    "roster": {
        _parse_text: "id=player_id player_name goals assists",
        _parse_float: "xG xA",
    },
    "matches": {
        _parse_text: "h_team a_team date=match_date",
        _parse_float: "time=minutes_played xG xA goals assists key_passes shots",
    },
}


def parse_typed_records(
    fetch: dict, payload_name: str, limit: int | None = None
) -> list[dict]:
    """Parse a payload into typed rows with ``team`` and ``seq`` columns.

    Raises ``PayloadRejectedError`` on the first validation failure.
    """
    records = parse_raw_records(fetch, payload_name)[:limit]
    extracted = []
    for team, seq, record in records:
        if payload_name == "roster" and not records[0][2].keys() <= record.keys():
            raise PayloadRejectedError("missing_field")
        cells = {}
        for parser, fields in _FIELD_PARSERS[payload_name].items():
            for field in fields.split():
                path, _, column = field.partition("=")
                cells[column or path.lower()] = parser, _get_nested(record, path)
        extracted.append((team, seq, cells))

    rows = []
    for team, seq, cells in extracted:
        if payload_name == "players" and any(
            v is None and parser is not _parse_text for parser, v in cells.values()
        ):
            raise PayloadRejectedError("bad_value")
        rows.append(
            {"team": team, "seq": seq}
            | {c: parser(v) for c, (parser, v) in cells.items()}
        )
    return rows


def _get_nested(value: Any, path: str) -> Any:
    for key in path.split("."):
        if not isinstance(value, dict) or key not in value:
            raise PayloadRejectedError("missing_field")
        value = value[key]
    return value


def _opponent(match: dict, team: str | None) -> str | None:
    return match["a_team"] if match["h_team"] == team else match["h_team"]


def fetch_order(fetch: dict) -> tuple:
    return fetch["fetched_at"], fetch["fetch_id"]


def drop_keys(row: dict, *keys: str) -> dict:
    return {key: value for key, value in row.items() if key not in keys}


class ReferenceCrawl:
    """Computes the expected tables for a list of fetches, recording rejections in ``rejects``."""

    def __init__(self, fetches: list[dict]):
        self.fetches = fetches
        self.successful = sorted(
            (f for f in fetches if f["http_status"] == 200), key=fetch_order
        )
        self.current = {fetch["url"]: fetch for fetch in self.successful}
        self.rejects: set[tuple[str, int, str]] = set()

    def load(self, url: str, payload_name: str, limit: int | None = None) -> list[dict]:
        try:
            if url not in self.current:
                raise PayloadRejectedError("missing_page")
            rows = parse_typed_records(self.current[url], payload_name, limit)
        except PayloadRejectedError as error:
            self.rejects.add((url, PAYLOAD_LOCATIONS[payload_name][1], str(error)))
            return []
        return [row | {"updated_at": self.current[url]["fetched_at"]} for row in rows]

    def _of_leagues(self, payload_name: str) -> list[dict]:
        pages = ((url, *parse_page_url(url)) for url in self.current)
        leagues = [(url, league) for url, kind, league in pages if kind == "league"]
        return [
            row | {"league": league}
            for url, league in leagues
            for row in self.load(url, payload_name)
        ]

    def players(self) -> list[dict]:
        return [drop_keys(row, "team", "seq") for row in self._of_leagues("players")]

    def history(self) -> list[dict]:
        return [
            drop_keys(r, "seq") | {"match_seq": r["seq"]}
            for r in self._of_leagues("history")
        ]

    def teams(self) -> set[tuple[str, str]]:
        return {(row["league"], row["team"]) for row in self.history()}

    def _of_teams(self, payload_name: str) -> list[dict]:
        return [
            row | {"league": league, "team": team}
            for league, team in self.teams()
            for row in self.load(team_url(team), payload_name)
        ]

    def fixtures(self) -> list[dict]:
        return [
            drop_keys(r, "seq") | {"fixture_seq": r["seq"]}
            for r in self._of_teams("fixtures")
        ]

    def rosters(self) -> list[dict]:
        return [
            drop_keys(row, "seq", "updated_at")
            | {
                "xtotal": (
                    None if None in (row["xg"], row["xa"]) else row["xg"] + row["xa"]
                )
            }
            for row in self._of_teams("roster")
        ]

    def shortlist(self) -> list[dict]:
        return [
            player | {"team": player["team_title"]}
            for player in self.players()
            if player["games"] > 3
            and (player["xg"] + player["xa"]) / player["games"] > 0.2
        ]

    def recent_matches(self, shortlist: list[dict], num_matches: int) -> list[dict]:
        return [
            drop_keys(row, "seq", "updated_at")
            | {
                name: player[name]
                for name in ("league", "player_id", "player_name", "team")
            }
            | {"match_seq": row["seq"], "number_of_matches": num_matches}
            | {"team_played_against": _opponent(row, player["team"])}
            for player in shortlist
            for row in self.load(
                f"{SITE}/player/{player['player_id']}", "matches", num_matches
            )
        ]

    def snapshots(self) -> dict[str, list[tuple[dict, list[dict]]]]:
        """Return each league's (fetch, players) pairs for valid players payloads, oldest first."""
        snapshots_by_league: dict[str, list] = {}
        for fetch in self.successful:
            if parse_page_url(fetch["url"])[0] == "league":
                single_fetch_crawl = ReferenceCrawl([fetch])
                players = single_fetch_crawl.players()
                if not single_fetch_crawl.rejects:
                    snapshots_by_league.setdefault(
                        parse_page_url(fetch["url"])[1], []
                    ).append((fetch, players))
        return snapshots_by_league
