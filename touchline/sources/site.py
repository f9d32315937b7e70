"""Build and parse URLs for the statistics site."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, when

from touchline.functions.columns import ColumnOrName

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

PAGE_KINDS = ("league", "team", "player")

_PATH_SEGMENT_PATTERN = "[^/?]+"


@dataclass(frozen=True)
class Site:
    """A site's base URL and the season for team pages. Parsing methods read the ``url`` column."""

    address: str = "https://stats.example"
    season: str = "24"
    team_pattern: str = _PATH_SEGMENT_PATTERN

    def with_any_team_name(self) -> "Site":
        """Return a copy that matches a known team's page even if its name has ``/`` or ``?``."""
        return replace(self, team_pattern="(?s:.*)")

    def league_url(self, league: ColumnOrName) -> Column:
        return self._url("league", league)

    def team_url(self, team: ColumnOrName) -> Column:
        """Build a team page URL. The site percent-encodes only the spaces in a name."""
        return self._url("team", F.replace(team, lit(" "), lit("%20")))

    def player_url(self, player_id: ColumnOrName) -> Column:
        return self._url("player", player_id)

    def is_kind(self, kind: str) -> Column:
        # The regex alone is sufficient; the prefix check enables predicate pushdown.
        url = col("url")
        return url.startswith(self._around(kind)[0]) & url.rlike(self._pattern(kind))

    def kind(self) -> Column:
        """Classify the URL as ``league``, ``team``, ``player`` or ``other``."""
        cases = (when(self.is_kind(kind), kind) for kind in PAGE_KINDS)
        return coalesce(*cases, lit("other"))

    def league(self) -> Column:
        """Extract the league name from a league page URL."""
        return regexp_extract("url", self._pattern("league"), 1)

    def player_id(self) -> Column:
        """Extract the player ID from a player page URL."""
        return regexp_extract("url", self._pattern("player"), 1)

    def _around(self, kind: str) -> tuple[str, str]:
        suffixes = {"league": "/", "team": f"/{self.season}", "player": ""}
        return f"{self.address.rstrip('/')}/{kind}/", suffixes[kind]

    def _url(self, kind: str, name: ColumnOrName) -> Column:
        prefix, suffix = self._around(kind)
        return concat(lit(prefix), name, lit(suffix))

    def _pattern(self, kind: str) -> str:
        prefix, suffix = self._around(kind)
        name_pattern = self.team_pattern if kind == "team" else _PATH_SEGMENT_PATTERN
        return rf"\A{re.escape(prefix)}({name_pattern}){re.escape(suffix)}\z"


DEFAULT_SITE = Site()
