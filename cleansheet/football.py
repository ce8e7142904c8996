"""Specs for the five football tables, their nine data quality checks and the thresholds shared by reports.

Finding numbers, types and descriptions must not change, because consumers of the error ledger match on them.
"""

from __future__ import annotations

from dataclasses import replace

from cleansheet.specs import (
    Field,
    Finding,
    Reference,
    TableSpec,
    cap,
    require_different,
    require_not_expired,
    require,
)

MATCH_MINUTES = 90
REGULAR_PLAYER_MINUTES = 300
HAT_TRICK_GOALS = 3
RED_CARD_LIMIT = 1
PRIME_AGE_FROM = 25
PRIME_AGE_TO = 30

INVALID_FOREIGN_KEY = "Invalid Foreign Key"

TEAMS = TableSpec(
    name="Teams",
    source="teams",
    id="team_id",
    fields=(
        Field("team_id", "bigint", "TeamID", required=True),
        Field("team_name", "string", "TeamName", required=True),
        Field("country", "string", "Country", required=True),
        Field("city", "string"),
        Field("stadium", "string"),
        Field("manager", "string"),
    ),
    rules=(
        require(
            Finding(1, "Missing Data", "teams with missing name/country"),
            "team_name",
            "country",
        ),
    ),
)

PLAYERS = TableSpec(
    name="Players",
    source="players",
    id="player_id",
    fields=(
        Field("player_id", "bigint", "PlayerID", required=True),
        Field("player_name", "string", "Name"),
        Field("team_id", "bigint", "TeamID", required=True),
        Field("date_of_birth", "date", "DateOfBirth"),
        Field(
            "contract_until",
            "timestamp_ntz",
            "ContractUntil",
            required=True,
            date_text=True,
        ),
        Field("nationality", "string"),
        Field("field_position", "string"),
        Field("market_value", "double"),
        Field("notes", "string"),
    ),
    rules=(
        require_not_expired(
            Finding(2, "Expired Contracts", "players with expired contracts"),
            "contract_until",
        ),
    ),
    references=(Reference("team_id", "Teams"),),
    reference_finding=Finding(
        8, INVALID_FOREIGN_KEY, "records with invalid TeamID removed"
    ),
)

MATCHES = TableSpec(
    name="Matches",
    source="team_matches",
    id="match_id",
    fields=(
        Field("match_id", "bigint", "MatchID", required=True),
        Field("home_team_id", "bigint", "HomeTeamID", required=True),
        Field("away_team_id", "bigint", "AwayTeamID", required=True),
        Field("match_date", "date"),
        Field("home_score", "int"),
        Field("away_score", "int"),
        Field("referee", "string"),
        Field("stadium", "string"),
    ),
    rules=(
        require_different(
            Finding(4, "Same Team Match", "matches where team plays itself"),
            "home_team_id",
            "away_team_id",
            reject_as="same_team",
        ),
    ),
    references=(Reference("home_team_id", "Teams"), Reference("away_team_id", "Teams")),
    reference_finding=Finding(
        9, INVALID_FOREIGN_KEY, "records with invalid TeamID removed"
    ),
)

STATS = TableSpec(
    name="PlayerStats",
    source="player_stats",
    id="stat_id",
    unique=False,
    fields=(
        Field("stat_id", "bigint"),
        Field("player_id", "bigint", "PlayerID", required=True),
        Field("match_id", "bigint", "MatchID", required=True),
        Field("goals", "int", "Goals"),
        Field("assists", "int", "Assists", default="0"),
        Field("yellow_cards", "int"),
        Field("red_cards", "int", "RedCards", required=True),
        Field("minutes_played", "int", "MinutesPlayed"),
    ),
    rules=(
        cap(
            Finding(3, "Invalid Red Cards", "records with >1 red card"),
            "red_cards",
            RED_CARD_LIMIT,
        ),
    ),
    references=(Reference("player_id", "Players"), Reference("match_id", "Matches")),
    reference_finding=Finding(
        6, INVALID_FOREIGN_KEY, "records with invalid PlayerID/MatchID removed"
    ),
)

TRANSFERS = TableSpec(
    name="PlayerTransfers",
    source="player_transfers",
    id="transfer_id",
    fields=(
        Field("transfer_id", "bigint", "TransferID", required=True),
        Field("player_id", "bigint", "PlayerID", required=True),
        Field("from_team_id", "bigint", "FromTeamID", required=True),
        Field("to_team_id", "bigint", "ToTeamID", required=True),
        Field("transfer_date", "date", "TransferDate"),
        Field("transfer_fee", "decimal(14,2)"),
        Field("contract_years", "int"),
    ),
    rules=(
        require_different(
            Finding(5, "Same Team Transfer", "transfers to same team"),
            "from_team_id",
            "to_team_id",
            reject_as="same_team",
        ),
    ),
    references=(
        Reference("player_id", "Players"),
        Reference("from_team_id", "Teams"),
        Reference("to_team_id", "Teams"),
    ),
    reference_finding=Finding(
        7, INVALID_FOREIGN_KEY, "records with invalid PlayerID/TeamID removed"
    ),
)

TABLES = (TEAMS, PLAYERS, MATCHES, STATS, TRANSFERS)
"""The tables in load order: every parent comes before its children."""


def _with_all_headers(spec: TableSpec) -> TableSpec:
    def with_header(field: Field) -> Field:
        return (
            field
            if field.header or field.name == spec.id
            else replace(field, header=to_header_name(field.name))
        )

    return replace(spec, fields=tuple(map(with_header, spec.fields)))


def to_header_name(column: str) -> str:
    """Convert a column name to PascalCase for spreadsheets and databases: ``market_value`` becomes ``MarketValue``."""
    return column.title().replace("_", "")


EXTRACT_SHEETS = tuple(map(_with_all_headers, TABLES))
"""Table specs for the sheets of a full-extract workbook, where the extra columns are also typed."""
