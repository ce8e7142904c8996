"""Small test extracts. All names and records are synthetic."""

from __future__ import annotations

import random
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

REPORTING_TIME = datetime(2025, 6, 15, 12)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

Tables = dict[str, list[dict]]


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names, assigning ``row_no`` in input order."""
    return [
        {"row_no": row_no, **dict(zip(columns.split(), row, strict=True))}
        for row_no, row in enumerate(rows, 1)
    ]


def small_league() -> Tables:
    """Return an extract that triggers all nine data quality checks."""
    return {
        "teams": make_rows(
            "team_id team_name country",
            (1, "Lyon", "France"),
            (2, "Koeln", "Germany"),
            (3, "Porto", "Portugal"),
            (1, "Lyon B", "Spain"),
            (4, None, None),
            (5, "Nice", "FRANCE "),
            (3, None, "Portugal"),
        ),
        "players": make_rows(
            "player_id player_name team_id date_of_birth contract_until",
            (10, "Ada", 1, date(2000, 12, 31), "2026-06-30"),
            (11, "Bo", 2, date(1994, 12, 31), "2025-06-15"),
            (12, "Cy", 3, date(1995, 1, 1), None),
            (13, "Di", 4, None, "01/01/2027"),
            (14, "Ed", 99, date(1998, 5, 5), "2020-01-01"),
            (10, "Ada again", 2, date(1990, 1, 1), "soon"),
            (15, "Flo", None, date(1999, 1, 1), "2026-01-01"),
            (16, "Gus", 5, date(2001, 1, 1), "2025-06-15 12:00:00"),
        ),
        "team_matches": make_rows(
            "match_id home_team_id away_team_id",
            (100, 1, 2),
            (101, 2, 3),
            (102, 3, 1),
            (103, 1, 5),
            (104, 2, 2),
            (105, 1, 99),
            (100, 3, 3),
            (106, None, None),
        ),
        "player_stats": make_rows(
            "player_id match_id goals assists red_cards minutes_played",
            (10, 100, 3, 1, 0, 90),
            (10, 101, 0, None, 2, 90),
            (10, 102, 1, 0, None, 90),
            (10, 103, 0, 2, 0, 31),
            (11, 100, 2, 0, 1, 90),
            (11, 100, 2, 0, 1, 90),
            (11, 101, 0, 1, 0, 90),
            (11, 105, 0, 0, 0, 30),
            (12, 100, None, None, -1, 10),
            (12, 101, None, None, 0, 10),
            (12, 102, None, None, 0, 12),
            (12, 103, None, None, 0, None),
            (12, 104, 5, 0, 3, 90),
            (14, 100, 1, 0, 0, 45),
            (77, 999, 1, 0, 0, 90),
        ),
        "player_transfers": make_rows(
            "transfer_id player_id from_team_id to_team_id transfer_date",
            (200, 12, 2, 1, date(2021, 7, 1)),
            (201, 12, 3, 5, date(2019, 7, 1)),
            (202, 12, 5, 2, date(2020, 7, 1)),
            (203, 11, 3, 2, date(2022, 1, 15)),
            (204, 10, 1, 1, date(2018, 1, 1)),
            (205, 10, 99, 1, date(2017, 1, 1)),
            (203, 11, 3, 1, date(2010, 1, 1)),
            (206, 14, 1, 2, date(2023, 1, 1)),
        ),
    }


def adversarial_tables(seed: int = 1) -> Tables:
    """Generate tables with null, duplicate and extreme values, skewed so a third of foreign keys reference id 1."""
    rng = random.Random(seed)
    n_teams = 40
    n_players = 300
    n_matches = 700
    n_transfers = 900
    countries = ["France"] * 6 + [
        "FRANCE",
        "France ",
        " France",
        "Germany",
        "germany",
        "España",
        "España",
        "",
    ]
    contract_dates = [
        "2026-01-31",
        " 2025-06-15 ",
        "2025-06-15 12:00:00",
        "03/01/2026",
        "2025-03-09 02:30:00",
    ]
    contract_dates += ["0001-01-01", " "]
    descriptions = [
        *["2 rows"] * 30,
        "10 rows",
        "999999999 rows",
        "1234567890 rows",
        "7",
        "x",
    ]
    counts = [0] * 12 + [1, 1, 1, 2, 3, 4, -1]

    def choice_or_null(values: Sequence):
        return None if rng.random() < 0.05 else rng.choice(values)

    def random_foreign_key(n_parents: int) -> int | None:
        return (
            1
            if rng.random() < 1 / 3
            else choice_or_null(range(n_parents + n_parents // 10))
        )

    def random_date(start: date, days: int, step: int) -> date | None:
        return choice_or_null(
            [start + timedelta(offset) for offset in range(0, days, step)]
        )

    def make_keyed_rows(id_column: str, size: int, make_values) -> list[dict]:
        keys = [*range(size), *(choice_or_null(range(size)) for _ in range(size // 4))]
        rows = [{id_column: key, **make_values()} for key in keys]
        rows += [rows[2]] * (size // 3) + [{id_column: None, **make_values()}]
        rows = [
            {**row, "row_no": row_no}
            for row, row_no in zip(rows, rng.sample(range(10 * size), len(rows)))
        ]
        return rng.sample(rows, len(rows))

    def random_player() -> dict:
        return {
            "player_name": choice_or_null(
                ["Ana Lee", "ANA  lee", "Ana Le", "Zoë", "Zoë", "", "\U0001f600 Kim"]
            ),
            "team_id": random_foreign_key(n_teams),
            "date_of_birth": random_date(date(1993, 12, 31), 3300, 365),
            "nationality": choice_or_null(countries),
            "field_position": choice_or_null(
                ["Forward", "Forward", "Defender", "defender"]
            ),
            "market_value": choice_or_null([0.0, 1500.5, 2e6, float("nan")]),
            "notes": choice_or_null(["two\nlines", "x" * 30_000, *[None] * 20]),
        }

    stats = [
        {
            "stat_id": choice_or_null(range(3000)),
            "player_id": random_foreign_key(n_players - 50),
            "match_id": random_foreign_key(n_matches),
            "minutes_played": choice_or_null([90, 90, 90, 45, 1, 0, -90]),
            **{
                measure: choice_or_null(counts)
                for measure in ("goals", "assists", "yellow_cards", "red_cards")
            },
        }
        for _ in range(4000)
    ]
    max_int_stats = dict.fromkeys(("goals", "assists", "minutes_played"), 2**31 - 1)
    player_rows = make_keyed_rows(
        "player_id",
        n_players,
        lambda: {**random_player(), "contract_until": choice_or_null(contract_dates)},
    )
    prior_by_id = {
        row["player_id"]: {**row, "contract_until": datetime(2026, 1, 31)}
        for row in player_rows
    }
    return {
        "teams": make_keyed_rows(
            "team_id",
            n_teams,
            lambda: {
                "team_name": choice_or_null(["A", " ", None]),
                "country": choice_or_null(countries),
            },
        ),
        "players": player_rows,
        "team_matches": make_keyed_rows(
            "match_id",
            n_matches,
            lambda: {
                "home_team_id": random_foreign_key(n_teams),
                "away_team_id": random_foreign_key(n_teams),
                "match_date": random_date(date(2023, 6, 30), 600, 7),
                "home_score": choice_or_null([0, 1, 2, 3] * 20 + [2**31 - 1]),
                "away_score": choice_or_null([0, 1, 2]),
                "referee": choice_or_null(["Al Roy", " al  ROY ", "Bea Fox", " "]),
            },
        ),
        "player_stats": stats
        + stats[:40]
        + stats[:1] * 400
        + [{"player_id": 5, "match_id": 5, **max_int_stats}] * 2,
        "player_transfers": make_keyed_rows(
            "transfer_id",
            n_transfers,
            lambda: {
                "player_id": random_foreign_key(n_players),
                "from_team_id": random_foreign_key(n_teams),
                "to_team_id": random_foreign_key(n_teams),
                "transfer_date": random_date(date(2023, 6, 30), 800, 14),
                "transfer_fee": choice_or_null(
                    [
                        Decimal(0),
                        Decimal("999999999999.99"),
                        *[Decimal(rng.randrange(10**5)) / 100] * 6,
                    ]
                ),
            },
        ),
        "prior_players": [
            prior_by_id.get(key) or {"player_id": key, **random_player()}
            for key in range(20, n_players + 20)
        ],
        "quality_errors": [
            {
                "error_id": 3 * i,
                "table_name": choice_or_null(["Teams", "Players"]),
                "error_type": choice_or_null(["Invalid Foreign Key", "Missing Data"]),
                "error_description": choice_or_null(descriptions),
                "error_datetime": choice_or_null(
                    [
                        datetime(2025, 3, 1, 2, 30) + timedelta(hours=12 * n)
                        for n in range(80)
                    ]
                ),
            }
            for i in range(500)
        ],
    }
