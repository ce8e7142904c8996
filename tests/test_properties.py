"""Property-based tests of cleaning invariants, using hundreds of small random deliveries in one pipeline run."""

from __future__ import annotations

import random

import pytest

from cleansheet.football import TABLES
from cleansheet.operators.integrity import CleaningPipeline
from cleansheet.runtime import create_small_df, union_all
from cleansheet.specs import ROW_NO, TableSpec
from tests.support.frames import assert_same_rows

Delivery = dict[str, list[dict]]

TEAM_PAIRS = {
    "Matches": ("home_team_id", "away_team_id"),
    "PlayerTransfers": ("from_team_id", "to_team_id"),
}


def random_delivery(rng: random.Random) -> Delivery:
    """Generate a delivery with low-cardinality IDs to mix duplicates, null IDs, self-references and orphan rows."""
    return {
        spec.name: [
            {
                ROW_NO: row_no,
                **{
                    key: rng.choice([None, 1, 2, 3])
                    for key in (spec.id, *spec.reference_columns)
                },
            }
            for row_no in range(rng.randrange(7))
        ]
        for spec in TABLES
    }


DELIVERIES = [random_delivery(random.Random(seed)) for seed in range(400)]


def reference_clean(delivery: Delivery, cascade: bool) -> Delivery:
    cleaned, ids_by_table = {}, {}
    for spec in TABLES:
        rows = delivery[spec.name]
        if spec.unique:
            rows = list({row[spec.id]: row for row in reversed(rows)}.values())
        if team_columns := TEAM_PAIRS.get(spec.name):
            rows = [
                row
                for row in rows
                if row[team_columns[0]] is None
                or row[team_columns[0]] != row[team_columns[1]]
            ]
        cleaned[spec.name] = [
            row
            for row in rows
            if all(
                row[ref.column] in ids_by_table[ref.parent] for ref in spec.references
            )
        ]
        ids_by_table[spec.name] = {
            row[spec.id] for row in (cleaned[spec.name] if cascade else rows)
        }
    return cleaned


def build_cleaning(spark, deliveries: list[Delivery]) -> CleaningPipeline:
    def read_source(spec: TableSpec):
        columns = [ROW_NO, *(field.name for field in spec.fields)]
        rows = [
            (delivery_id, *map(row.get, columns))
            for delivery_id, delivery in enumerate(deliveries)
            for row in delivery[spec.name]
        ]
        random.Random(0).shuffle(rows)
        fields_ddl = ", ".join(
            f"{field.name} {field.raw_type}" for field in spec.fields
        )
        return create_small_df(
            spark, rows, f"delivery int, {ROW_NO} bigint, {fields_ddl}"
        )

    return CleaningPipeline(TABLES, read_source, run_time="NULL", scope=["delivery"])


@pytest.mark.parametrize("cascade", [False, True])
def test_cleaning_matches_reference_implementation_regardless_of_row_order(
    spark, cascade
):
    expected = [reference_clean(delivery, cascade) for delivery in DELIVERIES]

    for table in build_cleaning(spark, DELIVERIES).tables(cascade):
        keys = [table.spec.id, *table.spec.reference_columns]
        expected_rows = [
            (delivery_id, *map(row.get, keys))
            for delivery_id, delivery in enumerate(expected)
            for row in delivery[table.spec.name]
        ]
        assert_same_rows(table.kept().select("delivery", *keys), expected_rows)


def test_every_row_is_either_kept_or_rejected(spark):
    for table in build_cleaning(spark, DELIVERIES).tables():
        keys = ["delivery", table.spec.id, *table.spec.reference_columns]

        assert_same_rows(
            table.kept().select(*keys).union(table.rejected().select(*keys)),
            table.raw.select(*keys),
        )


@pytest.mark.parametrize("cascade", [False, True])
def test_cleaning_is_idempotent_only_with_cascade(spark, cascade):
    second_pass_tables = build_cleaning(
        spark, [reference_clean(delivery, cascade) for delivery in DELIVERIES]
    ).tables()

    assert (
        union_all(
            table.rejected().select("reason") for table in second_pass_tables
        ).isEmpty()
        == cascade
    )
