"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from cleansheet.files import Folder
from cleansheet.operators import ordered
from cleansheet.operators.components import connected_components
from cleansheet.operators.dedup import filter_new_keys
from cleansheet.operators.linear import solve_symmetric
from cleansheet.operators.near_matches import link_within_one_edit
from cleansheet.operators.neighbours import nearest_neighbours
from cleansheet.operators.ordered import (
    BLOCK,
    lead,
    with_window_columns,
    lower_median,
    moving_sum,
    position,
    lag,
    running_sum,
    split_into_blocks,
    with_rank,
    with_sequential_ids,
)
from cleansheet.operators.profile import profile_columns
from cleansheet.operators.skew import hot_keys, lookup
from cleansheet.runtime import (
    IterationCheckpointer,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
    create_small_df,
    stage,
)
from tests.support import graphs
from tests.support.frames import assert_same_rows, physical_plan, settings

ROW_COUNT = 9000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where key 1 and the null key each account for a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return stage(
        spark.range(0, ROW_COUNT, numPartitions=8).selectExpr(
            "id", key_expr, "id % 5 AS day", "hash(id) % 9 AS value"
        )
    )


def test_detects_hot_keys(as_if_large, skewed):
    assert_same_rows(hot_keys(skewed, ["key"]).table.select("key"), [(1,), (None,)])
    assert hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [("left", True), ("left", False), ("inner", False), ("left_anti", True)],
)
def test_salted_lookup_matches_standard_join(
    spark, as_if_large, skewed, how, null_safe
):
    lookup_df = spark.range(300).selectExpr("nullif(id, 0) AS key", "id * 2 AS found")
    expected_df = skewed.join(
        lookup_df.toDF("other", "found"),
        expr(f"key {'<=>' if null_safe else '='} other"),
        how,
    )

    joined_df = lookup(skewed, lookup_df, "key", how, null_safe=null_safe)

    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, expected_df.drop("other"))


def test_lookup_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        "least(id, 1) AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup(duplicates_df, spark.range(9).toDF("key"), "key", "inner")
        max_partition_size_df = (
            joined_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .agg(F.max("count"))
        )

        assert max_partition_size_df.first()[0] < ROW_COUNT / 3


def test_lookup_uses_broadcast_join_for_small_table(spark, skewed):
    plan = physical_plan(lookup(skewed, spark.range(9).toDF("key"), "key"))

    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("threshold", ["1k", "100k"])
def test_lookup_avoids_skew_when_table_size_is_underestimated(
    spark, as_if_large, threshold
):
    duplicates_df = spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        "least(id, 1) AS key"
    )
    # The optimizer assumes 20 bytes per string, so it underestimates this table's size.
    long_strings_df = spark.range(1000).selectExpr(
        "id AS key", "concat(sha2(string(id), 512), sha2(hex(-id), 512)) AS text"
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        },
    ):
        joined_df = lookup(duplicates_df, long_strings_df.repartition("key"), "key")
        partition_sizes = Counter(
            row.task
            for row in joined_df.select(
                "text", spark_partition_id().alias("task")
            ).collect()
        )

    assert (
        partition_sizes.total() == ROW_COUNT
        and max(partition_sizes.values()) < ROW_COUNT / 3
    )


def test_filter_new_keys_excludes_existing_keys(spark):
    history_df = create_small_df(spark, [(1,), (1,), (None,), (5,)], "id bigint")

    assert_same_rows(filter_new_keys(spark.range(3), history_df, ["id"]), [(0,), (2,)])


def test_skew_aware_windows_match_standard_windows(as_if_large, skewed):
    window = "PARTITION BY key ORDER BY day, id"
    expected_df = skewed.selectExpr(
        "*",
        f"row_number() OVER ({window})",
        f"sum(value) OVER ({window})",
        f"sum(value) OVER ({window} ROWS 4 PRECEDING)",
        f"lag(id, 2) OVER ({window})",
        f"lead(id) OVER ({window})",
    )
    columns = [
        position(),
        running_sum("value"),
        moving_sum("value", 5),
        lag("id", 2),
        lead("id"),
    ]

    assert_same_rows(
        with_window_columns(
            skewed, ["key"], ["day", "id"], **dict(zip("abcde", columns))
        ),
        expected_df,
    )


def test_hot_keys_are_split_into_small_blocks(spark, as_if_large, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        blocks_df = split_into_blocks(
            skewed, ["key"], ["day", "id"], hot_keys(skewed, ["key"]), before=2, after=2
        )

        assert (
            blocks_df.groupBy("key", BLOCK).count().agg(F.max("count")).first()[0]
            < ROW_COUNT / 12
        )


def test_window_plan_size_stays_bounded_as_split_count_grows(
    spark, as_if_large, skewed, monkeypatch
):
    def get_plan_size(max_splits: int) -> int:
        monkeypatch.setattr(
            ordered,
            "hot_keys",
            lambda *_: replace(detected_hot_keys, most_pieces=max_splits),
        )
        return len(
            physical_plan(
                with_window_columns(
                    skewed, ["key"], ["id"], number=position(), before=lag("id")
                )
            )
        )

    detected_hot_keys = hot_keys(skewed, ["key"])

    assert get_plan_size(100_000) < 4 * get_plan_size(10)


def test_sequential_ids_are_gapless_and_contiguous_per_group(spark):
    input_df = spark.range(1000).selectExpr("id % 70 AS run", "-id AS step")

    numbered_rows = (
        with_sequential_ids(input_df, "run", "step", "number", first=8)
        .orderBy("number")
        .collect()
    )

    assert [row.number for row in numbered_rows] == list(range(8, 1008))
    ordered_within_group = [
        a.step < b.step for a, b in pairwise(numbered_rows) if a.run == b.run
    ]
    assert len(ordered_within_group) == 1000 - 70 and all(ordered_within_group)


def test_with_rank_matches_standard_rank(as_if_large, skewed):
    expected_df = skewed.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY day DESC, value DESC)"
    )

    assert_same_rows(with_rank(skewed, ["key"], ["day", "value"], "place"), expected_df)


@pytest.mark.parametrize("column", ["value", "id"])
def test_medians_are_exact(as_if_large, skewed, column):
    expected_df = skewed.groupBy("key").agg(
        expr(f"sort_array(collect_list({column}))[(count(*) - 1) DIV 2]")
    )

    assert_same_rows(lower_median(skewed, ["key"], column, "median"), expected_df)


def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, as_if_large
):
    rng = random.Random(1)
    shuffled_chain = pairwise(rng.sample(range(10_000, 14_000), 4000))
    star_edges = ((20_500, node) for node in range(20_000, 22_000))
    edges = [
        *pairwise(range(-1000, 1000)),
        *shuffled_chain,
        *star_edges,
        (-(2**63), 2**63 - 1),
        (5000, 5001),
        (5001, 5000),
    ]

    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )

    assert_same_rows(
        components_df,
        graphs.components({node for edge in edges for node in edge}, edges),
    )


def test_link_within_one_edit_matches_brute_force_components(spark):
    rng = random.Random(2)
    short_strings = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product("ab\U0001f600", repeat=length)
    ]
    records = [(0, text) for text in rng.sample(short_strings, 130)] + [
        (1, text) for text in rng.sample(short_strings, 130)
    ]
    records += [
        (2, "x" * 48),
        (2, "x" * 49),
        (2, "x" * 500 + "ab"),
        (2, "x" * 500 + "ba"),
        (2, "y" + "x" * 499 + "ab"),
    ]
    input_df = create_small_df(
        spark,
        [(key, *record) for key, record in enumerate(records)],
        "key bigint, block int, text string",
    )
    right_df = input_df.toDF("other", "block", "other_text")
    expected_pairs_df = input_df.join(right_df, "block").filter(
        "levenshtein(text, other_text) <= 1"
    )

    edges = link_within_one_edit(input_df, "block", "text", "key").collect()

    expected = graphs.components(
        range(len(records)), expected_pairs_df.select("key", "other").collect()
    )
    assert graphs.components(range(len(records)), edges) == expected


def test_solve_symmetric_handles_block_diagonal_system(spark):
    edges = [(a, b, -1.0) for a, b in [*pairwise(range(5)), (0, 2), (6, 7)]]
    matrix = graphs.adjacency_matrix(range(9), [(a, b) for a, b, _ in edges])
    matrix = np.diag(2 + (matrix + matrix.T).sum(axis=1)) - matrix - matrix.T
    nodes = [(node, matrix[node, node], node - 3.0) for node in range(9)]

    solution_df = solve_symmetric(
        create_small_df(spark, nodes, "node bigint, diagonal double, target double"),
        create_small_df(spark, edges, "a bigint, b bigint, weight double"),
        tolerance=1e-9,
    )

    expected = np.linalg.solve(matrix, [rhs for _, _, rhs in nodes])
    assert [
        row.solution for row in solution_df.orderBy("node").collect()
    ] == pytest.approx(expected, abs=1e-8)


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.stage(spark.range(3))
    second_df = checkpointer.stage(first_df.selectExpr("id + 1 AS id"))

    assert_same_rows(second_df, [(1,), (2,), (3,)])
    assert not any(Path(urlparse(file).path).exists() for file in first_df.inputFiles())


def test_nearest_neighbours_handles_duplicates_outliers_and_small_groups(
    spark, as_if_large
):
    rng = np.random.default_rng(3)
    large_group = np.vstack(
        [
            rng.exponential(0.2, (1500, 3)),
            np.zeros((800, 3)),
            rng.normal(0, 1e6, (10, 3)),
        ]
    )
    groups = {
        "large": large_group,
        "three": rng.random((3, 3)),
        "one": rng.random((1, 3)),
    }
    points = [
        (name, *point) for name, members in groups.items() for point in members.tolist()
    ]
    keyed_points = [(key, *point) for key, point in enumerate(points)]
    points_df = create_small_df(
        spark, keyed_points, "k bigint, g string, x double, y double, z double"
    )

    neighbours = (
        nearest_neighbours(points_df, "k", "g", ["x", "y", "z"], 5)
        .orderBy("k", "neighbour_no")
        .collect()
    )

    group_names = np.array([point[0] for point in points])
    coordinates = np.array([point[1:] for point in points])
    distances = np.linalg.norm(coordinates[:, None] - coordinates, axis=2)
    distances[
        (group_names[:, None] != group_names) | np.eye(len(points), dtype=bool)
    ] = np.inf
    kth_distances = np.sort(distances, axis=1)[:, 4]
    assert (
        len({(row.k, row.neighbour) for row in neighbours})
        == len(neighbours)
        == 5 * len(large_group) + 2 * 3
    )
    assert [row.distance for row in neighbours] == pytest.approx(
        [distances[row.k, row.neighbour] for row in neighbours]
    )
    assert all(a.distance <= b.distance for a, b in pairwise(neighbours) if a.k == b.k)
    assert all(row.distance <= kth_distances[row.k] + 1e-9 for row in neighbours)


def test_profile_columns_handles_edge_case_values_and_empty_input(spark):
    input_df = create_small_df(
        spark,
        [(0.0, " "), (-0.0, "\U0001f600e"), (float("nan"), None)],
        "amount double, words string",
    )

    assert_same_rows(
        profile_columns(input_df),
        [("amount", 3, 1, 0, 1, None), ("words", 3, 1, 1, 2, 2)],
    )
    assert_same_rows(
        profile_columns(input_df.limit(0)),
        [("amount", 0, 0, 0, 0, None), ("words", 0, 0, 0, 0, None)],
    )


def test_scratch_folder_is_created_under_shared_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")

    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ) in folder


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark, "test"),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark, "test")]),
        ]

    remaining = Folder(spark, unscoped_folder.rpartition("/")[0]).find(
        "cleansheet-test-*"
    )
    assert unscoped_folder in remaining and set(scoped_folders).isdisjoint(remaining)
