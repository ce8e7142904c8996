"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

1. Identical points are deduplicated into one *site*, so duplicates cost no more than a single point.
2. Sites are sorted along a Z-order curve. A site's distances to the adjacent sites on the curve give a
   search radius that is guaranteed to contain its nearest neighbours.
3. Each site is joined to all sites in the grid cells that its radius overlaps, with a cell size close to
   the radius. Dense regions have small radii, so only a bounded number of sites query any one cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.ordered import lead, with_window_columns, lag
from cleansheet.operators.skew import lookup, disable_broadcast
from cleansheet.runtime import shuffle_partitions, stage

# The Z-order curve and the grids have a resolution of 2**-28, and the curve wraps around every 2**32.
_FRACTION_BITS = 28
_BITS = 60


def nearest_neighbours(
    points: DataFrame, key: str, group: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within its group, or all of them if there are fewer.

    Args:
        points: The input DataFrame. It is read more than once.
        key: A unique key column. Distance ties are broken by lowest key.
        group: A non-null column that partitions the search.
        coordinates: Up to five finite double columns.
        k: The number of neighbours.

    Returns:
        ``key``, ``neighbour_no`` (1-based, by ascending distance), ``neighbour`` and Euclidean ``distance``.
    """
    site_keys = [group, *coordinates]
    # Keep k + 1 entries per site, because each point is excluded from its own neighbours.
    sites = stage(_collect_smallest(points, site_keys, key, k + 1, "members"))
    cells = stage(
        _get_search_cells(
            _with_search_radius(sites, group, coordinates, k), group, coordinates
        )
    )
    candidates = _find_neighbours_within_radius(cells, sites, group, coordinates)
    nearest = _collect_smallest(
        candidates, site_keys, "struct(distance, neighbour)", k + 1, "nearest"
    )

    neighbours_expr = (
        f"slice(filter(nearest, entry -> entry.neighbour != {key}), 1, {k})"
    )
    return (
        lookup(points, nearest, site_keys, "inner")
        .selectExpr(key, f"posexplode({neighbours_expr}) AS (at, entry)")
        .selectExpr(key, "at + 1 AS neighbour_no", "entry.neighbour", "entry.distance")
    )


def _collect_smallest(
    df: DataFrame, keys: Sequence[str], value: str, limit: int, name: str
) -> DataFrame:
    """Collect each group's ``limit`` smallest values into a sorted array. A task emits at most ``limit`` per group."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _value)"
    return (
        df.selectExpr(*keys, f"{value} AS _value")
        .selectExpr("*", f"{rank} AS _rank")
        .filter(f"_rank <= {limit}")
        .groupBy(*keys)
        .agg(*aliased_columns(**{name: "sort_array(collect_list(_value))"}))
    )


def _with_search_radius(
    sites: DataFrame, group: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return each site with a ``radius`` covering ``k`` other points (or its whole group) and its grid ``level``."""
    point = f"struct({', '.join(coordinates)})"
    adjacent = {f"_before_{offset}": lag(point, offset) for offset in range(1, k + 1)}
    adjacent |= {f"_after_{offset}": lead(point, offset) for offset in range(1, k + 1)}
    z_order = _z_order_columns(coordinates)
    distances = ", ".join(_distance(coordinates, other) for other in adjacent)
    radius = f"if(size(members) > {k}, 0, coalesce(get(distances, {k - 1}), array_max(distances), 0))"
    return (
        with_window_columns(
            sites.select("*", *aliased_columns(**z_order)),
            [group],
            [*z_order, *coordinates],
            **adjacent,
        )
        .selectExpr("*", f"array_sort(array({distances})) AS distances")
        .selectExpr(group, *coordinates, f"{radius} AS radius")
        .selectExpr(
            "*", f"greatest(ceil(log2(2 * radius)), -{_FRACTION_BITS}) AS level"
        )
    )


def _get_search_cells(
    queries: DataFrame, group: str, coordinates: Sequence[str]
) -> DataFrame:
    """Return one row per ``level`` and ``cell`` overlapped by a search radius, with its query sites as ``seekers``."""
    for axis in coordinates:
        # Pad the radius so that rounding errors don't exclude a neighbour on a cell boundary.
        min_cell, max_cell = (
            _cell_index(f"{axis} {sign} radius * 1.000001D") for sign in "-+"
        )
        queries = queries.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS _cell_{axis}"
        )
    cell_hash = f"xxhash64({', '.join(f'_cell_{axis}' for axis in coordinates)})"
    query_sites = f"collect_set(struct({', '.join(coordinates)}, radius))"
    return queries.groupBy(group, "level", *aliased_columns(cell=cell_hash)).agg(
        *aliased_columns(seekers=query_sites)
    )


def _find_neighbours_within_radius(
    cells: DataFrame, sites: DataFrame, group: str, coordinates: Sequence[str]
) -> DataFrame:
    """Return one row per query site and ``neighbour`` within its radius, including the site's own members."""
    # Safe to collect: there is at most one level per exponent of a double.
    (levels,) = cells.selectExpr("collect_set(level)").first()
    indexed_sites = (
        # The join fans out each site to many rows, so repartitioning pays off even for a small input file.
        sites.repartition(shuffle_partitions(sites.sparkSession), group, *coordinates)
        .selectExpr(
            "*",
            f"explode(CAST(array({', '.join(map(str, levels))}) AS ARRAY<BIGINT>)) AS level",
        )
        .selectExpr(
            "*", f"xxhash64({', '.join(map(_cell_index, coordinates))}) AS cell"
        )
    )
    return (
        lookup(
            disable_broadcast(indexed_sites), cells, [group, "level", "cell"], "inner"
        )
        .selectExpr(*sites.columns, "explode(seekers) AS seeker")
        .selectExpr(
            group,
            "seeker.*",
            "members",
            f"{_distance(coordinates, 'seeker')} AS distance",
        )
        .filter("distance <= radius")
        .selectExpr(group, *coordinates, "distance", "explode(members) AS neighbour")
    )


def _cell_index(position: str) -> str:
    """Build an expression for the cell index of ``position`` along one axis, with a cell width of 2**``level``."""
    return f"floor(({position}) / pow(2, level))"


def _distance(coordinates: Sequence[str], other: str) -> str:
    """Build an expression for the Euclidean distance between the row's coordinates and the struct ``other``."""
    return f"sqrt({' + '.join(f'pow({axis} - {other}.{axis}, 2)' for axis in coordinates)})"


def _z_order_columns(coordinates: Sequence[str]) -> dict[str, str]:
    """Build Z-order sort columns by interleaving the coordinates' bits into as many longs as needed."""
    period = 2 ** (_BITS - _FRACTION_BITS)
    scale = 2**_FRACTION_BITS
    quantized = [f"floor({axis} % {period} * {scale})" for axis in coordinates]
    width = _BITS // len(coordinates)
    return {
        f"_curve_{offset}": _interleave_bits(quantized, offset, width)
        for offset in reversed(range(0, _BITS, width))
    }


def _interleave_bits(values: Sequence[str], offset: int, width: int) -> str:
    """Interleave ``width`` bits of each value, from bit ``offset`` upwards.

    Parsing a value's binary digits in base 2**n leaves room between them for the bits of n - 1 other values.
    """
    bit_strings = (
        f"bin(shiftright({value}, {offset}) & {2**width - 1})" for value in values
    )
    spread_bits = (
        f"CAST(conv({bit_string}, {2 ** len(values)}, 10) AS BIGINT)"
        for bit_string in bit_strings
    )
    return " | ".join(
        f"shiftleft({bits}, {shift})" for shift, bits in enumerate(spread_bits)
    )
