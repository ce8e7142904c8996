"""Suggest the intended player for stats rows with a missing, unknown or placeholder player id."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.ordered import (
    with_window_columns,
    position,
    running_sum,
    with_group_totals,
)
from cleansheet.operators.skew import SkewPartitioner, lookup, get_task_count
from cleansheet.relations import transfers_by_day
from cleansheet.runtime import run_concurrently, stage, union_all
from cleansheet.sources.extract import Extract, Source

# A real player plays once a day. An id that reaches both this daily average and this total row count is a placeholder.
_PLACEHOLDER_ROWS_PER_DAY = 2
_PLACEHOLDER_ROWS = 20
# A match counts as entered team by team if at most this fraction of its (home, away) row pairs are inverted.
_MAX_DISORDER = 0.2
# Measures involvement in a match. Used to match rows to players when the entry order is uninformative.
_PROMINENCE = "coalesce(double(minutes_played), 0) + 30 * coalesce(double(goals), 0)"

# Categories of recorded player ids.
_TEAMLESS, _MEMBER, _PLACEHOLDER, _UNKNOWN = range(4)

_ENTRY_COLUMNS = (
    "stat_id",
    "player_id",
    "goals",
    "assists",
    "yellow_cards",
    "red_cards",
    "minutes_played",
)
_FIXTURE_COLUMNS = ("match_id", "match_date", "home_team_id", "away_team_id")
_SHEET_KEY = ["has_match", "sheet"]
_MATCH_ID = "if(has_match, sheet, NULL)"
_TEAM_DAY_KEY = ["team_id", "match_date"]
_SPELL_COLUMNS = ("player_id", "team_id", "since", "until")

_stage_zstd = partial(stage, compression="zstd")


def resolve_unknown_players(
    spark: SparkSession, source: Source, form_days: int = 8
) -> DataFrame:
    """Suggest the intended player for stats rows recorded with a placeholder, null or unknown id.

    A row is assigned to the team of the players entered around it or, if the match wasn't entered team by team, to
    the shorter line-up. If a team has ``n`` such rows on a match day, they are matched to the ``n`` members of that
    day's squad who are absent from the line-up and played most in the team's ``form_days`` match days before and
    after. If there are too few, other squad members are used as a fallback. Rows and players are ordered by usual
    entry order, or else by minutes and goals, then matched by rank to avoid pairwise comparison.

    Returns:
        One row per distinct unidentified stats row, with its number of ``copies`` and the ``cause``. ``team_id``,
        ``suggested_player_id`` and ``appearance_share`` are null where there is no match or no candidate left.
        ``appearance_share`` is the fraction of those match days on which the player appeared, not the probability
        that the suggestion is correct.
    """
    extract = Extract(spark, source)
    num_tasks = get_task_count(spark, extract.stats.count())
    dated_fixtures = extract.fixtures.filter("match_date IS NOT NULL").select(
        *_FIXTURE_COLUMNS
    )
    careers, fixtures = run_concurrently(
        spark,
        [
            partial(_stage_zstd, _build_careers(extract)),
            partial(_stage_zstd, dated_fixtures),
        ],
    )
    entries = _stage_zstd(
        _assign_teams_and_slots(extract.stats, fixtures, careers, num_tasks)
    )
    spells, gap_days = run_concurrently(
        spark,
        [
            partial(_stage_zstd, _compute_spell_stats(careers, entries, num_tasks)),
            partial(_stage_zstd, _find_days_with_gaps(entries)),
        ],
    )

    unidentified = entries.filter("cause IS NOT NULL")
    gap_order = ["match_id", "if(is_listed, 0, -part)", "gap_no"]
    gaps = with_window_columns(
        unidentified.filter("team_id IS NOT NULL"),
        _TEAM_DAY_KEY,
        gap_order,
        tasks=num_tasks,
        seat=position(),
    )
    suggestions = _match_gaps_to_absentees(
        gaps, _select_likeliest_absentees(spells, gap_days, form_days, num_tasks)
    )
    return union_all(
        [suggestions, unidentified.filter("team_id IS NULL")], allow_missing=True
    ).selectExpr(
        "stat_id",
        "match_id",
        "player_id AS booked_player_id",
        "minutes_played",
        "copies",
        "cause",
        "team_id",
        "suggested_player_id",
        "appearance_share",
    )


def _match_gaps_to_absentees(gaps: DataFrame, absentees: DataFrame) -> DataFrame:
    """Merge each unidentified row with the absent player of the same rank (``seat``), if any.

    Uses a union and an aggregation because both inputs are partitioned by team and day, which a join would undo.
    """
    merge_key = [*_TEAM_DAY_KEY, "seat"]
    combined = union_all([gaps, absentees], allow_missing=True)
    return combined.groupBy(*merge_key).agg(
        *aliased_columns(
            **{
                name: f"max({name})"
                for name in combined.columns
                if name not in merge_key
            }
        )
    )


def _with_day_numbers(fixtures: DataFrame, num_tasks: int) -> DataFrame:
    """Key fixtures by sheet and add each team's match day number as ``home_day`` and ``away_day``."""
    team_fixtures = fixtures.selectExpr(
        "match_id",
        "match_date",
        "stack(2, true, home_team_id, false, away_team_id) AS (at_home, team_id)",
    )
    team_partitioner = SkewPartitioner.of(team_fixtures, ["team_id"], num_tasks)
    calendars = team_fixtures.groupBy("team_id").agg(
        *aliased_columns(calendar="sort_array(collect_set(match_date))")
    )
    numbered = team_partitioner.lookup(team_fixtures, calendars).selectExpr(
        *team_fixtures.columns, "int(array_position(calendar, match_date)) AS day"
    )
    pivot_aggs = {
        f"{side}_{column}": f"max({column}) FILTER (WHERE {is_side})"
        for side, is_side in (("home", "at_home"), ("away", "NOT at_home"))
        for column in ("team_id", "day")
    }
    partitioned = _with_sheet_key(numbered, "match_id").repartition(
        num_tasks, *_SHEET_KEY
    )
    return partitioned.groupBy(*_SHEET_KEY, "match_date").agg(
        *aliased_columns(**pivot_aggs)
    )


def _build_careers(extract: Extract) -> DataFrame:
    """Return one row per known player, with an array of their ``spells`` at teams.

    A spell covers the half-open interval ``[since, until)``, where null means unbounded. At most one starts per day.
    """
    career_window = "PARTITION BY player_id ORDER BY day"
    return (
        extract.players.select("player_id", "team_id")
        .join(transfers_by_day(extract), "player_id", "left")
        .selectExpr(
            "*",
            f"lead(day) OVER ({career_window}) AS next_day",
            f"row_number() OVER ({career_window}) = 1 AS is_first",
        )
        .selectExpr(
            "player_id",
            """stack(2, coalesce(joined, team_id), day, next_day,
                        if(is_first, left, NULL), NULL, day) AS (team_id, since, until)""",
        )
        .groupBy("player_id")
        .agg(
            *aliased_columns(
                spells="collect_list(struct(team_id, since, until)) FILTER (WHERE team_id IS NOT NULL)"
            )
        )
    )


def _resolve_player_ids(
    entries: DataFrame, careers: DataFrame, player_partitioner: SkewPartitioner
) -> DataFrame:
    """Classify each player id on a sheet by ``kind`` and, for squad members, look up the ``team_id`` as of that day.

    Entries are pruned to the ids, date and row count for the shuffle by player and back. Both consumers of the
    player-partitioned rows read the same columns, so that Spark reuses the exchange.
    """
    dated_ids = entries.selectExpr(
        f"{_MATCH_ID} AS match_id", "player_id", "match_date", "copies"
    )
    placeholder_threshold = f"greatest({_PLACEHOLDER_ROWS}, {_PLACEHOLDER_ROWS_PER_DAY} * approx_count_distinct(match_date, 0.1))"
    dated_row_count = (
        "sum(copies) FILTER (WHERE match_id IS NOT NULL AND match_date IS NOT NULL)"
    )
    usage_aggs = aliased_columns(
        is_overbooked=f"{dated_row_count} >= {placeholder_threshold}"
    )
    placeholders = (
        player_partitioner.deal(dated_ids).groupBy("player_id").agg(*usage_aggs)
    )
    # Joining on the plain id would push a null filter into this branch and prevent exchange reuse.
    placeholders = placeholders.withColumn(
        "player_id", F.expr("if(is_overbooked, player_id, NULL)")
    ).dropna()
    players = SkewPartitioner(["player_id"], player_partitioner.tasks).lookup(
        careers, placeholders
    )
    active_spell = f"get(filter(spells, spell -> {_in_date_range('spell.since', 'spell.until')}), 0)"
    kind_expr = f"""CASE WHEN spells IS NULL THEN {_UNKNOWN}
                    WHEN is_overbooked THEN {_PLACEHOLDER}
                    WHEN team_id IS NULL THEN {_TEAMLESS}
                    ELSE {_MEMBER} END"""
    return _with_sheet_key(
        player_partitioner.lookup(dated_ids, players)
        .selectExpr("*", f"if(is_overbooked, NULL, {active_spell}.team_id) AS team_id")
        .selectExpr(
            "match_id", "player_id", "team_id", f"{kind_expr} AS kind", "copies"
        )
    )


def _entries(
    stats: DataFrame,
    fixtures: DataFrame,
    careers: DataFrame,
    sheet_partitioner: SkewPartitioner,
) -> DataFrame:
    """Deduplicate stats rows and add the player's ``team_id`` or, if the player is unidentified, the ``cause``.

    Each resolved id sorts before its stats rows and is forward-filled onto them with a running sum. Unlike a join on
    match and player id, this keeps the rows of a match co-located.
    """
    entries = sheet_partitioner.lookup(
        stats, _with_sheet_key(fixtures.select("match_id", "match_date"), "match_id")
    )
    entries = entries.groupBy(*entries.columns).agg(*aliased_columns(copies="count(*)"))
    resolved_ids = _resolve_player_ids(
        entries,
        careers,
        SkewPartitioner.of(stats, ["player_id"], sheet_partitioner.tasks),
    )
    resolved_ids = sheet_partitioner.deal(resolved_ids).groupBy(
        *_SHEET_KEY, "player_id", "team_id", "kind"
    )
    # Re-alias the columns for the union so that this branch and id resolution read the rows identically and share one shuffle.
    entries = entries.toDF(*entries.columns).drop("match_date")
    enriched = with_window_columns(
        union_all(
            [entries, resolved_ids.agg(*aliased_columns(copies="sum(copies)"))],
            allow_missing=True,
        ),
        [*_SHEET_KEY, "player_id"],
        ["kind IS NULL", "kind", *_ENTRY_COLUMNS],
        skew_of=stats,
        id_kind=running_sum("coalesce(kind, 0)"),
        team=running_sum("coalesce(team_id, 0)"),
    )
    cause_expr = f"""CASE WHEN player_id IS NULL THEN 'missing_id'
                    WHEN id_kind = {_UNKNOWN} THEN 'unknown_id'
                    WHEN id_kind = {_PLACEHOLDER} THEN 'placeholder' END"""
    return enriched.filter("kind IS NULL").selectExpr(
        *_SHEET_KEY,
        *_ENTRY_COLUMNS,
        "copies",
        f"{cause_expr} AS cause",
        f"if(id_kind = {_MEMBER}, team, NULL) AS team_id",
    )


def _with_sheet_key(
    df: DataFrame, key_expr: str = "coalesce(match_id, player_id, 0)"
) -> DataFrame:
    """Replace ``match_id`` with a ``sheet`` key: the match id, falling back to the player id for rows without one."""
    return df.selectExpr(
        "match_id IS NOT NULL AS has_match", f"{key_expr} AS sheet", "*"
    ).drop("match_id")


def _assign_teams_and_slots(
    stats: DataFrame, fixtures: DataFrame, careers: DataFrame, num_tasks: int
) -> DataFrame:
    """Assign each entry a ``team_id``, and each identified entry a ``slot`` from 0 to 1 in that team's entry order.

    In a match entered home team first (``is_listed``), an unidentified row goes to the home team if more home players
    follow it than away players precede it. Rows between the two teams, and those in any other match, go to the
    shorter line-up. Rows belonging to either of the match's teams also get that team's ``day_no``.
    """
    stats = _with_sheet_key(stats.select("match_id", *_ENTRY_COLUMNS))
    sheet_partitioner = SkewPartitioner.of(stats, _SHEET_KEY, num_tasks)
    entries = _entries(stats, fixtures, careers, sheet_partitioner)
    with_sides = sheet_partitioner.lookup(
        entries, _with_day_numbers(fixtures, num_tasks)
    ).selectExpr(
        "*",
        "if(team_id = home_team_id, 1, 0) AS is_home",
        "if(team_id = away_team_id, 1, 0) AS is_away",
    )
    indicators = {
        "homes": "is_home",
        "aways": "is_away",
        "gaps": "int(cause IS NOT NULL)",
    }
    running_counts = {name: running_sum(expr) for name, expr in indicators.items()}
    with_counts = with_window_columns(
        with_sides, _SHEET_KEY, _ENTRY_COLUMNS, skew_of=stats, **running_counts
    )
    total_aggs = {f"all_{name}": f"max({name})" for name in indicators}
    with_totals = with_group_totals(
        with_counts,
        _SHEET_KEY,
        sheet_partitioner.hot,
        **total_aggs,
        disorder="sum(double(is_home * aways))",
    )

    is_home_row = """if(is_listed AND all_homes - homes != aways,
                        all_homes - homes > aways,
                        if(is_listed, all_homes <= all_aways, 2 * gaps <= all_gaps + all_aways - all_homes + 1))"""
    gap_columns = {"match_id": _MATCH_ID, "gap_no": "gaps"}
    gap_columns |= {
        column: column for column in ("stat_id", "minutes_played", "copies")
    }
    return with_totals.selectExpr(
        "*", f"disorder <= {_MAX_DISORDER}D * all_homes * all_aways AS is_listed"
    ).selectExpr(
        "match_date",
        "player_id",
        *(
            f"if(cause IS NULL, NULL, {expr}) AS {name}"
            for name, expr in gap_columns.items()
        ),
        f"{_PROMINENCE} AS part",
        "cause",
        "is_listed",
        f"if(cause IS NULL, team_id, if({is_home_row}, home_team_id, away_team_id)) AS team_id",
        f"""CASE WHEN cause IS NOT NULL THEN if({is_home_row}, home_day, away_day)
                 WHEN is_home = 1 THEN home_day
                 WHEN is_away = 1 THEN away_day END AS day_no""",
        "CASE WHEN is_home = 1 THEN homes / (all_homes + 1) WHEN is_away = 1 THEN aways / (all_aways + 1) END AS slot",
    )


def _compute_spell_stats(
    careers: DataFrame, entries: DataFrame, num_tasks: int
) -> DataFrame:
    """Compute the match days ``played``, the ``usual_slot`` and the ``usual_prominence`` for each player's spells.

    Placeholder ids are excluded. All other players have few rows per day, so there are no hot keys.
    """
    player_partitioner = SkewPartitioner(["player_id"], num_tasks)
    placeholders = (
        entries.filter("cause = 'placeholder'").select("player_id").distinct()
    )
    spells = player_partitioner.lookup(careers, placeholders, "left_anti").selectExpr(
        "player_id", "inline(spells)"
    )
    appearances = player_partitioner.deal(
        entries.filter("slot IS NOT NULL").selectExpr(
            "player_id",
            "match_date",
            "day_no",
            "if(is_listed, slot, NULL) AS slot",
            "part",
        )
    ).withColumnRenamed("player_id", "listed_id")
    join_condition = F.expr(
        f"player_id = listed_id AND {_in_date_range('since', 'until')}"
    )
    spell_aggs = aliased_columns(
        played="sort_array(collect_set(day_no))",
        usual_slot="round(avg(slot), 6)",
        usual_prominence="avg(part)",
    )
    return (
        spells.join(appearances.hint("shuffle_hash"), join_condition, "left")
        .groupBy(*_SPELL_COLUMNS)
        .agg(*spell_aggs)
    )


def _find_days_with_gaps(entries: DataFrame) -> DataFrame:
    """Return each team's match days that have unidentified rows, with their count (``wanted``) and the ``line_up`` size."""
    day_aggs = aliased_columns(
        wanted="count(cause)",
        line_up="count(*)",
        is_listed="bool_and(is_listed)",
        day_no="max(day_no)",
    )
    return (
        entries.filter("match_date IS NOT NULL")
        .groupBy(*_TEAM_DAY_KEY)
        .agg(*day_aggs)
        .filter("wanted > 0")
    )


def _select_likeliest_absentees(
    spells: DataFrame, gap_days: DataFrame, form_days: int, num_tasks: int
) -> DataFrame:
    """Select the top ``wanted`` absent squad members per team and day, with the rank (``seat``) of the row each matches.

    In-form players are candidates only on match days near those they played, so the candidate count scales with
    appearances rather than squad size times matches. Candidates are exploded only after each spell is joined to its
    team's match days, whose number is bounded by the number of calendar dates.
    """
    nearby_days = f"sequence(day_no - {form_days}, day_no + {form_days})"
    missed_days = (
        f"array_except(flatten(transform(played, day_no -> {nearby_days})), played)"
    )
    form_expr = (
        f"size(array_intersect(played, {nearby_days})) / {2 * form_days} AS form"
    )
    candidate_columns = (
        *_TEAM_DAY_KEY,
        "wanted",
        "player_id",
        "size(played) AS experience",
        form_expr,
    )
    candidate_columns += (
        "coalesce(if(is_listed, usual_slot, -usual_prominence), 1) AS habit",
    )

    calendar_expr = "map_from_entries(sort_array(collect_list(struct(day_no, struct(match_date, wanted, is_listed)))))"
    played_spells = spells.filter("size(played) > 0")
    team_partitioner = SkewPartitioner.of(played_spells, ["team_id"], num_tasks)
    candidate_order = ["-form", "-experience", "player_id"]
    in_form = (
        team_partitioner.lookup(
            played_spells,
            gap_days.groupBy("team_id").agg(*aliased_columns(calendar=calendar_expr)),
            "inner",
        )
        .selectExpr("*", f"{missed_days} AS missed")
        .selectExpr("*", "explode_outer(missed) AS day_no")
        .selectExpr("*", "try_element_at(calendar, day_no) AS day")
        .filter(
            f"day IS NOT NULL AND {_in_date_range('since', 'until', 'day.match_date')}"
        )
        .select("*", "day.*")
        .selectExpr(*candidate_columns)
    )
    if not team_partitioner.hot:
        # A team's candidates for a day are already in one partition, so keep only the top ones before shuffling.
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_TEAM_DAY_KEY)} ORDER BY {', '.join(candidate_order)})"
        in_form = (
            in_form.selectExpr("*", f"{rank_expr} AS place")
            .filter("place <= wanted")
            .drop("place")
        )
    in_form = _stage_zstd(in_form)
    candidate_counts = gap_days.join(
        in_form.groupBy(*_TEAM_DAY_KEY).count(), _TEAM_DAY_KEY, "left"
    )
    fallbacks = _find_fallback_candidates(
        spells, stage(candidate_counts.filter("coalesce(count, 0) < wanted"))
    ).selectExpr(*candidate_columns)

    candidates = in_form.union(fallbacks.filter("form = 0"))
    selected = with_window_columns(
        candidates,
        _TEAM_DAY_KEY,
        candidate_order,
        skew_of=in_form,
        tasks=num_tasks,
        choice_no=position(),
    )
    selected = selected.filter("choice_no <= wanted")
    ranked = with_window_columns(
        selected,
        _TEAM_DAY_KEY,
        ["habit", "player_id"],
        skew_of=in_form,
        seat=position(),
    )
    return ranked.selectExpr(
        *_TEAM_DAY_KEY,
        "seat",
        "player_id AS suggested_player_id",
        "form AS appearance_share",
    )


def _find_fallback_candidates(
    spells: DataFrame, shortfall_days: DataFrame
) -> DataFrame:
    """Return the most experienced squad members as fallback candidates for days with too few in-form players.

    Each squad is ranked once, by experience. The ranking is cut off once it contains a full line-up of members
    who belong to the team on all such days, since lower-ranked players could never be selected.
    """
    team_bounds = shortfall_days.groupBy("team_id").agg(
        *aliased_columns(
            first_day="min(match_date)",
            last_day="max(match_date)",
            depth="max(line_up)",
        )
    )
    members = lookup(spells, team_bounds, "team_id", "inner")
    covers_all_days = f"int({_in_date_range('since', 'until', 'first_day')} AND {_in_date_range('since', 'until', 'last_day')})"
    order_by = ["-size(played)", "player_id", "since"]
    ranked = with_window_columns(
        members,
        ["team_id"],
        order_by,
        skew_of=spells,
        staying=running_sum(covers_all_days),
    )
    top_members = stage(ranked.filter("staying <= depth").select(*spells.columns))
    return top_members.join(shortfall_days, "team_id").filter(
        _in_date_range("since", "until")
    )


def _in_date_range(start: str, end: str, date_column: str = "match_date") -> str:
    return f"({start} IS NULL OR {start} <= {date_column}) AND ({end} IS NULL OR {date_column} < {end})"
