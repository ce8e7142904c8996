"""Remove lines that are exact or near duplicates of an earlier line. Everything runs as Spark SQL.

Near duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). A variant is a line with
up to ``max_edits`` gaps, each marking a character deleted from either this line or the other one. Two lines are
within the maximum edit distance if and only if they share a variant. All lines that share a variant are therefore
near duplicates, and each only needs to be compared with the earliest of them, however many there are.

Generating every variant would take one row per character of the corpus. Variants are therefore grouped first by a
*blocking key* (the ``outline`` column), a hash of the text outside the chunks that contain the gaps. A key that is
unique to one line cannot produce a match, so variants are generated only for shared keys. No matching pair is lost.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    levenshtein,
    lit,
    monotonically_increasing_id,
)

from cleansheet.functions.sql import aliased_columns
from cleansheet.llm.documents import DOC_KEY, with_doc_key, hint_shuffle_hash
from cleansheet.llm.scratch import materialise, workspace
from cleansheet.operators.skew import lookup, disable_broadcast

# Use two hashes, since a single 64-bit hash would collide on a large corpus.
_LINE_KEY = ["line_hash", "line_check"]

_WHITE_SPACE = r"' \t\n\r\u000B\u000C'"

# Lines never contain a newline, so it is safe to use as the gap marker.
_GAP = r"'\n'"


def find_repeated_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Find the lines that are within Levenshtein distance ``max_edits`` of an earlier line.

    Lines are split on ``\\n`` and compared by code point against the original input, so a line is reported even if
    its earlier match is itself a duplicate. Blank lines count as formatting and are never reported. Lines are ordered
    by ``doc_id`` (nulls last, ties broken by ``doc_key``) and then by line number. Rows with the same id and text are
    treated as one document.

    Returns:
        ``doc_id``, ``doc_key`` and zero-based ``line_no`` of each duplicate line, its edit ``distance``, and the
        ``earlier_doc_id`` and ``earlier_line_no`` of its first exact match or, failing that, its first near match.
    """
    if max_edits < 1:
        raise ValueError(f"max_edits must be at least 1, not {max_edits}")
    texts = documents.selectExpr("doc_id", DOC_KEY, "text")
    with workspace(documents.sparkSession) as persist_result:
        occurrences = materialise(_explode_lines(texts).select(*_LINE_KEY, "place"))
        first_seen = materialise(
            occurrences.groupBy(*_LINE_KEY).agg(
                *aliased_columns(earlier="min(place)", n="count(*)")
            )
        )
        exact_duplicates = lookup(
            occurrences, first_seen.filter("n > 1"), _LINE_KEY, "inner"
        ).filter("place != earlier")
        near_duplicates = _find_near_duplicates(
            _find_candidates(texts, first_seen, max_edits), max_edits
        )
        duplicates = exact_duplicates.selectExpr(
            "place", "0 AS distance", "earlier"
        ).unionByName(near_duplicates)
        line_cols = ("place.doc_id", "place.doc_key", "place.line_no")
        earlier_cols = ("earlier.doc_id", "earlier.line_no")
        return persist_result(
            duplicates.select(
                *line_cols,
                "distance",
                *(col(name).alias(name.replace(".", "_")) for name in earlier_cols),
            )
        )


def dedup_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove the lines reported by :func:`find_repeated_lines` from every text. A null text stays null.

    Returns:
        One row per input row, with ``document`` (a struct of all input columns with the deduplicated text),
        ``n_removed`` (the number of lines removed) and ``n_near`` (how many of those had no earlier exact match).
    """
    with workspace(documents.sparkSession) as persist_result:
        duplicates_by_doc = find_repeated_lines(documents, max_edits).groupBy("doc_key")
        duplicates_by_doc = duplicates_by_doc.agg(
            *aliased_columns(gone="sort_array(collect_set((line_no, distance)))")
        )
        preceding_mask = "array_repeat(true, line.line_no - coalesce(get(gone, i - 1).line_no, -1) - 1)"
        masks = persist_result(
            duplicates_by_doc.selectExpr(
                "doc_key",
                f"flatten(transform(gone, (line, i) -> array_append({preceding_mask}, false))) AS stays",
                "size(gone) AS n_removed",
                "size(filter(gone, line -> line.distance > 0)) AS n_near",
            )
        )
    deduped_text = r"array_join(filter(split(document.text, '\n'), (line, i) -> coalesce(get(stays, i), true)), '\n')"
    document = col("document").withField(
        "text", expr(f"IF(stays IS NULL, document.text, {deduped_text})")
    )
    counts = aliased_columns(
        n_removed="coalesce(n_removed, 0L)", n_near="coalesce(n_near, 0L)"
    )
    return (
        with_doc_key(documents)
        .join(hint_shuffle_hash(masks), "doc_key", "left")
        .select(document.alias("document"), *counts)
    )


def drop_repeated_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Apply :func:`dedup_lines` and drop the documents that become blank. All input columns are preserved."""
    deduped = dedup_lines(documents, max_edits)
    return deduped.filter(
        f"n_removed = 0 OR btrim(document.text, {_WHITE_SPACE}) != ''"
    ).select("document.*")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its hashes and a position (``place``) that sorts earliest first."""
    lines = texts.selectExpr(
        "doc_id", "doc_key", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    return lines.filter(f"btrim(line, {_WHITE_SPACE}) != ''").selectExpr(
        "struct(doc_id IS NULL AS lacks_id, doc_id, doc_key, line_no) AS place",
        "xxhash64(line) AS line_hash",
        "xxhash64(1, line) AS line_check",
        "line",
        "bigint(length(line)) AS n_chars",
    )


def _generate_blocking_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate a blocking key for every way to chunk a line's variants and choose ``max_edits`` editable chunks.

    ``added[i]`` is the number of gaps inserted before the i-th editable chunk. The result has the text of the
    editable chunks as ``part_0`` and so on, the remaining fixed text as ``closed``, and the key as ``outline``.
    """
    shifts = [
        [0, *shift]
        for shift in combinations_with_replacement(range(max_edits + 1), max_edits)
    ]
    df = lines.withColumn("added", explode(lit(shifts)))
    df = df.selectExpr("*", f"n_chars + added[{max_edits}] AS width")
    # Longer lines get more chunks, to balance the cost of hashing blocking keys against that of hashing variants.
    df = df.selectExpr(
        "*", f"greatest({max_edits + 1}, ceil(cbrt(width) / 4)) AS n_chunks"
    )
    fixed_exprs = []
    part_exprs = []
    prev_chunk = "-1"
    prev_end = "0"
    for i in range(max_edits):
        df = df.selectExpr(
            "*",
            f"explode(sequence({prev_chunk} + 1L, n_chunks - {max_edits - i})) AS chunk_{i}",
        )
        start = f"(chunk_{i} * width div n_chunks - added[{i}])"
        end = f"((chunk_{i} + 1) * width div n_chunks - added[{i + 1}])"
        df = df.filter(f"{start} <= {end}")
        fixed_exprs.append(f"substring(line, {prev_end} + 1, {start} - {prev_end})")
        part_exprs.append(f"substring(line, {start} + 1, {end} - {start}) AS part_{i}")
        prev_chunk, prev_end = f"chunk_{i}", end
    fixed_exprs = ", ".join([*fixed_exprs, f"substring(line, {prev_end} + 1)"])
    chunk_cols = ", ".join(f"chunk_{i}" for i in range(max_edits))
    key_exprs = (
        f"concat({fixed_exprs}) AS closed",
        f"xxhash64(width, {chunk_cols}, {fixed_exprs}) AS outline",
    )
    return disable_broadcast(
        df.selectExpr("place", "line_hash", "added", *part_exprs, *key_exprs)
    )


def _find_candidates(
    texts: DataFrame, first_seen: DataFrame, max_edits: int
) -> DataFrame:
    """Return the blocking keys shared by distinct lines, for each line's first occurrence, ranked by position."""
    with workspace(texts.sparkSession) as persist_result:
        blocking_keys = materialise(
            _generate_blocking_keys(_explode_lines(texts), max_edits).select(
                "outline", "line_hash"
            )
        )
        shared_keys = blocking_keys.groupBy("outline").agg(
            *aliased_columns(is_shared="min(line_hash) != max(line_hash)")
        )
        shared_keys = materialise(shared_keys.filter("is_shared").select("outline"))
        hashes = (
            lookup(blocking_keys, shared_keys, "outline", "left_semi")
            .select("line_hash")
            .distinct()
        )
        positions = materialise(
            first_seen.join(hashes, "line_hash", "left_semi").selectExpr(
                "earlier AS place", "earlier.doc_key"
            )
        )
        lines = _explode_lines(
            texts.join(hint_shuffle_hash(positions), "doc_key", "left_semi")
        )
        lines = lines.join(hint_shuffle_hash(positions), "place", "left_semi")
        candidates = materialise(
            lookup(
                _generate_blocking_keys(materialise(lines), max_edits),
                shared_keys,
                "outline",
                "left_semi",
            )
        )
        return persist_result(
            candidates.orderBy("place").withColumn(
                "rank", monotonically_increasing_id()
            )
        )


def _generate_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Generate each candidate's hashed variants. Inserted gaps come first, and the rest each replace a character."""
    edits = range(max_edits)
    part_cols = ", ".join(f"part_{i}" for i in edits)
    df = candidates.select("rank", "outline", "added", *(f"part_{i}" for i in edits))
    for edit in edits:
        insertion_part = (
            f"array({' + '.join(f'int(added[{i + 1}] <= {edit})' for i in edits)})"
        )
        df = df.withColumn("deletes", expr(f"int(added[{max_edits}] <= {edit})"))
        df = df.withColumn(
            "i",
            expr(
                f"explode(IF(deletes = 1, sequence(0, {max_edits - 1}), {insertion_part}))"
            ),
        )
        df = df.withColumn(
            "n_places", expr(f"length(elt(i + 1, {part_cols})) + 1 - deletes")
        ).filter("n_places > 0")
        df = df.withColumn("at", expr("explode(sequence(1, n_places))"))
        edited_parts = {
            f"part_{i}": f"IF(i = {i}, overlay(part_{i}, {_GAP}, at, deletes), part_{i})"
            for i in edits
        }
        df = df.select("rank", "outline", "added", *aliased_columns(**edited_parts))
    return df.selectExpr("rank", f"xxhash64(outline, {part_cols}) AS variant")


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (``place``) of each near-duplicate line, its earliest match and their edit ``distance``."""
    variants = materialise(_generate_variants(candidates, max_edits))
    first_ranks = variants.groupBy("variant").agg(
        *aliased_columns(first_rank="min(rank)", last_rank="max(rank)")
    )
    first_ranks = materialise(
        first_ranks.filter("first_rank < last_rank").drop("last_rank")
    )
    pairs = (
        lookup(variants, first_ranks, "variant", "inner")
        .filter("first_rank < rank")
        .drop("variant")
        .distinct()
    )

    editable_text = (
        f"concat_ws({_GAP}, {', '.join(f'part_{i}' for i in range(max_edits))})"
    )
    lines = candidates.selectExpr(
        "rank", "place", "closed", f"{editable_text} AS opened"
    )
    earlier_lines = lines.toDF("first_rank", "earlier", "their_closed", "their_opened")
    joined = lookup(
        materialise(pairs.join(lines, "rank")), earlier_lines, "first_rank", "inner"
    )
    with_distance = joined.withColumn(
        "distance", levenshtein("opened", "their_opened", max_edits)
    )
    verified = with_distance.filter(
        "closed = their_closed AND earlier != place AND distance > 0"
    )
    earliest_matches = verified.groupBy("place").agg(
        *aliased_columns(first="min((earlier, distance))")
    )
    return earliest_matches.select("place", "first.distance", "first.earlier")
