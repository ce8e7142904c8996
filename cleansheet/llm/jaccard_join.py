"""Group near-duplicate documents with an exact Jaccard self-join on their word shingles.

Identical shingle sets are deduplicated before the join. Sets that share a prefix signature are candidates, but a
large cluster of near-duplicates has too many pairs to enumerate. Each set is therefore first verified against one
anchor, its candidate with the highest typicality (mean log shingle frequency), which connects most of a cluster.
Only candidates not yet known to be connected are verified after that, one set against a size-bounded tile of sets
at a time. No edge that could merge two groups is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, least, lit, when
from xxhash import xxh3_64_intdigest

from cleansheet.functions.sql import aliased_columns
from cleansheet.llm.arrays import (
    lengths_to_offsets,
    isin_sorted,
    build_struct_list_array,
    build_shingle_set,
)
from cleansheet.llm.blocks import (
    Block,
    AggregationSpec,
    get_block_word_hashes,
    aggregate_by_key,
    map_blocks,
    lookup_totals,
    with_totals,
    build_word_blocks,
)
from cleansheet.llm.documents import DOC_KEY, with_doc_key
from cleansheet.llm.prefixes import PrefixScheme
from cleansheet.llm.scratch import materialise, workspace
from cleansheet.operators.components import connected_components
from cleansheet.operators.skew import lookup, disable_broadcast

_Match = tuple[int, np.ndarray, np.ndarray]

_TILE_SHINGLES = 250_000

_SIGNATURE_SCHEMA = (
    "doc_id bigint, doc_key bigint, size bigint, set_id bigint, typicality double, shared array<bigint>, "
    "signatures array<struct<signature: bigint, reach: bigint>>"
)


def find_near_duplicate_groups(
    documents: DataFrame, width: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Each document is represented by the set of 64-bit hashes of its ``width``-word shingles, ignoring ASCII case. A
    shorter text forms a single shingle. Null texts and texts without words never match. Two sets are similar if
    their Jaccard similarity is at least ``scheme.percent`` percent.

    Returns:
        One row per input row, including duplicates: ``doc_id``, ``doc_key``, ``n_shingles``, ``component_id`` (the
        group's lowest id, null only if all its ids are null), ``component_size`` (the group's row count) and
        ``is_first`` (true for the document with the lowest id, with ties broken by the lowest key).
    """
    with workspace(documents.sparkSession) as persist_result:
        signatures = _compute_signatures(documents, width, scheme)
        groups = connected_components(_find_spanning_edges(signatures, scheme.percent))

        doc_nodes = signatures.selectExpr(
            "doc_id",
            "doc_key",
            "size AS n_shingles",
            "coalesce(set_id, doc_key) AS node",
        )
        doc_nodes = lookup(
            doc_nodes, materialise(groups.select("node", "group_id")), "node"
        )
        doc_nodes = materialise(
            doc_nodes.withColumn("group_id", coalesce("group_id", "node"))
        )
        representatives = doc_nodes.groupBy("group_id").agg(
            *aliased_columns(
                first="min((doc_id IS NULL, doc_id, doc_key))", n="count(*)"
            )
        )
        return persist_result(
            lookup(
                doc_nodes, materialise(representatives.filter("n > 1")), "group_id"
            ).selectExpr(
                "doc_id",
                "doc_key",
                "n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "coalesce(n, 1) AS component_size",
                "coalesce(first.doc_key = doc_key, true) AS is_first",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Keep one row, with all columns, for the first document of each group from :func:`find_near_duplicate_groups`."""
    duplicates = find_near_duplicate_groups(documents, width, scheme).filter(
        "NOT is_first"
    )
    distinct_docs = with_doc_key(documents).dropDuplicates(["doc_key"])
    return distinct_docs.join(
        duplicates.select("doc_key"), "doc_key", "left_anti"
    ).select("document.*")


def find_similar_pairs(
    documents: DataFrame, width: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """List the edges of the similarity graph. For large clusters, :func:`find_near_duplicate_groups` is much cheaper.

    Documents with identical sets are represented by their lowest id, and the others are paired only with that
    representative. All edges between representatives are returned.

    Returns:
        ``doc_id``, ``other_doc_id`` and their ``jaccard`` similarity, once per pair and in no particular order.
    """
    with workspace(documents.sparkSession) as persist_result:
        signatures = _compute_signatures(documents, width, scheme)
        candidates, candidate_sets = _find_candidates(signatures, scheme.percent)
        candidate_sets = candidate_sets.withColumn("label", col("set_id"))
        schema = "set_id bigint, other_set_id bigint, jaccard double"
        edges = materialise(
            _verify_candidates(
                candidates, candidate_sets, scheme.percent, _collect_all_edges, schema
            ).distinct()
        )

        set_docs = signatures.filter("set_id IS NOT NULL").select("set_id", "doc_id")
        representatives = materialise(
            set_docs.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
        )
        duplicates = lookup(
            set_docs.toDF("set_id", "other_doc_id"), representatives, "set_id"
        ).filter("NOT doc_id <=> other_doc_id")
        other_representatives = representatives.toDF("other_set_id", "other_doc_id")
        edges = lookup(
            lookup(edges, representatives, "set_id"),
            other_representatives,
            "other_set_id",
            skew_of=edges,
        )
        pairs = edges.drop("other_set_id").unionByName(
            duplicates.withColumn("jaccard", lit(1.0))
        )
        return persist_result(pairs.select("doc_id", "other_doc_id", "jaccard"))


def _compute_signatures(
    documents: DataFrame, width: int, scheme: PrefixScheme
) -> DataFrame:
    """Compute each document's set size and, if a match is possible, its set id, signatures and ``shared`` shingles."""

    def extract_shingle_entries(block: Block) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.concatenate(_build_shingle_sets(width, block))
        return shingles, np.ones(len(shingles), bool)

    with workspace(documents.sparkSession) as persist_result:
        blocks = build_word_blocks(documents, ["doc_id", DOC_KEY])
        n_words = (
            blocks.selectExpr("explode(lengths) AS n")
            .selectExpr("coalesce(sum(n), 0)")
            .first()[0]
        )
        blocks_with_counts = with_totals(
            blocks,
            aggregate_by_key(blocks, AggregationSpec(extract_shingle_entries), n_words),
            "frequencies",
        )
        return persist_result(
            map_blocks(
                blocks_with_counts,
                partial(_compute_block_signatures, width, scheme),
                _SIGNATURE_SCHEMA,
            )
        )


def _build_shingle_sets(width: int, block: Block) -> list[np.ndarray]:
    return [
        build_shingle_set(words, width)
        for words in np.split(
            get_block_word_hashes(block), lengths_to_offsets(block["lengths"])[1:-1]
        )
    ]


def _compute_block_signatures(
    width: int, scheme: PrefixScheme, block: Block
) -> dict[str, object]:
    shingle_sets = _build_shingle_sets(width, block)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_frequencies = np.split(
        lookup_totals(np.concatenate(shingle_sets), block["frequencies"]),
        lengths_to_offsets(sizes)[1:-1],
    )
    set_ids = [None] * len(shingle_sets)
    typicality = np.zeros(len(shingle_sets))
    seen = set()
    shared, keys, overlap_bounds = (
        [np.empty(0, np.int64)] * len(shingle_sets) for _ in range(3)
    )
    for row, (shingles, frequencies) in enumerate(
        zip(shingle_sets, all_frequencies, strict=True)
    ):
        if not scheme.can_match(frequencies):
            continue
        set_ids[row] = xxh3_64_intdigest(shingles) - 2**63
        if set_ids[row] not in seen:
            seen.add(set_ids[row])
            signature_keys, overlap_bounds[row] = scheme.signatures(
                shingles, frequencies
            )
            keys[row], shared[row] = signature_keys.view(np.int64), shingles[
                frequencies > 1
            ].view(np.int64)
            typicality[row] = np.log(frequencies).mean()
    signatures = build_struct_list_array(
        [len(row_keys) for row_keys in keys],
        signature=np.concatenate(keys),
        reach=np.concatenate(overlap_bounds),
    )
    return {
        "doc_id": block["rows"].field("doc_id"),
        "doc_key": block["rows"].field("doc_key"),
        "size": sizes,
        "set_id": set_ids,
        "typicality": typicality,
        "shared": shared,
        "signatures": signatures,
    }


def _meets_threshold(overlap, size, other_size, percent: int):
    """Check whether sets with this overlap and these sizes meet the Jaccard threshold. Accepts columns or arrays."""
    return overlap * (100 + percent) >= (size + other_size) * percent


def _may_meet_threshold(percent: int):
    """Check whether a set could match any set in a signature bucket, given the bucket's size and overlap bounds."""
    return _meets_threshold(
        least("reach", "farthest"), col("size"), col("smallest"), percent
    )


def _find_spanning_edges(signatures: DataFrame, percent: int) -> DataFrame:
    """Return verified edges that yield the same connected components as the full similarity graph."""
    candidates, candidate_sets = _find_candidates(signatures, percent)
    remaining_edges = _verify_candidates(
        candidates,
        candidate_sets,
        percent,
        _collect_new_edges,
        "set_id bigint, label bigint",
    )
    return (
        candidate_sets.filter("label != set_id")
        .select("set_id", "label")
        .union(remaining_edges)
    )


def _find_candidates(
    signatures: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the signature entries that may produce a match, and their distinct sets with anchors and labels."""
    shingle_sets = materialise(
        signatures.filter("size(signatures) > 0")
        .drop("doc_id", "doc_key")
        .dropDuplicates(["set_id"])
    )
    entries = disable_broadcast(
        shingle_sets.selectExpr("set_id", "size", "typicality", "inline(signatures)")
    )
    buckets = entries.groupBy("signature").agg(
        *aliased_columns(
            n="count(*)",
            smallest="min(size)",
            farthest="max(reach)",
            best="max((typicality, set_id))",
        )
    )
    candidates = lookup(
        entries, materialise(buckets.filter("n > 1")), "signature", "inner"
    ).filter(_may_meet_threshold(percent))
    candidates = materialise(
        candidates.select("signature", "set_id", "size", "reach", "best")
    )
    anchors = candidates.groupBy("set_id").agg(F.max("best")["set_id"].alias("anchor"))
    return candidates, _label_by_anchor(shingle_sets, anchors, percent)


def _label_by_anchor(
    shingle_sets: DataFrame, anchors: DataFrame, percent: int
) -> DataFrame:
    """Label each candidate with its anchor's id if they are similar, else its own. Equal labels imply connectivity."""
    candidate_sets = materialise(
        shingle_sets.select("set_id", "size", "shared").join(anchors, "set_id")
    )
    anchor_sets = shingle_sets.selectExpr(
        "set_id AS anchor", "size AS anchor_size", "shared AS anchor_shared"
    )
    overlap = expr("bigint(size(array_intersect(shared, anchor_shared)))")
    label = when(
        _meets_threshold(overlap, col("size"), col("anchor_size"), percent),
        col("anchor"),
    )
    labelled = lookup(candidate_sets, anchor_sets, "anchor", "inner").withColumn(
        "label", coalesce(label, "set_id")
    )
    return materialise(labelled.select(*candidate_sets.columns, "label"))


def _assign_tiles(candidate_sets: DataFrame) -> DataFrame:
    """Partition each anchor's sets into size-bounded tiles, separating those labelled with the anchor from the rest."""
    anchor_groups = candidate_sets.selectExpr(
        "set_id", "size", "label", "xxhash64(anchor, label = anchor) AS circle"
    )
    tile_counts = anchor_groups.groupBy("circle").agg(
        ceil(F.sum("size") / _TILE_SHINGLES).alias("n_tiles")
    )
    with_tile_counts = lookup(
        anchor_groups, materialise(tile_counts.filter("n_tiles > 1")), "circle"
    )
    return with_tile_counts.selectExpr(
        "set_id",
        "label",
        "xxhash64(circle, pmod(set_id, coalesce(n_tiles, 1))) AS tile",
    )


def _build_probes(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the tiles in which it has a candidate with a different label.

    For each signature, sets with the most common label skip probing: the other sets cover all their unresolved pairs.
    """
    postings = entries.groupBy("signature", "tile").agg(
        *aliased_columns(n="count(*)", smallest="min(size)", farthest="max(reach)"),
        *aliased_columns(only_label="IF(min(label) = max(label), min(label), NULL)"),
    )
    postings = materialise(postings)
    label_stats = postings.groupBy("signature").agg(
        *aliased_columns(
            main_label="max_by(only_label, (IF(only_label IS NULL, 0, n), only_label))"
        ),
        *aliased_columns(
            is_mixed="count(only_label) < count(*) OR min(only_label) != max(only_label)"
        ),
    )
    mixed_label_entries = lookup(
        entries.drop("tile"),
        materialise(label_stats.filter("is_mixed")),
        "signature",
        "inner",
    )
    probe_pairs = materialise(
        mixed_label_entries.filter("NOT label <=> main_label")
    ).join(postings, "signature")
    unresolved_pairs = probe_pairs.filter("NOT label <=> only_label").filter(
        _may_meet_threshold(percent)
    )
    return materialise(unresolved_pairs.select("set_id", "size", "tile").distinct())


def _verify_candidates(
    candidates: DataFrame,
    candidate_sets: DataFrame,
    percent: int,
    collect_edges: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each set with the tiles holding its unresolved candidates, and call ``collect_edges`` for each tile.

    Heavily probed tiles are replicated to bound the size of each task.
    """
    tile_assignments = _assign_tiles(candidate_sets)
    probes = _build_probes(
        materialise(candidates.drop("best").join(tile_assignments, "set_id")), percent
    )
    candidate_sets = candidate_sets.select("set_id", "size", "shared").join(
        tile_assignments, "set_id"
    )
    replica_counts = probes.groupBy("tile").agg(
        ceil(F.sum("size") / _TILE_SHINGLES).alias("n_copies")
    )
    columns = ("tile", "label", "size", "shared")
    build_side = candidate_sets.join(replica_counts, "tile").selectExpr(
        *columns, "explode(sequence(0L, n_copies - 1)) AS copy", "false AS is_probe"
    )
    probe_side = (
        probes.drop("size")
        .join(replica_counts, "tile")
        .join(candidate_sets.drop("tile"), "set_id")
    )
    probe_side = probe_side.selectExpr(
        *columns, "pmod(xxhash64(set_id), n_copies) AS copy", "true AS is_probe"
    )

    def verify_tile(rows: pa.Table) -> pa.Table:
        is_probe = rows["is_probe"].to_numpy()
        tile = rows.filter(~is_probe)
        return collect_edges(
            tile["label"].to_numpy(),
            _find_tile_matches(tile, rows.filter(is_probe), percent),
        )

    return (
        build_side.union(probe_side)
        .groupBy("tile", "copy")
        .applyInArrow(verify_tile, schema)
    )


def _find_tile_matches(
    tile: pa.Table, probes: pa.Table, percent: int
) -> Iterator[_Match]:
    """Yield each probe's label, the indices of its matching tile rows, and their Jaccard similarities."""
    shared = tile["shared"].combine_chunks()
    shingles, inverse = np.unique(shared.flatten().to_numpy(), return_inverse=True)
    starts = lengths_to_offsets(shared.value_lengths().to_numpy())[:-1]
    sizes = tile["size"].to_numpy()
    for label, size, probe_shingles in zip(
        probes["label"].to_pylist(), probes["size"].to_pylist(), probes["shared"]
    ):
        probe_shingles = probe_shingles.values.to_numpy()
        in_probe = np.zeros(len(shingles), bool)
        in_probe[
            np.searchsorted(
                shingles, probe_shingles[isin_sorted(probe_shingles, shingles)]
            )
        ] = True
        overlaps = np.add.reduceat(in_probe[inverse], starts, dtype=np.int64)
        rows = np.flatnonzero(_meets_threshold(overlaps, size, sizes, percent))
        yield label, rows, overlaps[rows] / (size + sizes[rows] - overlaps[rows])


def _collect_new_edges(labels: np.ndarray, matches: Iterator[_Match]) -> pa.Table:
    """Return edges between the labels of similar sets, skipping those implied by earlier edges in this tile."""
    roots, edges = labels.copy(), set()
    for label, rows, _ in matches:
        if len(matched_roots := np.unique(roots[rows])):
            edges.update(
                (label, root) for root in matched_roots.tolist() if root != label
            )
            roots[isin_sorted(roots, matched_roots)] = matched_roots[0]
    endpoints = np.array(sorted(edges), np.int64).reshape(-1, 2)
    return pa.table({"set_id": endpoints[:, 0], "label": endpoints[:, 1]})


def _collect_all_edges(set_ids: np.ndarray, matches: Iterator[_Match]) -> pa.Table:
    """Return all similar pairs with the lower set id first, excluding self-matches."""
    edges = [
        (*sorted((probe_id, other_id)), similarity)
        for probe_id, rows, similarities in matches
        for other_id, similarity in zip(set_ids[rows].tolist(), similarities)
        if other_id != probe_id
    ]
    columns = np.array(
        edges, [("set_id", np.int64), ("other_set_id", np.int64), ("jaccard", float)]
    )
    return pa.table({name: columns[name] for name in columns.dtype.names})
