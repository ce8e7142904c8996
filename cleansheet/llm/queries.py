"""Queries that apply the operators to the tables in a source directory, with preset parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cleansheet.functions.sql import string_array_literal
from cleansheet.llm.decontamination import flag_contaminated
from cleansheet.llm.jaccard_join import find_near_duplicate_groups
from cleansheet.llm.language_model import score_documents
from cleansheet.llm.licenses import scan_licenses
from cleansheet.llm.line_dedup import dedup_lines
from cleansheet.llm.packing import split_into_pieces, pack_pieces
from cleansheet.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from cleansheet.llm.prefixes import PrefixScheme
from cleansheet.llm.quality_rules import evaluate_quality
from cleansheet.llm.repeats import remove_repeats
from cleansheet.llm.token_counts import count_section_tokens


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read the Parquet table ``name`` from a source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's e-mail addresses, IP addresses, cards and phone numbers, and list all its personal data.

    ``spans`` is a comma-separated list of ``kind:start:end``, and ``base_sha256`` is a digest of that list restricted
    to those four kinds.
    """
    kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    core_spans = f"filter(spans, span -> array_contains({string_array_literal(kinds)}, span.kind))"
    return find_personal_data(read_table(spark, source)).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(core_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    return score_documents(
        read_table(spark, source), "crc32(CAST(doc_id AS STRING)) % 7 = 2"
    ).scores


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    groups = find_near_duplicate_groups(
        read_table(spark, source), 4, PrefixScheme(percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each piece's position and token id checksum."""
    pieces = split_into_pieces(read_table(spark, source))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate passages of 400 bytes or more, and report each document's removal counts and output digest.

    ``n_shared_bytes`` and ``n_shared_spans`` measure the passages of over 50 words that also occur in another
    document, including those that are too short to be removed.
    """
    return remove_repeats(
        read_table(spark, source), min_bytes=400, shared_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(shared, 0L, (total, span) -> total + span.end - span.start) AS n_shared_bytes",
        "CAST(size(shared) AS BIGINT) AS n_shared_spans",
    )


def texts_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove every line that is at most one edit from an earlier line, and return each document's new text."""
    return dedup_lines(read_table(spark, source)).select(
        "document.doc_id", "n_removed", "n_near", "document.text"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document passes the fixed quality rules and those learned from the ``labels`` table."""
    evaluated = evaluate_quality(
        read_table(spark, source), read_table(spark, source, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licenses(read_table(spark, source))


def line_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the tokens in each document, in total and per line."""
    return count_section_tokens(read_table(spark, source))


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Flag the documents that contain at least 80% of the five-word shingles of any item in the ``benchmark`` table."""
    return flag_contaminated(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )
