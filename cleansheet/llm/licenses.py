"""Detect licences by sentence matching (German, Manabe and Inoue, 2010). Everything runs as Spark SQL.

Each text is split into sentences, and each legal sentence is normalised and mapped to the ids of known licence
sentences. Ordered rules then match licences against the sequence of ids. Sentence order distinguishes licences that
share most of their wording, and a mere mention of a licence's name does not count as a match.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    exists,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from cleansheet.llm.license_catalog import (
    CATEGORIES,
    LEGAL_STEMS,
    PREAMBLE,
    RULES,
    SENTENCES,
    LicenseRule,
)

# A sentence ends at terminal punctuation (except "v." for "version") or at a line that is blank apart from comment
# markers.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s+|\n[ \t\r#*/;-]*\n"

# (pattern, replacement) pairs, applied in order.
_NORMALISATIONS = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?<![0-9])\.|\.(?![0-9])", " "),
    ("[^a-z0-9.]+", " "),
)

# Non-legal sentences break a rule's match, unless they are short enough to be a bullet or clause number.
_MAX_BULLET_LENGTH = 12


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Detect the licences declared anywhere in each text, without a shuffle.

    Args:
        documents: The documents to scan. Duplicate rows each get a result, and null or empty texts match no licence.
        sentences: A mapping from upper-case sentence id to regex pattern.
        rules: The licence rules, in evaluation order.
        stems: Keyword stems that mark a sentence as legal text. Every known sentence must contain one.

    Returns:
        ``doc_id``, the distinct ``licenses`` in order of appearance, the most restrictive ``category`` (null if no
        licence matches), and the ``sentence_ids`` of all legal sentences, with ``UNKNOWN`` for those that need
        manual review.
    """
    text = lower(coalesce("text", lit("")))
    sentence_tags = transform(
        split(text, _SENTENCE_END), partial(_tag_sentence, sentences, stems)
    )
    has_stem = exists(array(text), partial(_may_contain_legal_text, stems))
    sequences = documents.select(
        "doc_id",
        when(has_stem, array_join(sentence_tags, "")).otherwise("").alias("ids"),
    )

    matched = col("ids")
    for rule in rules:
        matched = regexp_replace(
            matched,
            _build_sequence_pattern(f"{PREAMBLE} {rule.sentences}"),
            f"[{rule.license}]",
        )
    scanned = sequences.select(
        "doc_id",
        array_distinct(regexp_extract_all(matched, lit(r"\[(.+?)\]"))).alias(
            "licenses"
        ),
        regexp_extract_all("ids", lit("<(.+?)>")).alias("sentence_ids"),
    )
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    category = get(
        lit(list(CATEGORIES)),
        array_max(transform("licenses", lambda name: rank_map[name])),
    )
    return scanned.select(
        "doc_id", "licenses", category.alias("category"), "sentence_ids"
    )


def _may_contain_legal_text(stems: Sequence[str], text: Column) -> Column:
    """Prefilter cheaply on only the longest word of each stem, since a line break may separate its words."""
    return reduce(
        or_,
        (
            text.contains(word)
            for word in dict.fromkeys(max(stem.split(), key=len) for stem in stems)
        ),
    )


def _tag_sentence(
    sentences: Mapping[str, str], stems: Sequence[str], sentence: Column
) -> Column:
    """Map a legal sentence to its ``<ID>`` tags, a bullet to an empty string, and any other sentence to a dash."""
    tagged = trim(
        reduce(
            lambda text, step: regexp_replace(text, *step), _NORMALISATIONS, sentence
        )
    )
    for sentence_id, pattern in sentences.items():
        tagged = regexp_replace(tagged, rf"\b(?:{pattern})\b", f"<{sentence_id}>")
    ids = regexp_replace(regexp_replace(tagged, "(^|>)[^<]+", "$1"), "^$", "<UNKNOWN>")
    stem_pattern = "|".join(r"\W+".join(map(re.escape, stem.split())) for stem in stems)
    is_legal = _may_contain_legal_text(stems, sentence) & sentence.rlike(stem_pattern)
    return (
        when(is_legal, ids)
        .when(length(sentence) > _MAX_BULLET_LENGTH, "-")
        .otherwise("")
    )


def _build_sequence_pattern(sentences: str) -> str:
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in sentences.split()
    )
