"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cleansheet.runtime import create_small_df

# Column names that the operators use internally, added to test corpora to catch collisions.
CONFLICTING_COLUMNS = (
    "doc_key document spans start end length piece sequence_id offset block rows set_id size label line line_no "
    "kept n_words matches sections score licenses shard number"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "a\tb\x0bc\x0cd\re",
    "É é 漢字   😀 \x00",
    "one",
    "ONE",
)


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame in three partitions, with conflicting extra columns. Ids start at 0 by default."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    documents = create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return documents.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(number: int) -> str:
    """Map a number to a unique alphabetic word."""
    return str(number).translate(str.maketrans("0123456789", "aeioubdkms"))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            word(rng.randrange(10**6))
        ] * rng.randint(0, 1)
    return " ".join(words)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing A to Z if ``lower`` is set."""
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the distinct ``width``-word shingles. A shorter, non-blank text yields one shingle of all its words."""
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
