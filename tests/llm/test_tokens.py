"""Tests for tokenization, per-section token counts and sequence packing."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cleansheet.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from cleansheet.llm.queries import line_token_counts, packed_pieces, read_table
from cleansheet.llm.token_counts import count_section_tokens, join_fields
from cleansheet.llm.tokenizer import DEFAULT_VOCABULARY, Encoder
from cleansheet.runtime import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_text

_FRAGMENTS = [
    *"     \n\t \u0085 　\x1fé漢😀.1'",
    "'s",
    "the",
    "Word",
    "<|endoftext|>",
    "\r\n",
    "—",
]


def _tokenizer_path(name: str = DEFAULT_VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


def _random_fragment_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_ids_and_offsets_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr("cleansheet.llm.tokenizer._REMEMBERED_WORDS", 3000)
    encoder = Encoder(spark, _tokenizer_path(name))
    tokenizer = Tokenizer.from_file(_tokenizer_path(name))
    for texts in (
        *(_random_fragment_texts(seed, 700) for seed in range(4)),
        [""],
        ["", " ", ""],
        ["a"],
    ):
        batch = pa.array(["skipped", *texts]).cast(pa.binary())[1:]
        expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
        ids, boundaries = encoder.ids(batch)
        assert [
            token_ids.tolist() for token_ids in np.split(ids, boundaries[1:-1])
        ] == [encoding.ids for encoding in expected]
        starts, ends, doc_offsets = encoder.spans(batch)
        expected_spans = [
            (start + base, end + base)
            for encoding, base in zip(expected, doc_offsets)
            for start, end in encoding.offsets
        ]
        assert list(zip(starts, ends)) == expected_spans


@pytest.mark.parametrize("rule", ["majority", "first", "last", "proportional"])
def test_assigns_tokens_to_sections_by_rule(spark, encode, rule):
    rng = random.Random(6)
    texts = _random_fragment_texts(7, 150)
    ranges = [
        [
            ("part", rng.randint(-3, 60), rng.choice([None, *range(70)]))
            for _ in range(4)
        ]
        for _ in texts
    ]
    rows = [
        *zip(range(len(texts)), texts, ranges),
        (-1, None, [("part", 0, 4), None]),
        (-2, "no parts", None),
    ]
    schema = "doc_id bigint, text string, parts array<struct<name: string, start: int, end: int>>"

    sections_by_doc = defaultdict(list)
    for row in count_section_tokens(
        create_small_df(spark, rows, schema), "parts", rule
    ).collect():
        sections_by_doc[row.doc_id].append(row)

    for doc_id, text, _ in rows:
        section_by_char = [
            row.section_no
            for row in sections_by_doc[doc_id]
            for _ in range(row.start, row.end)
        ]
        assert len(section_by_char) == len(text or "")
        token_counts = Counter()
        crossing_counts = Counter()
        offsets = encode(text).offsets
        for start, end in offsets:
            spanned = section_by_char[start:end]
            assigned = {
                "first": spanned[:1],
                "last": spanned[-1:],
                "majority": [max(spanned, key=spanned.count)],
            }.get(rule, spanned)
            token_counts.update(
                {
                    section_no: count / len(assigned)
                    for section_no, count in Counter(assigned).items()
                }
            )
            crossing_counts.update(set(spanned) if len(set(spanned)) > 1 else ())
        for row in sections_by_doc[doc_id]:
            assert row.n_tokens == pytest.approx(token_counts[row.section_no])
            assert (row.n_crossing, row.doc_tokens) == (
                crossing_counts[row.section_no],
                len(offsets),
            )
    assert (
        sum(row.n_crossing for sections in sections_by_doc.values() for row in sections)
        > 100
    )


def test_counts_tokens_per_field_of_concatenated_text(spark):
    records = create_small_df(
        spark,
        [(1, "Hello", None, "world")],
        "doc_id bigint, title string, note string, body string",
    )
    section_counts = count_section_tokens(
        join_fields(records, ["title", "body", "note"], " "), "sections"
    ).collect()
    assert [
        (row.name, row.start, row.end, row.n_tokens, row.n_crossing)
        for row in section_counts
    ] == [
        ("title", 0, 5, 1, 0),
        (None, 5, 6, 0, 1),
        ("body", 6, 11, 1, 1),
        (None, 11, 12, 1, 0),
        ("note", 12, 12, 0, 0),
    ]


def test_line_counts_cover_all_tokens_of_edge_case_documents(spark, tmp_path, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "\nfirst\n\nsecond",
        random_text(random.Random(8), 500_000),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 77, 77, None]
    make_corpus(spark, texts, ids).write.parquet(str(tmp_path / "documents.parquet"))

    rows = line_token_counts(spark, str(tmp_path)).collect()

    for doc_id, text in zip(ids, texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert doc_rows and sum(row.n_tokens for row in doc_rows) == len(
            encode(text).ids
        ) * ids.count(doc_id)
    assert [row[2:5] for row in rows if row.doc_id == len(EDGE_CASE_TEXTS)] == [
        (None, 0, 1),
        ("line", 1, 8),
        ("line", 8, 14),
    ]
    assert count_section_tokens(make_corpus(spark, [])).collect() == []


def test_each_piece_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(9), 30
    lengths = [rng.randint(1, capacity) for _ in range(400)]
    fill_levels: Counter = Counter()

    def placement_cost(sequence: int, length: int) -> int:
        level_counts = Counter((fill_levels + Counter({sequence: length})).values())
        return sum(
            count**2 for level, count in level_counts.items() if level < capacity
        )

    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), capacity)
    ):
        candidates = [
            candidate
            for candidate, level in fill_levels.items()
            if level + length <= capacity
        ] or [len(fill_levels)]
        assert sequence in candidates and offset == fill_levels[sequence]
        assert placement_cost(sequence, length) == min(
            placement_cost(candidate, length) for candidate in candidates
        )
        fill_levels[sequence] += length


def test_packs_every_token_of_edge_case_documents_exactly_once(
    spark, encode, as_if_large
):
    rng = random.Random(10)
    edge_cases = [" a" * n_tokens for n_tokens in (62, 63, 64, 127, 128, 50_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases,
        *(random_text(rng, rng.randrange(40)) for _ in range(200)),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), -7, -7, None]

    packed = pack_pieces(
        split_into_pieces(make_corpus(spark, texts, ids), capacity=64),
        capacity=64,
        pieces_per_shard=300,
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for row in sorted(packed.collect(), key=lambda row: row.piece):
        assert row.piece == 0 or (row.length, row.start) == (
            64,
            len(restored[row.doc_id]),
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == {
        doc_id: [*encode(text).ids, 0] * ids.count(doc_id)
        for doc_id, text in zip(ids, texts)
    }
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))
    assert pack_pieces(split_into_pieces(make_corpus(spark, []))).collect() == []


def test_sample_corpus_packing_is_near_optimal(spark, samples, encode):
    source = str(samples / "sf0.01")
    packed = packed_pieces(spark, source)
    assert packed.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    pieces = packed.collect()
    tokens = {
        row.doc_id: np.array([*encode(row.text).ids, 0], "<u4")
        for row in read_table(spark, source).collect()
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(tokens[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert len({row.sequence_id for row in pieces}) <= math.ceil(
        sum(map(len, tokens.values())) / 2048 * 1.01
    )
