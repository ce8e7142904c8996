"""End-to-end tests of the corpus pipeline, with one synthetic case for each stage."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cleansheet.llm.tokenizer import DEFAULT_VOCABULARY
from cleansheet.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
)


def _write_side_tables(
    spark, source_dir: Path, labels: list[tuple], benchmark_items: list[tuple]
) -> None:
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(source_dir / "labels.parquet")
    )
    create_small_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(str(source_dir / "benchmark.parquet"))


def test_pipeline_packs_only_clean_text(spark, tmp_path):
    rng = random.Random(20)
    clean = [random_text(rng, 100) for _ in range(20)]
    low_quality = [random_text(rng, 100).replace(" ", " | ") for _ in range(10)]
    benchmark_item = random_text(rng, 30)
    footer = random_text(rng, 12)
    bodies = [random_text(rng, 100) for _ in range(2)]
    dedup_cases = [
        f"{bodies[0]}\n{footer}",
        f"{bodies[1]}\n{footer}!",
        clean[0],
        f"{clean[1]} and more",
    ]
    texts = [
        *clean,
        *low_quality,
        *dedup_cases,
        f"{random_text(rng, 70)} {benchmark_item}",
        None,
        "",
    ]
    make_corpus(spark, [*texts, clean[2]], [*range(len(texts)), 2]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    _write_side_tables(
        spark,
        tmp_path,
        [(doc_id, int(doc_id < 20)) for doc_id in range(28)],
        [(0, benchmark_item)],
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    decoded = sorted(
        (row.doc_id, tokenizer.decode(np.frombuffer(row.token_ids, "<u4")[:-1]))
        for row in pieces
    )
    assert decoded == [*enumerate(clean), (30, dedup_cases[0]), (31, bodies[1])]


def test_detects_contamination_after_line_deduplication(spark, tmp_path):
    rng = random.Random(22)
    benchmark_item = "\n".join(random_text(rng, 15) for _ in range(3))
    texts = [
        *(
            f"{random_text(rng, 40)} {benchmark_item} {random_text(rng, 40)}"
            for _ in range(2)
        ),
        random_text(rng, 100),
    ]
    _write_side_tables(spark, tmp_path, [], [(0, benchmark_item)])

    deduplicated = corpus_pipeline.remove_repeated_lines(
        spark, make_corpus(spark, texts), str(tmp_path)
    )
    decontaminated = corpus_pipeline.decontaminate(spark, deduplicated, str(tmp_path))

    assert [
        benchmark_item in row.text for row in collect_sorted_by_id(deduplicated)
    ] == [True, False, False]
    assert [row.doc_id for row in decontaminated.collect()] == [2]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    _write_side_tables(spark, tmp_path, [(None, None)], [(None, None)])
    documents = make_corpus(spark, [*EDGE_CASE_TEXTS, "one\nand another"]).selectExpr(
        "*", "CAST(NULL AS BIGINT) AS n_chars"
    )
    *filtered, packed = (
        stage(spark, documents, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.dtypes == documents.dtypes for result in filtered)
    assert [result.count() for result in (*filtered, packed)] == [0, 9, 8, 10, 10]
    assert filtered[1].filter("doc_id = 9").select("text", "n_chars").first() == (
        "and another",
        11,
    )


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    rng = random.Random(21)
    texts = [random_text(rng, 100) for _ in range(6)]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    _write_side_tables(spark, tmp_path, [], [(0, texts[0])])
    arguments = ["--source", str(tmp_path), "--target", str(tmp_path / "target")]
    decontamination, packing = corpus_pipeline.STAGES[-2:]

    def failing_stage(_, docs, __):
        return docs.selectExpr(
            "IF(doc_id = 5, raise_error('interrupted'), doc_id) AS doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [decontamination, ("packing", failing_stage)]
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.main(arguments)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("decontamination", failing_stage), packing]
    )
    capsys.readouterr()
    corpus_pipeline.main(arguments)

    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [
        ["decontamination", "5"],
        ["packing", "5"],
        ["sequences", "1"],
    ]
    assert sorted(spark.read.parquet(report[-1][2]).first().doc_ids) == [1, 2, 3, 4, 5]
