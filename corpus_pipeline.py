"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source folder, which also contains the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns. Null and empty texts are dropped
in the first stage, and duplicate rows in the third.

Usage: ``spark-submit corpus_pipeline.py --source FOLDER --target FOLDER``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cleansheet.files import Folder
from cleansheet.llm.decontamination import drop_contaminated, with_passages
from cleansheet.llm.jaccard_join import drop_near_duplicates
from cleansheet.llm.line_dedup import drop_repeated_lines
from cleansheet.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from cleansheet.llm.quality_rules import drop_low_quality_documents
from cleansheet.llm.queries import read_table
from cleansheet.llm.scratch import workspace, write_rows
from cleansheet.runtime import scratch_scope
from cleansheet.session import build_session

_COMPLETE = "_COMPLETE"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from ``labels``."""
    return drop_low_quality_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one edit of an earlier line, drop the documents this leaves blank, and update ``n_chars``."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of the five-word shingles of a ``benchmark`` item or one of its passages.

    Passages are matched too because line deduplication may have left only some lines of a quoted item.
    """
    return drop_contaminated(
        docs, with_passages(read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their pieces, with token ids and a checksum, into 2,048-token sequences."""
    return pack_pieces(split_into_pieces(docs)).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        with workspace(spark) as materialise:
            docs = materialise(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Write each stage's output and the assembled ``sequences`` under ``target``, and return the paths by stage name.

    Stages already completed in ``target`` are skipped, so an interrupted job resumes where it stopped. Each attempt
    writes to a new folder and nothing is overwritten. Use a separate target for each source.
    """
    docs, output_paths = read_table(spark, source), {}
    for name, stage in [
        *STAGES,
        ("sequences", lambda _, pieces, __: assemble_sequences(pieces)),
    ]:
        stage_dir = Folder(spark, f"{target}/{name}")
        if not stage_dir.find(f"*/{_COMPLETE}"):
            attempt = f"attempt-{len(stage_dir.find('*'))}"
            with scratch_scope():
                write_rows(stage(spark, docs, source), f"{stage_dir.path}/{attempt}")
            stage_dir.touch(f"{attempt}/{_COMPLETE}")
        output_paths[name] = stage_dir.find(f"*/{_COMPLETE}")[0].removesuffix(
            f"/{_COMPLETE}"
        )
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def main(arguments: Sequence[str] | None = None) -> None:
    """Run :func:`publish` from the command line, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="the folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--target",
        required=True,
        help="a new folder, or that of an interrupted run to resume",
    )
    options = parser.parse_args(arguments)
    spark = build_session("corpus_pipeline")
    for name, path in publish(spark, options.source, options.target).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
