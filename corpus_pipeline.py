"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate, then tokenize.

Each stage takes the session, the previous stage's output, and the input directory. All but the last
preserve their input columns, so any of them can be skipped or run on its own.

``python corpus_pipeline.py --input tables --output prepared`` checkpoints each stage and resumes if interrupted.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import storage
from cartlens.llm import corpus
from cartlens.llm.bpe import BytePairCodec
from cartlens.llm.decontamination import decontaminate, split_question_answer
from cartlens.llm.jaccard import drop_near_duplicates
from cartlens.llm.language import filter_known_languages, train_language_model
from cartlens.llm.line_dedup import dedup_lines
from cartlens.llm.queries import RANK_FILE
from cartlens.scratch import IterationCheckpoints, temporary_tables
from cartlens.session import job_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, and keep any document in a known language.

    Texts that are null, empty or contain no letters are dropped. Rows are classified independently and not modified.
    """
    return filter_known_languages(docs, train_language_model(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents from all but one of them, and recompute ``n_chars``.

    Documents left with no lines are retained. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    return dedup_lines(docs, counts=False).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents linked by Jaccard similarity >= 0.8 on five-word shingles.

    Null and blank texts are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are retained."""
    return decontaminate(
        docs, split_question_answer(corpus.load_benchmark(spark, sf_dir))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` (empty for null text) and whether they decode to the original text."""
    codec = BytePairCodec(spark, corpus.tokenizer_file(RANK_FILE))
    return docs.select(
        "doc_id", "lang", "source", "text", codec.round_trip("text").alias("trip")
    ).select(
        "doc_id",
        "lang",
        "source",
        "trip.ids",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        (F.col("trip.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_test_items),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory.

    Once a checkpoint is complete, the previous one and the stage's intermediate tables are deleted, so at most
    two copies of the corpus are stored at a time.
    """
    docs = corpus.load_documents(spark, sf_dir)
    checkpoints = IterationCheckpoints()
    for _, stage in STAGES:
        with temporary_tables():
            docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs


def _input_fingerprint(spark: SparkSession, data_dir: str) -> bytes:
    """Hash the path, size and modification time of every input file, without reading file contents."""
    table_paths = [f"{data_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_paths)
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    ).encode()


def _get_or_compute_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the completed output path under ``folder``, computing it if needed. Incomplete attempts are skipped."""
    for attempt in count(1):
        path = f"{folder}/attempt-{attempt}"
        if not storage.exists(spark, path):
            with temporary_tables():
                compute().write.parquet(path)
            storage.write_file(spark, f"{path}/_finished")
        if storage.exists(spark, f"{path}/_finished"):
            return path


def run_resumably(spark: SparkSession, data_dir: str, output: str) -> dict[str, str]:
    """Run all stages like ``run``, but retain every result under ``output`` and return each stage's output path.

    A rerun with the same ``output`` resumes after the last completed stage, or raises ``ValueError`` if the
    input files have changed since the first run.
    """
    fingerprint_path = f"{output}/_input"
    fingerprint = _input_fingerprint(spark, data_dir)
    if not storage.exists(spark, fingerprint_path):
        storage.write_file(spark, fingerprint_path, fingerprint)
    elif storage.read_file(spark, fingerprint_path) != fingerprint:
        raise ValueError(
            f"{output} holds the results of other input files; choose a new folder"
        )
    docs = corpus.load_documents(spark, data_dir)
    stage_paths = {}
    for name, stage in STAGES:
        stage_paths[name] = _get_or_compute_stage(
            spark, f"{output}/{name}", partial(stage, spark, docs, data_dir)
        )
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a clean corpus."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results; give it again to resume",
    )
    args = parser.parse_args(argv)
    with job_session("cartlens corpus pipeline", spark) as session:
        for name, path in run_resumably(session, args.input, args.output).items():
            print(f"{name}: {session.read.parquet(path).count()} documents in {path}")


if __name__ == "__main__":
    main()
