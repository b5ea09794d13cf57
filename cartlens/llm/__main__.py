"""CLI for the corpus operators (``python -m cartlens.llm``): read a Parquet table and write to a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm import corpus, decontamination, line_dedup, queries, token_store, warc
from cartlens.llm.chat import format_conversations
from cartlens.llm.embedding_dedup import EmbeddingIndex
from cartlens.llm.extraction import train_labeller
from cartlens.llm.jaccard import drop_near_duplicates
from cartlens.llm.language import train_language_model
from cartlens.session import job_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.archived_pages,
        queries.byte_pair_round_trip,
        queries.predicted_languages,
        queries.benchmark_leaks,
        queries.embedding_duplicates,
        queries.page_texts,
        queries.stored_tokens,
        queries.deduplicated_lines,
        queries.near_duplicate_groups,
    )
}


def archive(pages: DataFrame, output: str) -> None:
    """Write pages as seekable WARC files with an index."""
    warc.write_archive(pages, output)


def extract(pages: DataFrame, output: str) -> None:
    """Replace each page's HTML with its extracted main text."""
    text = train_labeller(pages).main_text(pages.sparkSession, "html")
    pages.withColumn("text", text).drop("html").write.parquet(output)


def identify_languages(docs: DataFrame, output: str) -> None:
    """Train on documents with a lang label and add a predicted language to every document."""
    docs.withColumn(
        "predicted", train_language_model(docs).predict(docs.sparkSession, "text")
    ).write.parquet(output)


def dedup_lines(docs: DataFrame, output: str) -> None:
    """Deduplicate lines shared by many documents, keeping each in only one document."""
    line_dedup.dedup_lines(docs).write.parquet(output)


def dedup_texts(docs: DataFrame, output: str) -> None:
    """Keep one document from each group of near-duplicates."""
    drop_near_duplicates(docs).write.parquet(output)


def decontaminate(docs: DataFrame, output: str, benchmark: str) -> None:
    """Drop documents that contain a benchmark item."""
    items = docs.sparkSession.read.parquet(benchmark)
    if not {"question", "answer"} <= set(items.columns):
        items = decontamination.split_question_answer(items)
    decontamination.decontaminate(docs, items).write.parquet(output)


def tokenize(docs: DataFrame, output: str) -> None:
    """Tokenize documents and write the token IDs as indexed ORC files."""
    token_store.write_tokens(
        docs, output, corpus.tokenizer_file(queries.TOKENIZER_FILE), queries.END_ID
    )


def format_chats(turns: DataFrame, output: str) -> None:
    """Write conversations as training samples with a loss mask."""
    format_conversations(turns).write.parquet(output)


def dedup_embeddings(vectors: DataFrame, output: str) -> None:
    """Group near-duplicate embeddings and flag one per group to keep."""
    EmbeddingIndex.of(vectors).duplicates().write.parquet(output)


JOBS = {
    job.__name__.replace("_", "-"): job
    for job in (
        archive,
        extract,
        identify_languages,
        dedup_lines,
        dedup_texts,
        decontaminate,
        tokenize,
        format_chats,
        dedup_embeddings,
    )
}
# These commands read an input directory and return the DataFrame to write.
READERS = {"unarchive": warc.read_pages} | REPORTS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cartlens.llm", description="Prepare training data for language models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in (JOBS | READERS).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="Parquet table" if name in JOBS else "folder to read",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    subparsers.choices["decontaminate"].add_argument(
        "--benchmark",
        required=True,
        help="Parquet table of item_id and either text, or question and answer",
    )
    options = vars(parser.parse_args(argv))
    name = options.pop("command")
    input_path = options.pop("input")
    with job_session(f"cartlens {name}", spark) as session:
        if name in JOBS:
            JOBS[name](session.read.parquet(input_path), **options)
        else:
            READERS[name](session, input_path).write.parquet(options["output"])


if __name__ == "__main__":
    main()
