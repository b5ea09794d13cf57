"""Queries that run each operator over its full table, reporting lengths and digests in place of large outputs.

These reports verify that no data was lost and allow two runs to be compared row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartlens.llm import corpus, token_store, warc
from cartlens.llm.bpe import BytePairCodec, pack_ids
from cartlens.llm.chat import SAMPLE_SCHEMA, TaggedTemplate, format_conversations
from cartlens.llm.decontamination import split_question_answer, with_leaks
from cartlens.llm.embedding_dedup import EmbeddingIndex
from cartlens.llm.extraction import train_labeller
from cartlens.llm.jaccard import JaccardJoin
from cartlens.llm.language import train_language_model
from cartlens.llm.line_dedup import dedup_lines
from cartlens.llm.ragged import Ragged
from cartlens.llm.workers import map_column, iter_slices
from cartlens.scratch import materialize, scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "n_turns": "int64",
        "turns_sha256": "string",
        "loss_chars": "int64",
        "loss_sha256": "string",
        "formatted_chars": "int64",
    }
)
_DIGESTS_PER_BATCH = 1000
_PART_COLUMNS = ("first_turn", "text", "loss_mask")
_DIGESTS_OR_PARTS_SCHEMA = pa.schema(
    [*_CHAT_DIGEST_SCHEMA, *map(SAMPLE_SCHEMA.field, _PART_COLUMNS)]
)


def _pack_little_endian(ids_col: str) -> Column:
    """Pack an array of token ids into binary, using four little-endian bytes per id."""

    def pack_lists(id_lists: pa.Array) -> pa.Array:
        return pack_ids(Ragged.of_lists(id_lists))

    return map_column(ids_col, pack_lists, "binary")


def _count_packed_tokens(ids_col: str) -> Column:
    return F.shiftright(F.length(ids_col), 2).cast("bigint").alias("n_tokens")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back each record's type, payload size and payload digest."""
    path = scratch_path(spark)
    warc.write_archive(corpus.load_pages(spark, data_dir), path)
    records = warc.read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    codec = BytePairCodec(spark, corpus.tokenizer_file(RANK_FILE))
    docs = corpus.load_documents(spark, data_dir)
    return docs.select(
        "doc_id", codec.round_trip("text", packed=True).alias("trip")
    ).select(
        "doc_id",
        _count_packed_tokens("trip.ids"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    docs = corpus.load_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    prediction = train_language_model(docs.where(~is_held_out)).predict(spark, "text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.bits_per_byte",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items, and maximum score and overlaps."""
    docs = corpus.load_documents(spark, data_dir).select("doc_id", "text")
    return with_leaks(
        docs, split_question_answer(corpus.load_benchmark(spark, data_dir))
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        *(
            F.array_max(f"leaks.{name}").alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, duplicate group and keep flag at a cosine similarity threshold of 0.9."""
    return EmbeddingIndex.of(corpus.load_embeddings(spark, data_dir)).duplicates()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = corpus.load_pages(spark, data_dir)
    texts = pages.select(
        "page_id", "url", train_labeller(pages).main_text(spark, "html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's start offset, token count and checksum."""
    docs = corpus.load_documents(spark, data_dir)
    path = scratch_path(spark)
    token_store.write_tokens(docs, path, corpus.tokenizer_file(TOKENIZER_FILE), END_ID)
    packed = token_store.read_tokens(spark, path).select(
        "doc_id", _pack_little_endian("ids").alias("bytes")
    )
    token_counts = packed.select(
        "doc_id", _count_packed_tokens("bytes"), F.crc32("bytes").alias("ids_crc32")
    )
    return token_store.with_start_offset(token_counts).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number of common lines dropped and a digest of the remaining text."""
    docs = dedup_lines(corpus.load_documents(spark, data_dir).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    groups = JaccardJoin.of(
        corpus.load_documents(spark, data_dir), width=3, threshold=0.9
    ).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def _chat_digest(conv_id: int, samples: Iterable[dict]) -> dict:
    template = TaggedTemplate()
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for sample in samples:
        messages = template.parse(sample["text"])
        masked = "".join(
            template.unescape(sample["text"][span["start"] : span["end"]])
            for span in sample["loss_mask"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        )
        loss_hash.update(masked.encode())
        n_turns += len(messages)
        loss_chars += len(masked)
        formatted_chars += len(sample["text"])
    digest = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_CHAT_DIGEST_SCHEMA.names, digest))


def _digest_whole_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the digest of each single-sample conversation, passing other samples through."""
    for samples in (
        batch[rows].to_pylist()
        for batch in batches
        for rows in iter_slices(batch["text"])
    ):
        rows = [
            _chat_digest(sample["conv_id"], [sample]) if sample["is_whole"] else sample
            for sample in samples
        ]
        yield pa.RecordBatch.from_pylist(rows, _DIGESTS_OR_PARTS_SCHEMA)


def _digest_long_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    samples = (
        row
        for batch in batches
        for rows in iter_slices(batch["text"])
        for row in batch[rows].to_pylist()
    )
    digests = (
        _chat_digest(*group) for group in groupby(samples, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _CHAT_DIGEST_SCHEMA)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then parse the output and hash each conversation's turns and loss-mask spans.

    Single-sample conversations are hashed in the task that renders them. SHA-256 has no partial aggregation, so
    the samples of a longer conversation are materialized and streamed through one task in order, one at a time.
    """
    is_whole = F.size("spans") == F.col("n_turns")
    samples = format_conversations(turns).select(
        "conv_id", *_PART_COLUMNS, is_whole.alias("is_whole")
    )
    first_pass = materialize(
        samples.mapInArrow(
            _digest_whole_chats, from_arrow_schema(_DIGESTS_OR_PARTS_SCHEMA)
        )
    )
    is_part = F.col("first_turn").isNotNull()
    parts = first_pass.where(is_part).select("conv_id", *_PART_COLUMNS)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    long_chat_digests = sorted_parts.mapInArrow(
        _digest_long_chats, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )
    return first_pass.where(~is_part).drop(*_PART_COLUMNS).union(long_chat_digests)
