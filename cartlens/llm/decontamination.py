"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25. Each document is split into overlapping passages, and each passage retrieves
all items that score above their threshold. Candidates are then verified by their question and answer overlap with
the text around the passage. Matching ignores case, punctuation and whitespace. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartlens.llm.ragged import concat_ranges, run_bounds
from cartlens.llm.shingles import hash_ngrams, hash_alphanumeric_tokens
from cartlens.llm.wand import Bm25Index
from cartlens.llm.workers import map_column, broadcast_value
from cartlens.scratch import IterationCheckpoints

# Approximate text size per index; memory usage is about 10x this. Larger benchmarks are sharded across indexes.
BYTES_PER_INDEX = 16 << 20

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": "int64",
            "score": "double",
            "question_overlap": "double",
            "answer_overlap": "double",
        }
    )
)
# In priority order, a question ends before the last "Answer:", at the last question mark, or before the last sentence.
_QUESTION_PATTERNS = (
    r"(?is)^(.+)\banswer\s*:",
    r"(?s)^(.*[?？])",
    r"(?s)^(.*(?:[.!]\s|[\n。]))\s*\S",
)


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Settings for candidate retrieval and leak verification.

    Terms are n-grams of ``term_words`` words. Each passage has ``passage_terms`` terms and overlaps the next
    by half. ``score_share`` and ``enough_terms`` set the ``Bm25Index`` thresholds.

    A word in an item overlaps if it belongs to a term that also appears in the document. An item has leaked
    if both its question and answer overlap by at least ``least_overlap``; if one of them does and at least
    ``least_words`` words overlap in total; or if at least ``run_words`` consecutive words overlap.
    """

    term_words: int = 3
    passage_terms: int = 128
    score_share: float = 0.25
    enough_terms: float = 6
    least_overlap: float = 0.6
    least_words: int = 10
    run_words: int = 13


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``, keeping ``item_id``. A single sentence has an empty answer."""
    text = F.coalesce("text", F.lit(""))
    question = F.coalesce(
        *(
            F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
            for pattern in _QUESTION_PATTERNS
        ),
        text,
    )
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


class LeakScanner:
    """Scans batches of texts for leaked benchmark items within a single Spark task."""

    def __init__(self, items: pa.Table, config: LeakDetectionConfig) -> None:
        words = hash_alphanumeric_tokens(items["text"].combine_chunks())
        indexed_rows = np.flatnonzero(words.lengths >= config.term_words)
        self._rules = config
        self._item_ids = items["item_id"].take(indexed_rows).to_pylist()
        self._question_words = hash_alphanumeric_tokens(
            items["question"].combine_chunks()
        ).lengths[indexed_rows]
        self._terms = hash_ngrams(words.take(indexed_rows), config.term_words)
        self._index = (
            Bm25Index(self._terms, config.score_share, config.enough_terms)
            if len(indexed_rows)
            else None
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        leaks: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for row, item, score, context_terms in (
            self._retrieve(texts) if self._index else ()
        ):
            is_better = item not in leaks[row] or score > leaks[row][item]["score"]
            if is_better and (overlaps := self._verify(item, context_terms)):
                leaks[row][item] = {
                    "item_id": self._item_ids[item],
                    "score": score,
                    **overlaps,
                }
        return pa.array([list(row_leaks.values()) for row_leaks in leaks], _LEAKS_TYPE)

    def _retrieve(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield the row index, item index, score and surrounding terms for each passage hit."""
        terms = hash_ngrams(hash_alphanumeric_tokens(texts), self._rules.term_words)
        stride = self._rules.passage_terms // 2
        passage_counts = np.maximum(-(-terms.lengths // stride) - 1, 1)
        rows = np.repeat(np.arange(len(terms)), passage_counts)
        passage_offsets = stride * concat_ranges(0, passage_counts)
        starts = terms.offsets[rows] + passage_offsets
        ends = np.minimum(starts + 2 * stride, terms.offsets[rows + 1])

        term_ids = self._index.term_numbers(terms.values)
        matched = np.flatnonzero(term_ids >= 0)
        for passage, item, score in self._index.search_spans(
            term_ids[matched], *np.searchsorted(matched, [starts, ends])
        ):
            row = rows[passage]
            offset = passage_offsets[passage]
            margin = len(self._terms[item])
            yield row, item, score, terms[row][
                max(offset - margin, 0) : offset + 2 * stride + margin
            ]

    def _verify(self, item: int, context_terms: np.ndarray) -> dict | None:
        config = self._rules
        term_matches = np.isin(self._terms[item], context_terms)
        word_matches = np.convolve(term_matches, np.ones(config.term_words)) > 0
        question_overlap, answer_overlap = (
            float(part.mean()) if len(part) else None
            for part in np.split(word_matches, [self._question_words[item]])
        )
        meets_threshold = [
            overlap >= config.least_overlap
            for overlap in (question_overlap, answer_overlap)
            if overlap is not None
        ]
        runs = run_bounds(term_matches)
        longest_run = (
            np.diff(runs)[term_matches[runs[:-1]]].max() + config.term_words - 1
        )
        if (
            all(meets_threshold)
            or (any(meets_threshold) and word_matches.sum() >= config.least_words)
            or longest_run >= config.run_words
        ):
            return {
                "question_overlap": question_overlap,
                "answer_overlap": answer_overlap,
            }
        return None


def _build_scanners(
    items: DataFrame, config: LeakDetectionConfig
) -> Iterator[LeakScanner]:
    text = F.concat_ws(" ", "question", "answer")
    items = items.select(
        F.col("item_id").cast("bigint"), "question", text.alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    num_shards = (total_bytes or 0) // BYTES_PER_INDEX + 1
    for shard in range(num_shards):
        yield LeakScanner(
            items.where(
                F.pmod(F.xxhash64(*items.columns), num_shards) == shard
            ).toArrow(),
            config,
        )


def _leaks_column(scanner: Broadcast[LeakScanner]) -> Column:
    def scan_for_leaks(texts: pa.Array) -> pa.Array:
        return scanner.value.scan(texts)

    return map_column(
        "text", scan_for_leaks, from_arrow_type(_LEAKS_TYPE).simpleString()
    )


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
    name: str = "leaks",
) -> DataFrame:
    """Add or replace column ``name`` with the ``items`` (``item_id``, ``question``, ``answer``) found in ``text``.

    The column is an array of structs with ``item_id``, the best BM25 ``score``, ``question_overlap`` and
    ``answer_overlap``, sorted by ascending ID. A null or empty question or answer has a null overlap and is not
    required to match. Items shorter than one term never match, and duplicate items count once. Each row of
    ``docs`` is scanned independently and in full. The array is empty if the text is null or empty, or if there
    are no items.

    Benchmarks larger than ``BYTES_PER_INDEX`` are sharded across multiple indexes, with one pass over the
    documents per shard. Each pass's checkpoint replaces the previous one.
    """
    spark = docs.sparkSession
    scanners = _build_scanners(items, config)
    checkpoints = IterationCheckpoints()
    broadcast_scanner = broadcast_value(spark, next(scanners))
    docs = docs.withColumn(name, _leaks_column(broadcast_scanner))
    for scanner in scanners:
        docs = checkpoints.store(docs)
        broadcast_scanner.unpersist()
        broadcast_scanner = broadcast_value(spark, scanner)
        docs = docs.withColumn(name, F.concat(name, _leaks_column(broadcast_scanner)))
    return docs.withColumn(name, F.sort_array(name))


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop documents in which ``with_leaks`` finds a benchmark item, leaving the remaining rows unchanged."""
    leaks_col = f"leaks_{uuid4().hex}"
    return (
        with_leaks(docs, items, config, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
