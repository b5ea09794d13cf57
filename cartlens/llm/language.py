"""Language identification: assign each text the language whose byte-level model compresses it best."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.ppm import MAX_ORDER, ContextTree, extract_byte_ngrams
from cartlens.llm.ragged import Ragged
from cartlens.llm.workers import (
    map_column,
    prepare_workers,
    broadcast_value,
    iter_slices,
    to_struct_array,
)

UNDETERMINED = "und"
ORDER = 3
TRAINING_BYTES = 32 << 20
# Low enough to keep a short text that fits several languages equally well.
MIN_SCORE = 0.2
# Longer texts are split into passages of this many characters, which are sampled independently.
PASSAGE_CHARS = 16_384
_BUCKETS_PER_HALVING = 16


@dataclass(frozen=True)
class LanguageModel:
    """One frozen context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: Ragged) -> np.ndarray:
        """Return code lengths in bits per text (row) and language (column). Each distinct n-gram is looked up once."""
        codes, ngrams = pd.factorize(
            extract_byte_ngrams(texts, self.order), size_hint=1 << 16
        )
        lengths = [texts.sums(tree.bits(ngrams)[codes]) for tree in self.trees.values()]
        return np.reshape(lengths, (len(self.trees), len(texts))).T

    def classify(self, texts: pa.Array) -> pa.StructArray:
        text_bytes = Ragged.of_bytes(texts)
        langs = np.full(len(text_bytes), UNDETERMINED, object)
        scores = np.zeros(len(text_bytes))
        min_bits = raw_bits = 8.0 * text_bytes.lengths
        if self.trees:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            bits = self.code_lengths(text_bytes)
            min_bits = bits.min(axis=1)
            log_evidence = np.logaddexp2.reduce(
                -np.column_stack([bits, raw_bits]), axis=1
            )
            langs[has_letter] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)[has_letter]
            ]
            scores[has_letter] = np.exp2(np.minimum(-min_bits - log_evidence, 0))[
                has_letter
            ]
        return to_struct_array(
            lang=pa.array(langs, pa.string()),
            score=scores,
            bits_per_byte=min_bits / np.maximum(text_bytes.lengths, 1),
        )

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column of ``lang``, ``score`` and ``bits_per_byte`` for the full, untruncated text.

        ``score`` is the probability of ``lang`` relative to the other languages and a random-bytes baseline, so
        it is near 0 for a script not seen in training. Ties go to the first language by name. The result is
        ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
        """
        broadcast_model = broadcast_value(spark, self)

        def identify_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.classify(texts)

        return map_column(
            text,
            identify_language,
            "struct<lang: string, score: double, bits_per_byte: double>",
        )


def _sample_training_passages(
    labelled_docs: DataFrame, training_bytes: int
) -> DataFrame:
    """Sample distinct passages totalling at most ``training_bytes``, with an equal budget for each language.

    Passages are hashed into buckets of geometrically decreasing size, so a corpus of any size has fewer than
    a thousand buckets per language. Buckets are selected from the smallest up if they fit the budget.
    """
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    passages = F.when(F.octet_length("text") > PASSAGE_CHARS, chunks).otherwise(
        F.array("text")
    )
    uniform = (F.shiftrightunsigned("hash", 11) + 1) / 2**53
    bucketed = (
        labelled_docs.select("lang", F.explode(passages).alias("text"))
        .withColumn("hash", F.xxhash64("text"))
        .withColumn("lot", F.floor(-F.log2(uniform) * _BUCKETS_PER_HALVING))
    )
    passage_sizes = bucketed.select(
        "lang", "lot", "hash", F.octet_length("text").alias("bytes")
    ).distinct()
    bucket_sizes = passage_sizes.groupBy("lang", "lot").agg(F.sum("bytes")).collect()
    budget_per_lang = training_bytes / max(
        len({lang for lang, _, _ in bucket_sizes}), 1
    )
    used_bytes = defaultdict(int)
    selected_buckets = []
    for lang, bucket, size in sorted(bucket_sizes, reverse=True):
        if used_bytes[lang] + size <= budget_per_lang:
            used_bytes[lang] += size
            selected_buckets.append(f"{bucket}:{lang}")
    if unsampled_langs := sorted(lang for lang, size in used_bytes.items() if not size):
        raise ValueError(
            f"training_bytes is too small to hold any lot of texts in {unsampled_langs}"
        )
    return (
        bucketed.where(F.concat_ws(":", "lot", "lang").isin(*selected_buckets))
        .select("lang", "text")
        .distinct()
    )


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in iter_slices(texts):
                    freqs = pc.value_counts(
                        extract_byte_ngrams(Ragged.of_bytes(texts[rows]), order)
                    )
                    yield pa.record_batch(
                        [pa.repeat(lang, len(freqs)), *freqs.flatten()],
                        ["lang", "gram", "n"],
                    )

    prepare_workers(sample.sparkSession)
    partial_counts = sample.mapInArrow(
        count_batch_ngrams, "lang string, gram bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()


def train_language_model(
    docs: DataFrame, order: int = ORDER, training_bytes: int = TRAINING_BYTES
) -> LanguageModel:
    """Fit a model on the rows of ``docs`` that have a non-null ``lang`` and a non-empty ``text``.

    ``training_bytes`` caps the sample size and therefore the model size, which is at most one n-gram per sampled
    byte and order. Sampling depends only on the texts, not on partitioning. Texts are deduplicated and long texts
    are sampled by passage, so neither duplicates nor long texts can dominate or exceed a language's budget.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labelled_docs = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & (F.col("text") != "")
    )
    counts = _count_ngrams(
        _sample_training_passages(labelled_docs, training_bytes), order
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified rows whose ``text`` matches a trained language with a score of at least ``min_score``.

    An empty model cannot classify, so it only drops texts that contain no letters.
    """
    if not model.trees:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict(docs.sparkSession, "text")
    return docs.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
