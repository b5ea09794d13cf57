"""Tests for PPM code lengths against a reference implementation, and for language prediction on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from cartlens.llm import corpus, language, queries
from cartlens.llm.ppm import ContextTree, extract_byte_ngrams
from cartlens.llm.ragged import Ragged
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import data_dir, frame, rows_of, sorted_rows, write_table

SCHEMA = "doc_id bigint, text string, lang string"
# Two synthetic languages.
TRAINING = [(1, "aba aab abba baa " * 20, "aa"), (2, "xyz zyx xxy zzy " * 20, "xx")]


def as_bytes(texts: list[str]) -> Ragged:
    return Ragged.of_bytes(pa.array(texts, pa.string()))


def tree_of(texts: list[str], order: int) -> ContextTree:
    return ContextTree(
        *np.unique(extract_byte_ngrams(as_bytes(texts), order), return_counts=True),
        order,
    )


def reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def get_coding_steps(doc: str) -> list[tuple[list[bytes], int]]:
        data = b"\xff" * order + doc.encode()
        return [
            ([data[i - k : i] for k in range(order, -1, -1)], data[i])
            for i in range(order, len(data))
        ]

    counts = defaultdict(Counter)
    for contexts, symbol in (
        step for doc in training_texts for step in get_coding_steps(doc)
    ):
        for context in contexts:
            counts[context][symbol] += 1
    bits = 0.0
    for contexts, symbol in get_coding_steps(text):
        excluded = set()
        for context in contexts:
            candidates = {
                other: count
                for other, count in counts[context].items()
                if other not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(symbol, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if symbol in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@given(
    strategies.lists(
        strategies.text("ab é\x00", min_size=1, max_size=40), min_size=1, max_size=3
    ),
    strategies.lists(strategies.text("abc é\x00漢", max_size=20), max_size=3),
    strategies.integers(0, 6),
)
@settings(deadline=None, database=None)
def test_code_lengths_match_reference(training_texts, texts, order):
    bits = language.LanguageModel(
        {"one": tree_of(training_texts, order)}, order
    ).code_lengths(as_bytes(texts))
    assert bits[:, 0] == pytest.approx(
        [reference_bits(training_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"abr", b"cad", b"zab", b"zzz"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
    assert np.exp2(-tree_of(["abracadabra"], 3).bits(ngrams)).sum() == pytest.approx(1)


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    labels = dict(
        rows_of(corpus.load_documents(spark, input_dir).select("doc_id", "lang"))
    )
    rows = queries.predicted_languages(spark, input_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(b"%d" % key) % 3 == 1 for key in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (key, "aba aab", "secret" if zlib.crc32(b"%d" % key) % 3 == 1 else "seen")
        for key in range(30)
    ]
    write_table(tmp_path / "documents.parquet", rows, SCHEMA)
    assert {
        row.lang_pred
        for row in queries.predicted_languages(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_handles_edge_case_rows_ties_and_unknown_scripts(spark):
    labelled = [
        *TRAINING,
        (3, TRAINING[0][1], "twin"),
        (4, None, "zz"),
        (5, "", "zz"),
        (None, "qqq", None),
    ]
    model = language.train_language_model(
        with_conflicting_columns(frame(spark, labelled, SCHEMA), "lot", "gram", "n")
    )
    assert list(model.trees) == ["aa", "twin", "xx"]

    texts = [
        None,
        "",
        "12 + 3!",
        "abba",
        "zyx " * 600_000,
        "漢字かな交じり文",
        "zyx",
        "zyx",
    ]
    docs = with_conflicting_columns(
        frame(spark, [(key, text, None) for key, text in enumerate(texts)], SCHEMA),
        "score",
    )
    predictions = docs.select(model.predict(spark, "text").alias("verdict")).select(
        "verdict.lang", "verdict.score"
    )
    langs, scores = zip(*rows_of(predictions))
    assert langs[:5] == ("und", "und", "und", "aa", "xx")
    assert scores == pytest.approx([0, 0, 0, 0.5, 1, 0, 1, 1], abs=0.01)
    assert sorted_rows(language.filter_known_languages(docs, model)) == [
        sorted_rows(docs)[key] for key in (3, 4, 6, 7)
    ]


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = frame(spark, [(1, "words", None), (2, "123", None)], SCHEMA)
    model = language.train_language_model(docs)
    assert rows_of(docs.select(model.predict(spark, "text")["lang"])) == [
        ("und",),
        ("und",),
    ]
    assert rows_of(language.filter_known_languages(docs, model)) == [(1, "words", None)]


def test_training_sample_respects_byte_limit_regardless_of_partitioning(spark):
    docs = corpus.load_documents(spark, data_dir("sf0.01")).select("lang", "text")
    sample = sorted_rows(language._sample_training_passages(docs, 200_000))
    assert 150_000 < sum(len(text.encode()) for _, text in sample) <= 200_000
    assert sample == sorted_rows(
        language._sample_training_passages(docs.repartition(5), 200_000)
    )
    with pytest.raises(ValueError, match="too small"):
        language.train_language_model(frame(spark, TRAINING, SCHEMA), training_bytes=10)


def test_learns_language_from_single_large_document_or_only_duplicates(spark):
    rows = [
        (1, random_text(60_000, 1), "huge"),
        *[(2, "漢字かな交じり文 " * 20, "copied")] * 1000,
    ]
    docs = frame(spark, rows, SCHEMA)
    sample = rows_of(language._sample_training_passages(docs, 200_000))
    assert (
        len(sample) == len(set(sample))
        and sum(len(text.encode()) for _, text in sample) <= 200_000
    )

    model = language.train_language_model(docs, training_bytes=200_000)
    assert model.classify(pa.array([random_text(20, 2), "かな漢字"])).field(
        "lang"
    ).to_pylist() == ["huge", "copied"]
