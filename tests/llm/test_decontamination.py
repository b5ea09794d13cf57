"""Tests for BM25 retrieval against brute-force scoring, and for benchmark leak detection on synthetic documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlens import scratch
from cartlens.llm import corpus, decontamination, queries, wand
from cartlens.llm.ragged import Ragged
from tests.llm.support import (
    ODD_TEXTS,
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_dir, frame, rows_of, sorted_rows

ITEM_SCHEMA = "item_id bigint, question string, answer string"


def bm25(items: list[list[int]], query: list[int]) -> list[float]:
    doc_freqs = Counter(term for item in items for term in set(item))
    mean_length = np.mean([len(item) for item in items])

    def term_score(term: int, item: list[int]) -> float:
        idf = math.log(
            1 + (len(items) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * item.count(term)
            * 2.2
            / (item.count(term) + 1.2 * (0.25 + 0.75 * len(item) / mean_length))
        )

    return [
        sum(term_score(term, item) for term in set(query) & set(item)) for item in items
    ]


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("share", [0.2, 0.6, 1.0])
def test_wand_search_matches_brute_force(block_size, share):
    rng = np.random.default_rng(block_size)
    items, searches = (
        [(rng.zipf(1.3, rng.integers(1, 25)) % 200).tolist() for _ in range(n)]
        for n in (150, 60)
    )
    searches = [*searches, *items[:20], [], [999]]
    index = wand.Bm25Index(Ragged.of_rows(items, np.int64), share, math.inf, block_size)
    self_scores = [bm25(items, item)[row] for row, item in enumerate(items)]
    expected = {
        (query, row): score
        for query, terms in enumerate(searches)
        for row, score in enumerate(bm25(items, terms))
        if score >= share * self_scores[row] * (1 - 1e-12)
    }
    terms = Ragged.of_rows(searches, np.int64)
    term_ids = index.term_numbers(terms.values)
    known_terms = Ragged(term_ids, terms.offsets).where(term_ids >= 0)
    matches = index.search_spans(
        known_terms.values, known_terms.offsets[:-1], known_terms.offsets[1:]
    )
    assert {(query, row): score for query, row, score in matches} == pytest.approx(
        expected
    )


def test_detects_excerpt_regardless_of_passage_boundaries():
    item = random_words(300, 1)
    items = pa.table(
        {"item_id": [1], "question": [" ".join(item[:250])], "text": [" ".join(item)]}
    )
    scanner = decontamination.LeakScanner(items, decontamination.LeakDetectionConfig())
    for length, expected_leaks in ((13, 1), (12, 0)):
        excerpt = " ".join(item[100 : 100 + length])
        texts = [
            f"{random_text(before, 2)} {excerpt} {random_text(after, 3)}"
            for before in range(200)
            for after in (0, 70)
        ]
        assert set(scanner.scan(pa.array(texts)).value_lengths().to_pylist()) == {
            expected_leaks
        }


@pytest.mark.parametrize(
    "bytes_per_index", [1 << 20, 300], ids=["one index", "several"]
)
def test_detects_and_removes_contaminated_documents(
    spark, monkeypatch, bytes_per_index
):
    monkeypatch.setattr(decontamination, "BYTES_PER_INDEX", bytes_per_index)
    question = random_words(24, 1)
    answer = random_words(6, 2)
    item_text = " ".join(question + answer)
    chinese = "春天的花园里有几种颜色"
    rows = [(1, " ".join(question), " ".join(answer))] * 2 + [
        (2, None, random_text(20, 3)),
        (None, chinese, ""),
    ]
    items = frame(spark, [*rows, (3, None, None), (4, "one", None)], ITEM_SCHEMA)
    contaminated = {
        f"{random_text(300_000, 4)} {item_text}": [(1, 1.0, 1.0)],
        "“"
        + item_text.upper().replace(" ", "”,\n— ")
        + f" {random_text(20, 3)}": [(1, 1.0, 1.0), (2, None, 1.0)],
        item_text.replace(question[10], "edited"): [(1, 23 / 24, 1.0)],
        " ".join(question): [(1, 1.0, 0.0)],
        f"请问{chinese}呢？": [(None, 1.0, None)],
    }
    clean = [
        *ODD_TEXTS,
        " ".join(answer),
        " ".join(question[:9]),
        " ".join(sorted(question + answer)),
        random_text(900, 5),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*contaminated, *clean, *clean]]),
        "leaks",
        "score",
    )

    leaks_by_text = dict(
        rows_of(
            decontamination.with_leaks(
                docs, with_conflicting_columns(items, "text")
            ).select("text", "leaks")
        )
    )
    assert {
        text: [
            (leak["item_id"], leak["question_overlap"], leak["answer_overlap"])
            for leak in leaks
        ]
        for text, leaks in leaks_by_text.items()
    } == contaminated | dict.fromkeys(clean, [])
    assert Counter(rows_of(decontamination.decontaminate(docs, items))) == {
        (None, text, *["clutter"] * 3): 2 for text in clean
    }


def test_multiple_indexes_leave_one_materialized_copy_of_documents(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(decontamination, "BYTES_PER_INDEX", 300)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    texts = list(enumerate(random_text(30, seed) for seed in range(5)))
    items = frame(
        spark, [(item_id, text, None) for item_id, text in texts], ITEM_SCHEMA
    )
    result = decontamination.with_leaks(documents(spark, texts), items).select(
        "doc_id", "leaks.item_id"
    )
    assert sorted_rows(result) == [(doc_id, [doc_id]) for doc_id, _ in texts]
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 1


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, enumerate(ODD_TEXTS))
    assert decontamination.decontaminate(
        docs, frame(spark, [], ITEM_SCHEMA)
    ).count() == len(ODD_TEXTS)


def test_splits_text_into_question_and_answer(spark):
    parts = [
        ("Why? Say. ", "Answer: so."),
        ("Why? How?", " Thus. So."),
        ("One. Two.\n", "Three. "),
        ("Is 3.5.", ""),
    ]
    benchmark = frame(
        spark, enumerate([*map("".join, parts), None]), "item_id bigint, text string"
    )
    assert [
        row[1:] for row in sorted_rows(decontamination.split_question_answer(benchmark))
    ] == [*parts, ("", "")]


def test_corpus_leaks_match_substring_search(spark):
    input_dir = data_dir("sf0.01")

    def collect_normalized_texts(df, id_col: str) -> dict[int, str]:
        words_by_id = {
            row[id_col]: re.findall(r"[^\W_]+", row.text.lower())
            for row in df.collect()
        }
        return {row_id: f" {' '.join(words)} " for row_id, words in words_by_id.items()}

    items = collect_normalized_texts(corpus.load_benchmark(spark, input_dir), "item_id")
    docs = collect_normalized_texts(corpus.load_documents(spark, input_dir), "doc_id")
    expected = {
        doc_id: sorted(item for item in items if items[item] in text)
        for doc_id, text in docs.items()
    }
    assert {
        row.doc_id: row.item_ids
        for row in queries.benchmark_leaks(spark, input_dir).collect()
    } == expected
    assert any(expected.values())
