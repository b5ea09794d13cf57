"""Tests for the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from cartlens.llm import corpus, divide_skip, jaccard, postings
from cartlens.llm.components import UnionFind
from cartlens.llm.ragged import Ragged
from cartlens.llm.shingles import shingle_sets
from tests.llm.support import (
    ODD_TEXTS,
    documents,
    random_words,
    random_text,
    reference_components,
    tricky_texts,
    with_conflicting_columns,
)
from tests.support import rows_of, sorted_rows

small_sets = strategies.sets(strategies.integers(0, 25), min_size=1).map(sorted)


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def near_duplicate_texts() -> list[str | None]:
    """Generate clusters of near-duplicate texts on both sides of the similarity thresholds.

    Also includes a transitive chain, shared boilerplate, exact duplicates and pairs exactly at a threshold.
    """
    rng, texts = Random(1), list(ODD_TEXTS) * 2
    for seed, (length, copies, max_edits) in enumerate(
        [(120, 70, 3), (60, 25, 2), (200, 12, 6), (90, 2, 1)]
    ):
        for _ in range(copies):
            words = random_words(length, seed)
            for _ in range(rng.randint(1, max_edits)):
                words[rng.randrange(length)] = rng.choice("xyz")
            texts.append(" ".join(words))
    chain = random_words(300, 10)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        f"{random_text(30, 11)} {random_text(rng.randint(0, 8), seed)}"
        for seed in range(100, 140)
    ]
    texts += [random_text(50, 12)] * 30 + [
        random_text(50, 12).upper(),
        "a b",
        "A  b",
        "b a",
        "a b c",
    ]
    texts += [random_text(length, 13) for length in (11, 12)] + [
        random_text(length, 14) for length in (12, 14)
    ]
    texts += [random_text(30_000, 15), random_text(29_000, 15)]
    rng.shuffle(texts)
    return texts


@given(
    strategies.lists(tricky_texts | strategies.text("ab ", max_size=60), max_size=8),
    strategies.integers(1, 5),
)
@settings(deadline=None, database=None)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [
        set(row.tolist())
        for row in shingle_sets(pa.array(["cut off", *texts], pa.string())[1:], width)
    ]
    exact = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@given(
    strategies.lists(small_sets, min_size=1, max_size=12),
    small_sets,
    strategies.integers(1, 12),
)
@settings(deadline=None, database=None)
@pytest.mark.parametrize("probe_cost", [0.0, 0.3, 100.0])
def test_divide_skip_counts_occurrences(probe_cost, sets, query, min_count):
    counts = Counter(value for values in sets for value in values)
    assert divide_skip.merge_skip(sets, min_count) == {
        value: n for value, n in counts.items() if n >= min_count
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divide_skip, "PROBE_COST", probe_cost)
        rows, overlaps = divide_skip.InvertedLists(
            Ragged.of_rows(sets, np.int64)
        ).search(np.array(query), min_count)
    true_overlaps = {
        row: len(set(values) & set(query)) for row, values in enumerate(sets)
    }
    assert dict(zip(rows, overlaps)) == {
        row: count for row, count in true_overlaps.items() if count >= min_count
    }


@given(
    strategies.lists(
        strategies.tuples(*[strategies.integers(0, 29)] * 2), min_size=1, max_size=40
    )
)
@settings(deadline=None, database=None)
def test_union_find_matches_reference_components(edges):
    union_find = UnionFind(30)
    for batch in np.array_split(np.array(edges), 2):
        union_find.join(*batch.T)
    assert dict(enumerate(union_find.roots)) == reference_components(range(30), edges)


@pytest.mark.parametrize(
    "width, threshold, tile", [(3, "0.9", 6), (5, "0.8", 250), (1, "1", 6)]
)
def test_components_and_edges_match_brute_force(
    spark, as_if_large, monkeypatch, width, threshold, tile
):
    monkeypatch.setattr(jaccard, "DOCUMENTS_PER_TILE", tile)
    monkeypatch.setattr(postings, "COMMON_DOCUMENTS", 30)
    monkeypatch.setattr(postings, "SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", 8000)
    monkeypatch.setattr(corpus, "BROADCAST_IDS", 0)
    texts = dict(enumerate(near_duplicate_texts(), -20))
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    canonical = {
        key: min(other for other in sets if sets[other] == s) if s else key
        for key, s in sets.items()
    }
    overlaps = {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b]
    }
    similarities = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    edges = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }
    assert Fraction(threshold) in edges.values()

    join = jaccard.JaccardJoin.of(
        documents(spark, texts.items()), width, float(threshold)
    )
    components = reference_components(sets, edges)
    assert sorted_rows(join.groups()) == [
        (doc_id, len(sets[doc_id]), canonical[doc_id], components[doc_id])
        for doc_id in sets
    ]
    assert sorted_rows(join.links()) == [
        (a, b, float(similarity))
        for (a, b), similarity in edges.items()
        if (canonical[a], canonical[b]) == (a, b)
    ]


def test_near_duplicate_cluster_skips_cross_tile_comparisons(spark, monkeypatch):
    captured, original = {}, jaccard._deal
    monkeypatch.setattr(
        jaccard,
        "_deal",
        lambda df, keys, name: captured.setdefault(name, original(df, keys, name)),
    )
    words = random_words(150, 1)
    texts = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(6000)
    ]
    components = jaccard.JaccardJoin.of(documents(spark, enumerate(texts))).groups()
    assert rows_of(components.groupBy("component_id").count()) == [(0, 6000)]
    assert (
        captured["lane"].select("lane").distinct().count() == 24
        and captured["party"].isEmpty()
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, random_text(50, 1)),
        *[(3, random_text(49, 1))] * 2,
        (None, "x"),
        (7, None),
        (8, ""),
        (9, "a"),
        (9, "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id", "shingles", "anchor"
    ).select("anchor", "*")
    deduped = jaccard.drop_near_duplicates(docs.toDF("first", *docs.columns[1:]))
    assert [row[1:3] for row in sorted_rows(deduped)] == [
        (3, random_text(49, 1)),
        (7, None),
        (8, ""),
        (9, "b"),
    ]
    assert deduped.columns == ["first", *docs.columns[1:]]
