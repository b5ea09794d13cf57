"""Tests for line deduplication on synthetic documents."""

from __future__ import annotations

from random import Random

from cartlens.llm import corpus, queries
from cartlens.llm.line_dedup import dedup_lines
from cartlens.sql_specs import sql_spec
from tests.llm.support import (
    ODD_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, sorted_rows, write_table

NOTICE = "This notice stands in many documents: ÄB"


def test_key_normalization_thresholds_and_skewed_lines_match_sql_spec(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(corpus, "BROADCAST_IDS", 0)
    variants = [
        NOTICE,
        f"\t\x0b {NOTICE.upper()}\x0c\r",
        NOTICE.lower(),
        f" {NOTICE}",
        f" {NOTICE[:39]} ",
        "",
    ]
    lines = [*variants, "🙂" * 39, "🙂" * 40] * 15 + [
        random_text(8, seed) for seed in range(120)
    ]
    rng = Random(1)
    texts = ODD_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(220)
    ]
    texts.insert(0, "\n".join([NOTICE, "short"] * 30_000))
    write_table(
        tmp_path / "documents.parquet", enumerate(texts), "doc_id bigint, text string"
    )
    assert_matches_sql(
        queries.deduplicated_lines(spark, str(tmp_path)),
        sql_spec("deduplicated_lines"),
        str(tmp_path),
    )


def test_counts_duplicate_rows_once_and_preserves_other_columns(spark):
    rows = [(1, f"a\n{NOTICE}\nb")] * 3 + [
        (2, "A"),
        (2, NOTICE),
        (None, NOTICE),
        (3, f"{NOTICE}\n{NOTICE}"),
        (4, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_lines", "positions", "lines", "doc", "row"
    )
    passthrough = ("clutter",) * 5
    assert sorted_rows(dedup_lines(docs, least_documents=3)) == [
        (1, "a\nb", 3, *passthrough, 1),
        (2, "", 1, *passthrough, 1),
        (3, f"{NOTICE}\n{NOTICE}", 2, *passthrough, 0),
        (4, None, 1, *passthrough, 0),
    ]
    assert {
        row.n_dropped for row in dedup_lines(docs, least_documents=4).collect()
    } == {0}
