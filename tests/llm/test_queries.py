"""Tests for the corpus reports, against their SQL specs and on empty tables, and for the CLI commands."""

from __future__ import annotations

import pytest

from cartlens.llm import queries
from cartlens.llm.__main__ import REPORTS, main
from cartlens.sql_specs import spec_names, sql_spec
from tests.llm.support import random_text
from tests.support import (
    assert_matches_sql,
    data_dir,
    executed_plans,
    sorted_rows,
    write_table,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}


@pytest.mark.parametrize("name", sorted(REPORTS.keys() & spec_names()))
def test_report_matches_sql_spec(spark, name):
    input_dir = data_dir("sf0.01")
    with executed_plans(spark) as plans:
        assert_matches_sql(REPORTS[name](spark, input_dir), sql_spec(name), input_dir)
    assert not any(
        "CartesianProduct" in plan or "BroadcastNestedLoopJoin" in plan
        for plan in plans
    )


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_on_empty_tables(spark, tmp_path, name):
    for table, schema in SCHEMAS.items():
        write_table(tmp_path / f"{table}.parquet", [], schema)
    assert REPORTS[name](spark, str(tmp_path)).collect() == []


def test_line_dedup_uses_no_python_udfs(spark):
    with executed_plans(spark) as plans:
        queries.deduplicated_lines(spark, data_dir("sf0.001")).collect()
    assert len(plans) > 1 and not any(
        keyword in plan for plan in plans for keyword in ("Python", "InArrow")
    )


@pytest.mark.parametrize(
    "command, table, stored, column",
    [
        ("archive", "pages", "index", "record_id"),
        ("format-chats", "conversations", "", "loss_mask"),
        ("dedup-embeddings", "embeddings", "", "kept"),
    ],
)
def test_commands_write_output(spark, tmp_path, command, table, stored, column):
    main(
        [
            command,
            "--input",
            f"{data_dir('sf0.001')}/{table}.parquet",
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out/{stored}").select(column).count() > 0


def test_archive_round_trip_preserves_pages(spark, tmp_path):
    pages_path = f"{data_dir('sf0.001')}/pages.parquet"
    main(["archive", "--input", pages_path, "--output", f"{tmp_path}/archive"], spark)
    main(
        [
            "unarchive",
            "--input",
            f"{tmp_path}/archive",
            "--output",
            f"{tmp_path}/pages",
        ],
        spark,
    )
    before, after = (
        spark.read.parquet(path).select("page_id", "html")
        for path in (pages_path, f"{tmp_path}/pages")
    )
    assert sorted_rows(after) == sorted_rows(before.fillna(""))


def test_cleaning_commands_can_be_chained(spark, tmp_path):
    boilerplate = random_text(12, 10)
    item = random_text(30, 11)
    texts = [
        *(f"{boilerplate}\n{random_text(80, seed)}" for seed in range(5)),
        f"{random_text(80, 0)} more",
        f"{random_text(80, 6)} {item}",
    ]
    rows = [(key, text, "made-up", "web", len(text)) for key, text in enumerate(texts)]
    docs_path = tmp_path / "documents.parquet"
    benchmark = tmp_path / "benchmark.parquet"
    write_table(docs_path, rows, SCHEMAS["documents"])
    write_table(benchmark, [(1, item)], SCHEMAS["benchmark"])
    steps = [
        ["dedup-lines"],
        ["dedup-texts"],
        ["decontaminate", "--benchmark", str(benchmark)],
        ["identify-languages"],
    ]
    for step in steps:
        main(
            [
                *step,
                "--input",
                str(docs_path),
                "--output",
                str(docs_path := tmp_path / step[0]),
            ],
            spark,
        )
    result = spark.read.parquet(str(docs_path)).select(
        "doc_id", "n_dropped", "predicted.lang"
    )
    assert sorted_rows(result) == [(key, int(key < 4), "made-up") for key in range(5)]
