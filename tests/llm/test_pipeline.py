"""End-to-end pipeline tests on real documents with injected synthetic cases."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cartlens import scratch
from cartlens.llm import corpus
from cartlens.scratch import materialize
from tests.llm.support import ODD_TEXTS, with_conflicting_columns
from tests.support import data_dir, frame, write_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def passages(spark) -> list[str]:
    """Return single-line passages of 100 English words that do not match any line in the corpus."""
    docs = (
        corpus.load_documents(spark, data_dir("sf0.001"))
        .where("lang = 'en'")
        .orderBy("doc_id")
    )
    lines = dict.fromkeys(
        line for row in docs.collect() for line in row.text.split("\n")
    )
    words = list(
        dict.fromkeys(word for line in lines for word in line.split() if word.isalpha())
    )
    return [" ".join(words[start : start + 100]) for start in range(0, 3000, 100)]


def test_each_stage_removes_only_expected_content(spark, tmp_path, passages):
    *clean, boilerplate, item = passages
    texts = dict(enumerate(clean))
    texts |= {doc_id: f"{boilerplate}\n{clean[doc_id]}" for doc_id in range(5)}
    texts |= {
        100: None,
        101: "12345 678",
        102: clean[7],
        103: f"{clean[8]} more",
        104: clean[0],
    }
    texts[9] += f" {item}"
    write_table(
        tmp_path / "documents.parquet",
        [(key, text, "en", "web", 0) for key, text in texts.items()],
        SCHEMA,
    )
    write_table(
        tmp_path / "benchmark.parquet", [(1, item)], "item_id bigint, text string"
    )

    docs, remaining_ids = corpus.load_documents(spark, str(tmp_path)), set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, set(), {102, 103, 104}, {9}]
    ):
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs, remaining_ids = result, remaining_ids - dropped_ids
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
    docs_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert (docs_by_id[3], docs_by_id[4]) == (
        (clean[3], len(clean[3])),
        (texts[4], len(texts[4])),
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {
        row.doc_id: row.round_trips and row.n_tokens > 0 for row in encoded.collect()
    } == dict.fromkeys(remaining_ids, True)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, passages, name, stage):
    rows = [
        (key, text, None, None, None)
        for key, text in enumerate([*ODD_TEXTS, " ".join(passages[:3] * 500)])
    ]
    rows += [(50, passages[4], "en", "web", 1)] * 2 + [
        (None, passages[5], "en", None, None)
    ]
    docs = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "ids", "leaks", "n_lines", "score", "component_id"
    )
    result = stage(spark, docs, data_dir("sf0.001"))
    assert 50 in {row.doc_id for row in result.collect()}
    assert result.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
    assert stage(spark, docs.limit(0), data_dir("sf0.001")).collect() == []


@pytest.fixture
def calls(monkeypatch, tmp_path) -> list[str]:
    """Write three documents to ``tmp_path``, patch in two stub stages that each drop one, and return their call log."""
    call_log = []

    def make_stub_stage(name: str, doc_id: int):
        def stage(spark, docs, input_dir):
            call_log.append(name)
            return materialize(docs).where(f"doc_id != {doc_id}")

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stub_stage("first", 0), make_stub_stage("second", 1)],
    )
    write_table(
        tmp_path / "documents.parquet",
        [(key, "text", "en", "web", 4) for key in range(3)],
        SCHEMA,
    )
    write_table(tmp_path / "benchmark.parquet", [], "item_id bigint, text string")
    return call_log


def test_cleans_up_intermediate_results(spark, monkeypatch, tmp_path, calls):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert len(list(tmp_path.glob("shared/*/*/_SUCCESS"))) == 1


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, calls, capsys):
    arguments = ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    corpus_pipeline.main(arguments, spark)
    # Simulate a crash while committing the second stage's output.
    (tmp_path / "out/second/attempt-1/_finished").unlink()
    corpus_pipeline.main(arguments, spark)
    assert calls == ["first", "second", "second"]
    assert (
        capsys.readouterr().out.splitlines()[-1]
        == f"second: 1 documents in {tmp_path}/out/second/attempt-2"
    )

    write_table(
        tmp_path / "benchmark.parquet",
        [(1, "a new item")],
        "item_id bigint, text string",
    )
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.main(arguments, spark)
