"""Test byte-pair encoding against ``tiktoken`` and the token store against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.orc as orc
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import bpe, chunks, corpus, queries, token_store
from cartlens.llm.ragged import Ragged
from tests import support
from tests.llm.support import (
    ODD_TEXTS,
    documents,
    random_text,
    tricky_texts,
    with_conflicting_columns,
)
from tests.support import data_dir, plan_of, rows_of, sorted_rows

LONG_TEXTS = [
    "a" * 100_001,
    " " * 20_000 + "x",
    random_text(20_000, 1).replace(" ", ""),
    random_text(50_000, 2),
]


@cache
def vocabulary(name: str = queries.RANK_FILE) -> bpe.Vocabulary:
    return bpe.Vocabulary(bpe.read_ranks(corpus.tokenizer_file(name)))


@cache
def known_encoding(name: str = queries.RANK_FILE) -> tiktoken.Encoding:
    ranks = bpe.read_ranks(corpus.tokenizer_file(name))
    return tiktoken.Encoding(
        name, pat_str=chunks.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(
    texts: list[str | None], name: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(corpus.tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_texts(
    encoder: chunks.ChunkEncoder, texts: list[str | None]
) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@given(strategies.lists(tricky_texts, max_size=60))
@settings(deadline=None, database=None, max_examples=300)
def test_chunked_encoding_matches_tiktoken(texts):
    assert encode_texts(vocabulary(), texts) == [
        known_encoding().encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@pytest.mark.parametrize("pieces_per_stack", [1, 10**9], ids=["stacked", "single"])
def test_stacked_and_single_trees_merge_leftmost_lowest_rank_pair(
    monkeypatch, name, pieces_per_stack
):
    monkeypatch.setattr(bpe, "PIECES_PER_STACK", pieces_per_stack)
    texts = [
        unit * count
        for unit in ("a", "ab", ".", "0", "é", "漢", " ")
        for count in range(1, 70)
    ] + [random_text(500, 3)]
    ids = vocabulary(name).encode_plainly(texts).to_lists().to_pylist()
    assert ids == [known_encoding(name).encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("setting, value", [("REMEMBERED_BYTES", 0), ("_SLOTS", 3)])
def test_full_cache_and_hash_collisions_do_not_affect_encoding(
    monkeypatch, setting, value
):
    monkeypatch.setattr(chunks, setting, value)
    encoder = token_store.HuggingFaceEncoder(
        corpus.tokenizer_file(queries.TOKENIZER_FILE)
    )
    for text in (random_text(99, 4), random_text(150, 4), ""):
        assert encode_texts(encoder, [text]) == [known_encoding().encode_ordinary(text)]


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(IndexError):
        vocabulary().decode(Ragged.of_rows([[50_256]], np.int32))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_edge_case_long_and_duplicate_texts_round_trip(spark):
    texts = ODD_TEXTS * 2 + LONG_TEXTS
    codec = bpe.BytePairCodec(spark, corpus.tokenizer_file(queries.RANK_FILE))
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids"
    )
    rows = rows_of(
        docs.withColumn("ids", codec.encode("text")).select("ids", codec.decode("ids"))
    )
    assert rows == [
        (known_encoding().encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]


def test_round_trip_encodes_each_text_once(spark):
    plan_lines = plan_of(
        queries.byte_pair_round_trip(spark, data_dir("sf0.001"))
    ).splitlines()
    assert (
        sum(
            line.count("encode_") for line in plan_lines if line.startswith("Arguments")
        )
        == 1
    )


def test_corpus_digests_match_reference_tokenizers(spark):
    input_dir = data_dir("sf0.001")
    doc_ids, texts = zip(
        *sorted_rows(corpus.load_documents(spark, input_dir).select("doc_id", "text"))
    )
    assert sorted_rows(queries.byte_pair_round_trip(spark, input_dir)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            doc_ids, texts, map(known_encoding().encode_ordinary, texts)
        )
    ]
    expected_ids = [[*ids, 2] for ids in reference_token_ids(texts)]
    assert sorted_rows(queries.stored_tokens(spark, input_dir)) == [
        (doc_id, offset, len(ids), zlib.crc32(pack_ids(ids)))
        for doc_id, offset, ids in zip(
            doc_ids, accumulate(map(len, expected_ids), initial=0), expected_ids
        )
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_store_writes_edge_case_rows_in_doc_id_order(
    spark, as_if_large, tmp_path, name
):
    texts = ODD_TEXTS + LONG_TEXTS + [random_text(5, seed) for seed in range(40)]
    rows = [*enumerate(texts, -3)][::-1] + [
        (None, "no id"),
        (1, "a lesser text"),
        (1, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "row", "count")
    token_store.write_tokens(
        docs, f"{tmp_path}/store", corpus.tokenizer_file(name), end_id=7
    )

    files = sorted(tmp_path.glob("store/*.orc"))
    stored_rows = [
        tuple(row.values())
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert stored_rows == [
        (doc_id, [*ids, 7])
        for doc_id, ids in enumerate(reference_token_ids(texts, name), -3)
    ]


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    path = f"{tmp_path}/store"
    docs = documents(spark, [(2 * i, random_text(30, i)) for i in range(8000)])
    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        layout = token_store.OrcLayout(stripe_bytes=1 << 16)
        token_store.write_tokens(
            docs, path, corpus.tokenizer_file(queries.TOKENIZER_FILE), 2, layout
        )
    (orc_file,) = map(orc.ORCFile, tmp_path.glob("store/*.orc"))
    assert orc_file.nstripes >= 4 and (
        orc_file.row_index_stride,
        orc_file.file_version,
    ) == (1000, "0.12")

    with support.settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                orc_file.file_length // orc_file.nstripes
            )
        },
    ):
        by_partition = token_store.read_tokens(spark, path).groupBy(
            F.spark_partition_id().alias("task")
        )
        id_ranges = sorted_rows(
            by_partition.agg(F.min("doc_id"), F.max("doc_id")).drop("task")
        )
    assert len(id_ranges) >= 4 and all(
        current[0] == previous[1] + 2 for previous, current in pairwise(id_ranges)
    )

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        lookup_df = token_store.read_tokens(spark, path, [doc_id])
        assert f"EqualTo(doc_id,{doc_id})" in plan_of(lookup_df)
        matched_rows = lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return len(matched_rows), scan.metrics().apply("numOutputRows").value()

    matched_count, scanned_count = count_matched_and_scanned_rows(5000)
    assert matched_count == 1 and scanned_count <= 1000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(5001) == (0, 0)
