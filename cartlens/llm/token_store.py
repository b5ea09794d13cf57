"""ORC storage for token ids, supporting parallel scans and lookups by document for training.

The files contain ``doc_id`` and ``ids``, sorted by ``doc_id`` within each file and across files in name order.
ORC run-length encodes the integers and splits each file into stripes, which separate tasks can read. A lookup
skips files, stripes and row groups using their min/max statistics and a Bloom filter on ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cartlens.llm.chunks import ChunkEncoder
from cartlens.llm.corpus import deduplicate_by_key
from cartlens.llm.ragged import Ragged
from cartlens.llm.workers import map_column, broadcast_value
from cartlens.operators.ordered import running_sum, scan_in_order
from cartlens.scratch import materialize

STORE_SCHEMA = "doc_id bigint, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. A stripe is the unit of read parallelism, and a row group the unit of data skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1000
    bloom_error_rate: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "SPEED",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_group),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_group),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_error_rate),
        }


class HuggingFaceEncoder(ChunkEncoder):
    """Wraps a Hugging Face ``tokenizers`` tokenizer, encoding special-token strings as ordinary text."""

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        vocab_tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        super().__init__(
            np.array([len(vocab_token or "") for vocab_token in vocab_tokens])
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        self._splits_by_pattern = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode_plainly(self, texts: list[str]) -> Ragged:
        # Set on every call because this flag is lost when the tokenizer is pickled.
        self._tokenizer.encode_special_tokens = True
        # A batch size of one limits the library to the single core allocated to the task.
        batches = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        return Ragged.of_rows([encoding.ids for (encoding,) in batches], np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        if self._splits_by_pattern:
            return super().encode(texts)
        return self.encode_plainly([text or "" for text in texts.to_pylist()])


def token_ids(
    spark: SparkSession, text_col: Column | str, tokenizer_file: str, end_id: int
) -> Column:
    """Tokenize each text without truncation and append ``end_id``."""
    encoder = broadcast_value(spark, HuggingFaceEncoder(tokenizer_file))

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = encoder.value.encode(texts)
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        ).to_lists()

    return map_column(text_col, tokenize, "array<int>")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) into a new store at ``path``. Other columns are ignored.

    A null or empty text is stored as ``end_id`` alone, and long texts are not truncated. Rows with a null id are
    dropped, and rows sharing an id are deduplicated by keeping the maximum text. Empty input produces an empty store.
    """
    unique_docs = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    # Range partitioning samples its input, so do it first to avoid running the tokenizer twice.
    sorted_docs = unique_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id"
    )
    ids = token_ids(docs.sparkSession, "text", tokenizer_file, end_id)
    sorted_docs.select("doc_id", ids.alias("ids")).write.options(
        **layout.options()
    ).orc(path)


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the whole store, or only the given documents. Filters on ``doc_id`` are pushed down to the ORC indexes."""
    store = spark.read.schema(STORE_SCHEMA).orc(path)
    return store if doc_ids is None else store.where(F.col("doc_id").isin(*doc_ids))


def with_start_offset(lengths: DataFrame) -> DataFrame:
    """Add each document's ``start`` offset in the global token stream to a table of ``doc_id`` and ``n_tokens``."""
    ends = scan_in_order(
        materialize(lengths.drop("start")),
        [],
        ["doc_id"],
        start=running_sum(F.col("n_tokens")),
    )
    return ends.withColumn("start", F.col("start") - F.col("n_tokens"))
