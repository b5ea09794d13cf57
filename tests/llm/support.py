"""Synthetic data and helpers for testing the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable
from random import Random

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "It's 12:30,  they'll say...\r\n\tDON'T  \n ",
    "a  b　  c  \n\u0085 d   e   f\x1c  g\x00h",
    "Ünïcödé straße é 漢字かな 🙂🙂 ١٢٣",
    "<|endoftext|> </s>",
]

# Characters on which tokenizers and splitters tend to disagree.
tricky_texts = strategies.text(
    " \n\t\r\x0b\x1c\x00\u0085     　'.,-stdlmAé1٣一“🙂", max_size=30
)


def random_words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose ``names`` collide with an operator's own columns, plus one whose name needs quoting."""
    return df.select(
        "*", *(F.lit("clutter").alias(name) for name in (*names, "odd.name"))
    )


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
