"""Format conversations for supervised fine-tuning, with a loss mask that selects the assistant's messages.

A chat template is any function from a list of messages to a string, and is treated as a black box. It is applied
to each successive prefix of a conversation, and the output that a turn appends is that turn's span. If the output
does not start with the previous output, the template rewrites history, e.g. by hiding earlier reasoning.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartlens.llm.workers import prepare_workers
from cartlens.operators.ordered import (
    group_sum,
    row_number,
    scan_large_groups,
    scan_small_groups,
)
from cartlens.operators.skew import transform_by_key_size

TURNS_PER_WINDOW = 128
TRAINED_ROLE = "assistant"

# Placeholder of Unicode private-use characters, used to locate a turn's text in the template output.
_PROBE = "\ue000\ue001\ue002"
_WINDOWS_PER_BATCH = 256
_SPAN_TYPE = pa.struct(
    {
        "role": "string",
        "start": "int64",
        "end": "int64",
        "text_start": "int64",
        "text_end": "int64",
    }
)
SAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": "int64",
        "n_turns": "int64",
        "first_turn": "int64",
        "text": "string",
        "spans": pa.list_(_SPAN_TYPE),
        "loss_mask": pa.list_(pa.struct({"start": "int64", "end": "int64"})),
        "rewrites_history": "bool",
    }
)


class Message(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Code point offsets of a turn within a sample, with and without the template's delimiters."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


Template = Callable[[Sequence[Message]], str]


class TaggedTemplate:
    """Chat template that renders each turn as ``<s>role``, a newline, the text, ``</s>`` and a newline.

    Control strings are escaped so that message text cannot inject a turn, either in this format or for models
    that use ``[INST]``. Escaping inserts a backslash after the first character, even if there are backslashes
    there already. Roles are percent-encoded.
    """

    _CONTROL = re.compile(r"<(?=\\*/?s>)|\[(?=\\*/?INST\])")
    _ESCAPE = re.compile(r"(?<=<)\\(?=\\*/?s>)|(?<=\[)\\(?=\\*/?INST\])")

    def __call__(self, messages: Sequence[Message]) -> str:
        return "".join(
            [
                f"<s>{quote(role, safe='')}\n{self.escape(text)}</s>\n"
                for role, text in messages
            ]
        )

    def escape(self, text: str) -> str:
        return (
            self._CONTROL.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text
        )

    def unescape(self, text: str) -> str:
        return self._ESCAPE.sub("", text) if "\\" in text else text

    def parse(self, formatted: str) -> list[Message]:
        """Parse rendered output back into messages."""
        turns = (
            turn.removeprefix("<s>").partition("\n")
            for turn in formatted.split("</s>\n")[:-1]
        )
        return [Message(unquote(role), self.unescape(text)) for role, _, text in turns]


@dataclass
class Sample:
    """A rendered conversation prefix, with spans for its turns starting at ``first_turn``."""

    first_turn: int
    text: str = ""
    spans: list[Span] = field(default_factory=list)


def _common_prefix_length(first: str, second: str) -> int:
    """Return the length of the longest common prefix, using binary search."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high) if first.startswith(second[low:mid], low) else (low, mid - 1)
        )
    return low


def _last_span(
    messages: Sequence[Message], output: str, start: int, template: Template
) -> Span:
    """Return the span of the last turn, where ``start`` is the offset of the new content in ``output``."""
    role = messages[-1].role
    prefix, probe, suffix = template(
        [*messages[:-1], Message(role, _PROBE)]
    ).rpartition(_PROBE)
    if not probe or len(prefix) < start:
        return Span(role, start, len(output), len(output), len(output))
    text_start = (
        len(prefix)
        if output.startswith(prefix)
        else max(_common_prefix_length(output, prefix), start)
    )
    text_end = len(output) - _common_prefix_length(
        output[text_start:][::-1], suffix[::-1]
    )
    return Span(role, start, len(output), text_start, text_end)


def render(messages: Sequence[Message], template: Template) -> list[Sample]:
    """Render messages into samples, starting a new sample whenever the template rewrites history.

    Each turn has a span in exactly one sample, where it appears as the model would have to generate it. The span
    of a turn that rewrites history starts at the first changed character. Hidden turns have an empty text span.
    """
    samples = [Sample(0)]
    for num_turns in range(1, len(messages) + 1):
        prev_output = samples[-1].text
        output = template(messages[:num_turns])
        start = len(prev_output)
        if not output.startswith(prev_output):
            start = _common_prefix_length(output, prev_output)
            samples.append(Sample(num_turns - 1))
        samples[-1].text = output
        samples[-1].spans.append(
            _last_span(messages[:num_turns], output, start, template)
        )
    return samples


def _build_turn_windows(turns: DataFrame, turns_per_window: int) -> DataFrame:
    """Group turns into one ``messages`` row per window. Very long conversations are numbered across many tasks."""
    normalized_df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in Message._fields),
    )

    def make_window_transform(
        scan: Callable[..., DataFrame],
    ) -> Callable[[DataFrame], DataFrame]:
        first_turn = (
            F.col("place") - 1 - (F.col("place") - 1) % turns_per_window
        ).alias("first_turn")
        return lambda df: (
            scan(
                df,
                ["conv_id"],
                normalized_df.columns[1:],
                place=row_number(),
                n_turns=group_sum(F.lit(1)),
            )
            .groupBy("conv_id", "n_turns", first_turn)
            .agg(
                F.sort_array(F.collect_list(F.struct("place", *Message._fields))).alias(
                    "messages"
                )
            )
        )

    return transform_by_key_size(
        normalized_df,
        ["conv_id"],
        ordinary=make_window_transform(scan_small_groups),
        hot=make_window_transform(scan_large_groups),
    )


def format_conversations(
    turns: DataFrame,
    template: Template = TaggedTemplate(),
    turns_per_window: int = TURNS_PER_WINDOW,
) -> DataFrame:
    """Build training samples from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ignoring other columns.

    Each sample contains the conversation's ``conv_id`` and ``n_turns``, the zero-based ``first_turn`` index, the
    formatted ``text``, the turn ``spans``, a ``loss_mask`` of assistant text ranges, and a ``rewrites_history``
    flag. Conversations longer than ``turns_per_window`` are split into independently rendered windows, so no
    turn is dropped and no task has to hold a very long conversation in full.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as separate turns.
    Null roles and texts become empty strings, long texts are not truncated, and rows with a null ``conv_id``
    form one conversation. Empty input produces no samples.
    """

    def build_samples(window: dict) -> Iterator[dict]:
        samples = render(
            [Message(turn["role"], turn["text"]) for turn in window["messages"]],
            template,
        )
        for sample in samples:
            yield window | {
                "first_turn": window["first_turn"] + sample.first_turn,
                "text": sample.text,
                "spans": sample.spans,
                "loss_mask": [
                    (span.text_start, span.text_end)
                    for span in sample.spans
                    if span.role == TRAINED_ROLE
                ],
                "rewrites_history": len(samples) > 1,
            }

    def render_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _WINDOWS_PER_BATCH):
                windows = batch.slice(offset, _WINDOWS_PER_BATCH).to_pylist()
                samples = [
                    sample for window in windows for sample in build_samples(window)
                ]
                yield pa.RecordBatch.from_pylist(samples, SAMPLE_SCHEMA)

    prepare_workers(turns.sparkSession)
    return _build_turn_windows(turns, turns_per_window).mapInArrow(
        render_windows, from_arrow_schema(SAMPLE_SCHEMA)
    )
