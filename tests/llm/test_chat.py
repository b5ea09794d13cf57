"""Tests for chat formatting, using synthetic turns and templates."""

from __future__ import annotations

import re
from hashlib import sha256

from hypothesis import given, settings, strategies

from cartlens.llm.chat import (
    TURNS_PER_WINDOW,
    Message,
    TaggedTemplate,
    format_conversations,
    render,
)
from cartlens.llm.queries import chat_digests
from tests.llm.support import with_conflicting_columns
from tests.support import frame, sorted_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONVERSATION = list(
    map(Message, ["user", "assistant"] * 2, ["2+2?", "(hm) 4 ", "3+3?", "(hm) 6"])
)

injection_texts = strategies.lists(
    strategies.sampled_from(
        [
            "<s>",
            "</s>",
            "[INST]",
            "[/INST]",
            "<",
            "[",
            "\\",
            "/",
            "s>",
            "\n",
            "%0A",
            "🙂",
            "",
        ]
    )
).map("".join)


def texts_of(sample) -> list[str]:
    return [sample.text[span.text_start : span.text_end] for span in sample.spans]


@given(
    strategies.lists(
        strategies.builds(Message, injection_texts, injection_texts),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None)
def test_escaping_prevents_turn_injection_via_text_or_role(messages):
    template = TaggedTemplate()
    (sample,) = render(messages, template)
    assert template.parse(sample.text) == messages
    assert [template.unescape(text) for text in texts_of(sample)] == [
        message.text for message in messages
    ]
    assert [sample.text[span.start : span.end] for span in sample.spans] == [
        template([msg]) for msg in messages
    ]
    assert re.findall(r"</?s>|\[/?INST\]", sample.text) == ["<s>", "</s>"] * len(
        messages
    )


def test_locates_spans_in_custom_template():
    def numbered_template(messages):
        rendered = (
            f"{n}. {role}: {text.strip()};"
            for n, (role, text) in enumerate(messages)
            if role != "system"
        )
        return "Preamble " + "".join(rendered)

    (sample,) = render(
        [Message("user", "user"), Message("system", "unseen"), *CONVERSATION],
        numbered_template,
    )
    assert texts_of(sample) == ["user", "", "2+2?", "(hm) 4", "3+3?", "(hm) 6"]


def test_history_rewriting_template_yields_one_sample_per_intact_response(spark):
    def strip_prior_reasoning(messages):
        history = [text.removeprefix("(hm) ") for _, text in messages[:-1]]
        return "".join(f"<{text}>" for text in [*history, messages[-1].text])

    turns = frame(
        spark,
        [(1, n, *turn) for n, turn in enumerate(CONVERSATION)]
        + [(2, 0, *CONVERSATION[1])],
        SCHEMA,
    )
    samples = sorted(format_conversations(turns, strip_prior_reasoning).collect())
    assert [
        (row.conv_id, row.first_turn, row.text, row.rewrites_history) for row in samples
    ] == [
        (1, 0, "<2+2?><(hm) 4 >", True),
        (1, 2, "<2+2?><4 ><3+3?><(hm) 6>", True),
        (2, 0, "<(hm) 4 >", False),
    ]
    target_texts = [
        [row.text[slice(*span)] for span in row.loss_mask] for row in samples
    ]
    assert target_texts == [["(hm) 4 "], ["(hm) 6"], ["(hm) 4 "]]


def test_handles_edge_case_turns_and_long_conversation(spark, as_if_large):
    edge_cases = [
        (0, None, None),
        *[(1, "assistant", "b")] * 2,
        (1, "user", "a" * 3_000_000),
        (None, "a", "z"),
    ]
    long_chat = [(turn // 3, "assistant", f"{turn // 2:04d}") for turn in range(1000)]
    rows = [(None, *turn) for turn in edge_cases] + [(7, *turn) for turn in long_chat]
    turns = with_conflicting_columns(
        frame(spark, rows[::-1], SCHEMA), "place", "messages", "n_turns"
    )
    samples = (
        format_conversations(turns, turns_per_window=64)
        .orderBy("conv_id", "first_turn")
        .collect()
    )

    assert [(row.conv_id, row.n_turns, row.first_turn) for row in samples] == [
        (None, 5, 0),
        *((7, 1000, first_turn) for first_turn in range(0, 1000, 64)),
    ]
    expected = [
        Message(role or "", text or "") for _, role, text in edge_cases + long_chat
    ]
    assert TaggedTemplate().parse("".join(row.text for row in samples)) == expected
    target_texts = [row.text[slice(*span)] for row in samples for span in row.loss_mask]
    assert target_texts == [text for role, text in expected if role == "assistant"]


def test_digests_are_independent_of_window_count(spark):
    lengths = 1, TURNS_PER_WINDOW, TURNS_PER_WINDOW + 1, 3 * TURNS_PER_WINDOW
    chats = {
        length: [Message(CONVERSATION[n % 2].role, f"</s>🙂{n}") for n in range(length)]
        for length in lengths
    }
    turns = frame(
        spark,
        [
            (length, n, *turn)
            for length, chat in chats.items()
            for n, turn in enumerate(chat)
        ],
        SCHEMA,
    )

    def expected_digest(chat):
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        target_text = "".join(text for role, text in chat if role == "assistant")
        transcript_hash, target_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        )
        return (
            len(chat),
            len(chat),
            transcript_hash,
            len(target_text),
            target_hash,
            len(TaggedTemplate()(chat)),
        )

    assert sorted_rows(chat_digests(turns)) == list(
        map(expected_digest, chats.values())
    )
