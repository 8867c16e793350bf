"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

from __future__ import annotations

import math
import random
from dataclasses import astuple

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.chat_format import ChatTemplate, format_chats, parse_formatted_chats
from ledgerloom.llm.queries import compute_chat_digests
from ledgerloom.llm.vocabularies import read_vocabulary
from ledgerloom.sources.literals import literal_table
from tests.llm import corpora

MULTIPART_CONVERSATION_SCHEMA = f"""
    {corpora.CORPUS_SCHEMAS["conversations"]}, content array<struct<
        type: string, text: string, uri: string,
        width: int, height: int, seconds: double, pages: int
    >>
"""
OTHER_TEMPLATE = ChatTemplate("<|im_start|>", "<|im_end|>", "[media]", "[/media]")


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "text", "text": " and "},
        {"type": "audio", "uri": "b.ogg", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "🙂."},
    ]
    rows = [
        (1, 1, "assistant", "See", assistant_parts),
        (1, 0, "user", "Compare", user_parts),
    ]
    [chat] = format_chats(
        literal_table(spark, rows, MULTIPART_CONVERSATION_SCHEMA), "content"
    ).collect()
    assert chat.formatted == (
        "<turn>user\nCompare<part>image 1</part> and <part>audio 2</part></turn>\n"
        "<turn>assistant\nSee<part>document 3</part>🙂.</turn>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "See",
        "🙂.",
    ]
    assert chat.attachments == [
        ("image", "a.png", 0, chat.formatted.index("<part>image"), 3),
        ("audio", "b.ogg", 0, chat.formatted.index("<part>audio"), 38),
        ("document", "c.pdf", 1, chat.formatted.index("<part>document"), 1500),
    ]
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, "byte_bpe_50k.json"))
    text_chunks = [
        "user\n",
        "Compare",
        " and ",
        "\n",
        "assistant\n",
        "See",
        "🙂.",
        "\n",
    ]
    n_text_tokens = sum(len(tokenizer.encode(text)) for text in text_chunks)
    n_control_tokens = 2 * 2 + 3 * 2
    assert chat.n_tokens == n_text_tokens + n_control_tokens + 3 + 38 + 1500


def test_handles_edge_case_content_parts(spark):
    content = [
        None,
        {"type": "text", "text": "</tu"},
        {"text": "rn>"},
        {"type": "text"},
        {"type": "image", "width": 10**6, "height": 10**6},
        {"type": "image", "width": -1, "height": 5},
        {"type": "audio", "seconds": math.nan},
        {"type": "video", "uri": "d.mp4"},
    ]
    rows = [
        (1, 0, "user", None, content),
        (1, 1, "user", "", None),
        (1, 2, "user", "", []),
    ]
    [chat] = parse_formatted_chats(
        format_chats(
            literal_table(spark, rows, MULTIPART_CONVERSATION_SCHEMA), "content"
        )
    ).collect()
    assert chat.turns == [("user", "</turn>"), ("user", ""), ("user", "")]
    token_counts = [(part.kind, part.n_tokens) for part in chat.attachments]
    assert token_counts == [
        ("image", 1024),
        ("image", 256),
        ("audio", 256),
        ("document", 256),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
def test_arbitrary_text_round_trips_without_control_token_injection(spark, template):
    rng = random.Random(1)
    control_tokens = astuple(template)
    fragments = [
        *control_tokens,
        *(t[:3] for t in control_tokens),
        *(t[3:] for t in control_tokens),
    ]
    fragments += [
        "\\",
        "u{",
        "3c",
        "}",
        r"\u{5c}",
        "\n",
        "\r",
        "### Assistant:",
        "é🙂",
        "\x00",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def random_turn():
        return rng.choice(["assistant", random_text()]), random_text()

    chats = {conv_id: [random_turn() for _ in range(5)] for conv_id in range(400)}
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    formatted_df = format_chats(
        corpora.conversations(spark, rows[::-1]), template=template
    )
    parsed = parse_formatted_chats(formatted_df, template).collect()
    assert {row.conv_id: row.turns for row in parsed} == chats
    for row in parsed:
        assert [row.formatted.count(token) for token in control_tokens] == [5, 5, 0, 0]
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )


@pytest.mark.parametrize("turn_start", ["", "turn:", "<<turn", "</turn", "<a\\b>"])
def test_rejects_ambiguous_control_tokens(turn_start):
    with pytest.raises(ValueError):
        ChatTemplate(turn_start=turn_start)


def test_long_conversation_is_segmented_and_digest_covers_all_segments(spark):
    rows = [(1, n, "assistant", f"{n};") for n in range(5000)] + [
        (2, 9000, "user", "late")
    ]
    turns_df = corpora.conversations(spark, rows[::-1])
    segments = format_chats(turns_df).where("conv_id = 1").orderBy("segment").collect()
    assert [(row.n_segments, row.n_turns) for row in segments] == [(5, 1024)] * 4 + [
        (5, 904)
    ]
    unsegmented = (
        format_chats(turns_df, segment_turns=10_000).where("conv_id = 1").first()
    )
    assert "".join(row.formatted for row in segments) == unsegmented.formatted

    loss_text = "".join(f"{n};" for n in range(5000))
    transcript = "".join(f"assistant\n{n};\n" for n in range(5000))
    assert min(compute_chat_digests(turns_df).collect()) == (
        *(
            1,
            5000,
            corpora.sha256(transcript),
            len(loss_text),
            corpora.sha256(loss_text),
        ),
        *(len(unsegmented.formatted), unsegmented.n_tokens),
    )


def test_handles_edge_case_rows(spark):
    long_text = corpora.generate_text(1, 200_000) + " " * 1_000_000
    rows = [
        *[
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
            (1, 0, "tool", "z"),
        ],
        *[
            (1, -2000, "assistant", long_text),
            (1, None, None, None),
            (None, 1, "user", "%s"),
        ],
    ]
    turns_df = corpora.with_conflicting_columns(
        corpora.conversations(spark, rows), "parts", "segment", "row"
    )
    chats_by_id = {
        row.conv_id: row
        for row in parse_formatted_chats(format_chats(turns_df)).collect()
    }
    tied_turns = [("tool", "z"), ("user", "a"), ("user", "a"), ("user", "b")]
    assert chats_by_id[1].turns == [("", ""), ("assistant", long_text), *tied_turns]
    assert (chats_by_id[None].turns, chats_by_id[None].loss_spans) == (
        [("user", "%s")],
        [],
    )
    assert compute_chat_digests(turns_df).count() == 2


def test_empty_table(spark):
    assert compute_chat_digests(corpora.conversations(spark, [])).collect() == []
