"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
import re

from inclina.llm import chat
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan

PARTS_SCHEMA = f"array<struct<{', '.join(map(' '.join, chat.PART_FIELDS.items()))}>>"


def formatted(spark, rows, **options):
    turns = table(spark, rows, "conv_id long, turn long, role string, text string")
    turns = with_conflicting_columns(turns, "segment", "start", "flat", "formatted")
    return chat.format_conversations(
        turns.withColumn("parts", chat.text_parts("text")), **options
    )


def digests(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return len(turns), transcript, len(assistant_text), assistant_digest


def test_typed_parts_become_ordered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "Is <|image|> this?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "🧿 Yes"},
        {"type": "3d"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    rows.append((1, 3, "user", [None, {"type": "image"}]))
    turns = table(
        spark, rows, f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
    )
    (row,) = chat.format_conversations(turns).collect()
    assert row.formatted == (
        "<|turn|>user<|says|>Is <\\|image|> this?\n<|image|>\n<|audio|><|end|>"
        "<|turn|>assistant<|says|><|document|>\n🧿 Yes\n<|file|><|end|>"
        "<|turn|>user<|says|><|end|><|turn|>user<|says|>\n<|image|><|end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["🧿 Yes"]
    expected = [("a.png", 3), ("b.wav", 50), ("c.pdf", 512), (None, 1), (None, 1)]
    assert [
        (attachment.uri, attachment.tokens) for attachment in row.attachments
    ] == expected
    assert all(
        row.formatted.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 567


def test_turn_with_many_parts_uses_single_shuffle(spark):
    frames = [{"type": "image", "uri": f"{i}.png"} for i in range(50_000)]
    schema = f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
    segments = chat.format_conversations(table(spark, [(1, 0, "user", frames)], schema))
    assert physical_plan(segments).count("hashpartitioning") == 1
    (row,) = segments.collect()
    assert [attachment.uri for attachment in row.attachments] == [
        frame["uri"] for frame in frames
    ]
    expected_starts = [
        match.start() for match in re.finditer(r"<\|image\|>", row.formatted)
    ]
    assert [attachment.start for attachment in row.attachments] == expected_starts


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(6)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.TURN,
        chat.SAYS,
        chat.END,
        *"\\\\<|>[\n$é🧿",
        "$1",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(9)
        ]
        for _ in range(80)
    ]
    conversations.append(
        [("assistant", text) for text in [*EDGE_CASE_TEXTS, "long " * 200_000]]
    )
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    segments = formatted(spark, rows, turns_per_segment=4)
    audit = chat.audit_conversations(segments)
    assert [row[1:5] for row in sorted(audit.collect())] == list(
        map(digests, conversations)
    )
    texts = [row.formatted for row in segments.collect()]
    assert len(texts) == 3 * len(conversations)
    assert not any(
        control in text for text in texts for control in chat.CONTROL_STRINGS[1:]
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(audit))


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    turns = [
        (0, None, "x"),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (1, "user", "a"),
    ]
    turns += [(1, "user", "c"), (None, "assistant", None)]
    rows = [(conv_id, *turn) for conv_id in (7, None) for turn in reversed(turns)]
    actual = collect_by_id(chat.audit_conversations(formatted(spark, rows)))
    assert actual[7][1:5] == actual[None][1:5] == digests([turn[1:] for turn in turns])
    assert chat.audit_conversations(formatted(spark, [])).collect() == []
