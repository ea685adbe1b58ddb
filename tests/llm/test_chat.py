"""Round-trip tests for chat windows. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from askmart.llm import chat_template
from askmart.llm.chat import build_chat_windows, compute_conversation_digests
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import get_physical_plan, read_raw_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FORMATTED_TURN_PATTERN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        plain_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(content.encode()).hexdigest() for content in (plain_text, loss_text)
        ]
        digests[conv_id] = (len(turns), hashes[0], len(loss_text), hashes[1])
    return digests


def collect_digests(windows):
    return {
        row.conv_id: row[1:5] for row in compute_conversation_digests(windows).collect()
    }


def test_escaping_removes_control_strings_and_round_trips(spark):
    fragments = ["<", "[", "\\", "/", "s>", "INST]", "<s>", "$1"]
    texts = table(
        spark,
        "text string",
        [["".join(parts)] for parts in product(fragments, repeat=4)],
    )
    escaped = chat_template.escape_control_strings(col("text"))
    result = texts.select(
        "text", escaped, chat_template.unescape_control_strings(escaped)
    )
    for text, escaped_text, unescaped_text in result.collect():
        assert unescaped_text == text
        assert not any(
            control in escaped_text for control in chat_template.CONTROL_STRINGS
        )
        assert escaped_text == text or "s>" in text or "INST]" in text


def test_later_window_repeats_system_turn_and_masks_repeated_assistant_turns(spark):
    texts = ["rules", "q1...", "a1...", "q2...", "a2...", "q3...", "a3..."]
    roles = ["system", *["user", "assistant"] * 3]
    turns = table(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(zip(roles, texts))]
    )
    windows = build_chat_windows(turns, budget=50, history=10, tokens=F.length("text"))
    first, second = windows.orderBy("first_turn").collect()

    assert first.text.startswith(
        "<s>system[INST]rules[/INST]</s><s>user[INST]q1...[/INST]</s>"
    )
    assert [text for _, text in FORMATTED_TURN_PATTERN.findall(second.text)] == [
        "rules",
        *texts[4:],
    ]
    targets = [
        [w.text[i : i + length] for i, length in w.loss_spans] for w in (first, second)
    ]
    assert targets == [["a1...", "a2..."], ["a3..."]]
    window_stats = [
        (row.first_turn, row.repeated_turns, row.n_tokens) for row in (first, second)
    ]
    assert window_stats == [(1, 0, 50), (6, 2, 40)]
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(compute_conversation_digests(windows))
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_skewed_conversation_and_edge_cases_respect_budget_and_round_trip(spark):
    rng, rows = random.Random(11), []
    for conv_id, num_turns in enumerate(
        [400, *[rng.randint(1, 15) for _ in range(60)]]
    ):
        roles = rng.choices(
            ["user", "assistant", "system", "tool"], [5, 5, 1, 1], k=num_turns
        )
        turn_lengths = rng.choices([0, 2, 5, 15, 60], [1, 8, 8, 4, 1], k=num_turns)
        rows += [
            (conv_id, i, roles[i], generate_text(rng, turn_lengths[i]))
            for i in range(num_turns)
        ]
    rows += [
        (0, -1, "system", "be brief"),
        (None, 1, "user", "no id"),
        (None, None, None, None),
    ]
    rows += [
        (70, 1, "assistant", text)
        for text in ("b", "a", "a", "</s>[INST] 😀 [/INST]<\\s>")
    ]
    rows += [
        (71, 0, "[INST]", "<"),
        (71, 1, "assistant", "x" * 500_000),
        (71, 2, "assistant", ""),
    ]

    turns = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows), "place", "end", "system", "tokens"
    )
    windows = build_chat_windows(
        turns, budget=200, history=60, tokens=F.length("text")
    ).cache()
    assert collect_digests(windows) == expected_digests(rows)
    for window in windows.where("conv_id < 70").collect():
        turn_lengths = [
            len(text) + 5 for _, text in FORMATTED_TURN_PATTERN.findall(window.text)
        ]
        assert window.n_tokens == sum(turn_lengths) and window.over_budget == (
            sum(turn_lengths) > 200
        )
        assert not window.over_budget or len(turn_lengths) - window.repeated_turns == 1
        if window.conv_id == 0:
            assert window.text.startswith("<s>system[INST]be brief[/INST]")
            assert sum(turn_lengths[1 : window.repeated_turns]) <= 60
    windows.unpersist()


def test_handles_empty_input_and_rejects_invalid_budget(spark):
    assert collect_digests(build_chat_windows(table(spark, TURNS_SCHEMA, []))) == {}
    with pytest.raises(ValueError, match="history"):
        build_chat_windows(table(spark, TURNS_SCHEMA, []), budget=10, history=10)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_raw_rows(sample_dir, "conversations")]
    windows = build_chat_windows(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    assert collect_digests(windows) == expected_digests(rows)
