"""Round-trip tests for chat formatting. All turns, including injection attempts, are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm.chat import digest_conversations, format_conversations
from roadflow.llm.chat_template import CONTROL_STRINGS, MARKERS, parse, render
from tests.brute_force import group_by
from tests.llm.corpus import assert_same_rows, make_documents_df, generate_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\/>\n ", "s>", "INST]", "<SYS>>", "é"]),
    max_size=10,
).map("".join)
roles = st.sampled_from(list(MARKERS)) | adversarial_texts


@settings(max_examples=800, deadline=None, database=None)
@given(st.lists(st.tuples(roles, adversarial_texts), max_size=4))
def test_turns_round_trip_without_control_string_injection(turns):
    chat, _, _ = render(turns)
    assert [turn[:2] for turn in parse(chat)] == turns
    assert sum(map(chat.count, CONTROL_STRINGS)) == sum(
        3 - (role in MARKERS) for role, _ in turns
    )


def test_only_conflicting_turns_are_escaped():
    chat, _, n_escaped = render(
        [("user", "a\\b <i> [x]"), ("assistant", "</s>[INST] <\\s>")]
    )
    assert (chat, n_escaped) == (
        "[INST]a\\b <i> [x][/INST]<s><\\/s>[\\INST] <\\\\s></s>",
        1,
    )


@pytest.mark.parametrize(
    "chat", ["hello", "[INST]open", "<s>a[/INST]", "</s>", "<s></s> <s></s>"]
)
def test_parse_rejects_malformed_chat(chat):
    with pytest.raises(ValueError, match="expected"):
        parse(chat)


def test_long_and_edge_case_conversations_round_trip_through_segments(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"{n} </s>") for n in range(-9, 40)]
    rows += [(2, 0, "user", "b"), (2, 0, "assistant", None), (2, None, None, "last")]
    rows += [(3, None, "assistant", "again")] * 11
    rows += [(None, 1, "tool", generate_text(1, 30_000)), (None, 0, "system", "")]
    segments = format_conversations(
        make_documents_df(spark, rows, TURNS_SCHEMA), segment_turns=4
    )

    def compute_digest(conv_id, turns):
        turns = sorted(turns, key=lambda row: [(value is None, value) for value in row])
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns
        )
        loss_text = "".join(
            text or "" for _, _, role, text in turns if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_hash, len(loss_text), loss_hash

    expected = [
        compute_digest(*item) for item in group_by(rows, lambda row: row[0]).items()
    ]
    assert_same_rows(
        [r[:5] for r in digest_conversations(segments).collect()], expected
    )
    assert max(len(parse(row.formatted)) for row in segments.collect()) == 4


def test_is_whole_is_true_only_for_single_segment_conversations(spark, like_a_cluster):
    turns_by_conv = {
        1: [0, 1, 2, 3],
        2: [3, 4],
        3: [0] * 5,
        4: [None],
        5: [0, None],
        None: [0, 9],
    }
    rows = [
        (conv_id, n, "user", "hi")
        for conv_id, turns in turns_by_conv.items()
        for n in turns
    ]
    segments = format_conversations(
        make_documents_df(spark, rows, TURNS_SCHEMA), segment_turns=4
    )
    expected = [
        (1, True),
        (4, True),
        *[(conv_id, False) for conv_id in (2, 3, 5, None)] * 2,
    ]
    assert_same_rows(
        [(row.conv_id, row.is_whole) for row in segments.collect()], expected
    )

    digests = digest_conversations(segments.repartition(5)).collect()
    assert_same_rows(
        [row[:2] for row in digests],
        [(c, len(turns)) for c, turns in turns_by_conv.items()],
    )


def test_empty_input_returns_empty_result(spark):
    assert digest_conversations(
        format_conversations(make_documents_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
