"""Conversations rebuilt from logs and formatted. All chats and events here are made up for the tests."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quakecat.llm.chat_format import read_back, render
from quakecat.llm.chat_log import chat_digests, final_messages, format_chats

LOG = "conv_id long, seq long, turn long, kind string, role string, text string, messages string"
MARKS = ["###", "#", "</turn>", "\\", "### assistant: ", "</turn>\n", ":", " ", "\n", "ok", "é", "🙂", "<", "/turn>"]
texts = st.lists(st.sampled_from(MARKS), max_size=12).map("".join)


@given(st.lists(st.tuples(texts, texts), max_size=5))
def test_any_text_comes_back(turns):
    formatted, spans = render(turns)
    found = read_back(formatted)
    assert [(t.role, t.text) for t in found] == turns and [(t.start, t.end) for t in found] == spans


def test_texts_without_marks_stay_as_they_are():
    assert render([("user", "a \\ b ## c\n")])[0] == "### user: a \\ b ## c\n</turn>\n"
    assert render([("user", "\\### a </turn>")])[0] == "### user: \\\\\\### a \\</turn></turn>\n"
    with pytest.raises(ValueError):
        read_back("### user: a")
    assert len(read_back(render([("user", "\\" * 200_000 + "#" * 200_000)])[0])) == 1


def plain_messages(events):
    """Apply the events of one conversation in order."""
    said, seen = {}, set()
    for _, seq, turn, kind, role, text in sorted(events, key=lambda e: e[1]):
        if seq in seen or turn is None:
            continue
        seen.add(seq)
        if kind == "regenerate":
            said = {t: m for t, m in said.items() if t < turn}
        elif kind == "edit":
            said[turn] = (said.get(turn, (role,))[0], text or "")
        elif kind == "delta":
            said[turn] = (said.get(turn, (role,))[0], said.get(turn, ("", ""))[1] + (text or ""))
    return [(t, *said[t]) for t in sorted(said)]


def test_logs_fold_to_final_messages(spark):
    draw = random.Random(3)
    events = []
    for conv in range(40):
        for seq in range(3000 if conv == 7 else draw.randint(1, 40)):  # one log holds most of all events
            turn = draw.choice([None, *range(6)] if conv % 5 == 0 else range(6))
            kind = draw.choices(["delta", "edit", "regenerate", "unknown"], [12, 3, 1, 1])[0]
            events.append((conv, seq, turn, kind, ["user", "assistant"][(turn or 0) % 2], draw.choice([None, "", "a", "bc ", "### x"])))
    log = [*events, *draw.sample(events, 50)]  # some events arrive twice
    draw.shuffle(log)
    frame = spark.createDataFrame([(*e, "x") for e in log], LOG).repartition(6)
    conversations = final_messages(frame)
    found = {r["conv_id"]: [tuple(m) for m in r["messages"]] for r in conversations.collect()}
    expected = {c: plain_messages([e for e in events if e[0] == c]) for c in range(40)}
    assert found == expected

    digests = {r["conv_id"]: r for r in chat_digests(format_chats(conversations)).collect()}
    for conv, messages in expected.items():
        said = "".join(f"{role}\n{text}\n" for _, role, text in messages)
        learned = "".join(text for _, role, text in messages if role == "assistant")
        row = digests[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(messages), hashlib.sha256(said.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row["formatted_chars"] == len(render([m[1:] for m in messages])[0])


def test_odd_logs(spark):
    rows = [(None, None, 0, "delta", None, None, "x"), (None, None, 0, "delta", None, None, "x"), (1, 0, None, "delta", "user", "a", "x")]
    found = format_chats(final_messages(spark.createDataFrame(rows, LOG))).collect()
    assert {(r["conv_id"], r["formatted"], len(r["loss_spans"])) for r in found} == {(None, "### : </turn>\n", 0), (1, "", 0)}
    assert final_messages(spark.createDataFrame([], LOG)).count() == 0
