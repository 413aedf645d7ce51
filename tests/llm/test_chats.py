import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadflow.llm import chats
from leadflow.llm.chats import Template, conversation_digests, format_chats, message_events

LOG = "conv_id long, turn long, seq long, kind string, role string, text string, block string"
#: Pieces of text made up to imitate marks and escapes.
PIECES = st.lists(st.sampled_from(["<", "[", "\\", "|im_start|>", "|im_end|>", "/s>", "INST]", "\n", "é", "%0A", "a", "</s>", "<\\\\s>"])).map("".join)


def plain_fold(events):
    """The messages after each event is applied in turn to the whole conversation."""
    turns = {}
    for turn, seq, kind, role, text in sorted(events, key=lambda e: e[1]):
        if kind in ("edit", "regenerate"):
            turns = {t: said for t, said in turns.items() if t < turn}
            turns[turn] = [[role, text]]
        elif kind == "delta" and turn in turns:
            turns[turn][-1][1] += text
        else:
            turns.setdefault(turn, []).append([role, text])
    return [tuple(message) for turn in sorted(turns) for message in turns[turn]]


def read(rendered, template=None):
    found = {}
    for r in rendered.orderBy("conv_id", "block", "part").collect():
        found.setdefault(r.conv_id, []).extend((template or Template()).read_turns(r.text))
    return found


@given(st.lists(st.tuples(PIECES, PIECES)))
def test_marks_can_not_be_imitated(messages):
    template = Template()
    rendered = [template.render(role, text) for role, text in messages]
    assert list(template.read_turns("".join(text for text, _, _ in rendered))) == messages
    assert all(template.unescape(text[start:end]) == said for (text, start, end), (_, said) in zip(rendered, messages, strict=True))


def test_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError, match="overlap"):
        Template(others=["<<SYS>>"])


@pytest.mark.parametrize(("block", "longest"), [(1000, 1 << 22), (2, 40)])
def test_streamed_edited_and_regenerated_answers(spark, monkeypatch, block, longest):
    """Made-up logs of random events, folded one by one and by blocks of turns."""
    import random

    monkeypatch.setattr(chats, "BLOCK", block)
    monkeypatch.setattr(chats, "LONGEST", longest)
    draw = random.Random(3)
    logs = {}
    for conv in range(60):
        kinds = draw.choices(["message", "delta", "edit", "regenerate"], [4, 6, 1, 1], k=draw.randint(1, 40))
        logs[conv] = [(draw.randint(0, 9), seq, kind, draw.choice(["user", "assistant"]), f"{kind[0]}{seq} ") for seq, kind in enumerate(kinds)]
    rows = [(conv, *event, "x") for conv, events in logs.items() for event in events]
    draw.shuffle(rows)
    rendered = format_chats(spark.createDataFrame(rows, LOG).repartition(5))
    expected = {conv: plain_fold(events) for conv, events in logs.items()}
    assert read(rendered) == expected
    digests = {r.conv_id: r for r in conversation_digests(rendered).collect()}
    for conv, messages in expected.items():
        learned = "".join(text for role, text in messages if role == "assistant")
        assert digests[conv].n_turns == len(messages)
        assert digests[conv].turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in messages).encode()).hexdigest()
        assert (digests[conv].loss_chars, digests[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_odd_messages(spark):
    """Made-up rows with nulls, a repeated row, a very long text and a conversation without an id."""
    rows = [(1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (1, None, None, None), (1, 0, "user", ""), (None, 0, "a\n%", "x" * 100_000), (2, 0, "user", None)]
    rendered = format_chats(message_events(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert read(rendered) == {None: [("a\n%", "x" * 100_000)], 1: [("", ""), ("user", ""), ("assistant", "b"), ("assistant", "b")], 2: [("user", "")]}
    assert rendered.where("whole").count() == 2  # the missing turn lies in a block of its own


def test_no_messages(spark):
    nothing = format_chats(spark.createDataFrame([], LOG))
    assert nothing.count() == 0
    assert conversation_digests(nothing).count() == 0
