import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, blocks string"
pieces = st.lists(st.sampled_from(["\\", "#", "###", " ", "</turn>", ":", "b", "t", "h", "\n", "é"]), max_size=8).map("".join)
turns = st.lists(st.tuples(st.sampled_from(["user", "assistant", "a: b", "\\c", None]), st.one_of(st.none(), pieces)), max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(turns, min_size=1, max_size=20))
def test_conversations_read_back_as_they_were(spark, conversations):
    # Made-up texts full of the template's own control strings.
    rows = [(c, t, role, text, "x") for c, some in enumerate(conversations) for t, (role, text) in enumerate(some)]
    found = {row.conv_id: row for row in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {row[0] for row in rows}
    for conv_id, row in found.items():
        own = [(role or "", text or "") for role, text in conversations[conv_id]]
        lines = "".join(f"{role}\n{text}\n" for role, text in own)
        learnt = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_turns_of_one_role_share_a_header(spark):
    rows = [(1, 2, "assistant", "c", ""), (1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (1, 1, "user", "b", "")]
    [row] = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.formatted == "### user: a</turn>b</turn>b</turn>\n### assistant: c</turn>\n"
    assert [row.formatted[start : start + length] for start, length in row.loss_spans] == ["c"]


def test_long_conversation(spark):
    # Made-up turns: 20,000 in one conversation, roles changing after every one or two.
    rows = [(1, t, "assistant" if t % 3 else "user", f"é{t}:</turn>" if t % 7 else "", "") for t in range(20_000)]
    [row] = chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    lines = "".join(f"{role}\n{text}\n" for _, _, role, text, _ in rows)
    learnt = "".join(text for _, _, role, text, _ in rows if role == "assistant")
    assert row.n_turns == len(rows)
    assert row.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_no_conversations(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
