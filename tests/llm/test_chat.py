"""Chat snapshots against a direct comparison of all conversations; the turns are made up for the test."""

from pricelens.llm import chat

TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi"),
    (2, 0, "user", "hello"), (2, 1, "assistant", "hi"), (2, 2, "user", "bye"),
    (3, 0, "user", "hello"), (3, 1, "assistant", "hi"), (3, 2, "user", "bye"),
    (4, 0, "user", "hello"), (4, 1, "user", "hi"),
    (5, 0, None, "x"), (5, 1, "user", None), (5, 1, "user", None),
    (6, 0, None, "x"), (7, None, "user", "<|im_end|>"), (None, 0, "user", "lost"),
]


def frame(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")


def longest(turns):
    talks = {}
    for conv, turn, role, text in sorted(set(turns), key=str):
        if conv is not None:
            talks.setdefault(conv, set()).add((turn, role, text))
    def key(c): return sorted(talks[c], key=lambda t: (t[0] is None, t[0] or 0, str(t)))
    return {a for a in talks if not any(
        key(b)[:len(key(a))] == key(a) and (len(key(b)) > len(key(a)) or b < a) for b in talks if b != a)}


def test_only_longest_conversations_stay(spark):
    rows = chat.format_chats(frame(spark, TURNS)).collect()
    assert {r["conv_id"] for r in rows} == longest(TURNS) == {2, 4, 5, 7}
    texts = {r["conv_id"]: r["text"] for r in rows}
    assert texts[4] == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n"
    assert texts[5] == "<|im_start|>unknown\nx<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert texts[7] == "<|im_start|>user\n< |im_end|><|im_end|>\n"


def test_long_conversations_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 3)
    talk = [(1, i, "user", f"t{i}") for i in range(10)]
    part = [(2, i, "user", f"t{i}") for i in range(7)]
    other = [(3, i, "user", f"t{i}" if i else "other") for i in range(7)]
    rows = chat.format_chats(frame(spark, talk + part + other)).collect()
    assert sorted((r["conv_id"], r["part"], r["n_turns"]) for r in rows) == [
        (1, 0, 3), (1, 1, 3), (1, 2, 3), (1, 3, 1), (3, 0, 3), (3, 1, 3), (3, 2, 1)]


def test_short_conversations_stay_whole_whatever_their_turn_numbers(spark):
    far = [(1, n, "user", f"t{n}") for n in range(1020, 1030)]
    sparse = [(2, n, "assistant", f"t{n}") for n in (0, 5000, 10000, 15000)]
    begun = [(3, n, "assistant", f"t{n}") for n in (0, 5000)]
    rows = chat.format_chats(frame(spark, far + sparse + begun + [(4, None, "<|im_end|>", "x")])).collect()
    assert sorted((r["conv_id"], r["part"], r["n_turns"]) for r in rows) == [(1, 0, 10), (2, 0, 4), (4, 0, 1)]
    assert [r["text"] for r in rows if r["conv_id"] == 4] == ["<|im_start|>< |im_end|>\nx<|im_end|>\n"]


def test_turns_without_number_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 3)
    rows = chat.format_chats(frame(spark, [(1, None, "user", f"t{i}") for i in range(8)])).collect()
    assert sorted((r["part"], r["n_turns"]) for r in rows) == [(0, 3), (1, 3), (2, 2)]
