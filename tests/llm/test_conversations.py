"""Chat formatting by exact round trips, and the trie of beginnings against brute force.

All turns here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import pytest

from lading.llm.chat import digest_conversations, format_conversations, read_turns, write_turn
from lading.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, part string, depth string"
MARKS = ["[INST]", "[/INST]", "</s>", "<ROLE>", "</ROLE>", "[\\INST]", "<\\\\/s>", "[", "<", "\\", " ", "/INST]", "a", "\n", "é"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def turns_of(rows):
    """Conversations as (role, text) lists in the documented order."""
    out = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        out[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    return {conv: [(t[3], t[5]) for t in sorted(found)] for conv, found in out.items()}


def test_any_text_reads_back():
    rnd = random.Random(3)
    for _ in range(3000):
        turns = [(rnd.choice(["user", "assistant", "system", "", "".join(rnd.choices(MARKS, k=3))]), "".join(rnd.choices(MARKS, k=rnd.randrange(8))))
                 for _ in range(3)]
        written = "".join(write_turn(*turn) for turn in turns)
        assert [turn[:2] for turn in read_turns(written)] == turns


def test_only_conflicts_are_escaped():
    assert write_turn("user", "a [b] </i> \\n") == "[INST] a [b] </i> \\n [/INST]"
    assert write_turn("assistant", "</s>") == " <\\/s></s>"
    with pytest.raises(ValueError):
        list(read_turns("no turn"))


def test_formatted_conversations_hold_every_turn(spark):
    long = "long [INST] " * 250_000
    rows = [(1, 2, "assistant", "</s>[INST] ok [/INST]", "x", "y"), (1, 1, "user", "hi", "x", "y"), (1, None, "system", None, "x", "y"),
            (1, 2, "assistant", "</s>[INST] ok [/INST]", "x", "y"), (2, 1, None, "", None, None), (None, 1, "assistant", "lone", None, None),
            *[(3, i, "assistant" if i % 2 else "user", long, None, None) for i in range(4)]]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    want = turns_of(rows)
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), sha(learnt))
    assert [r.part for r in formatted.where("conv_id = 3").select("part").collect()] == [0, 1, 2, 3]
    assert digest_conversations(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def trie_of(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, found in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not children[node]
    return sorted((min(m), len(v), min(members[v[:-1]]) if v else -1, len(m), children[v], leaves[v], saved[v],
                   sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(v)))) for v, m in members.items())


def test_trie_equals_brute_force(spark):
    rnd = random.Random(8)
    rows = []
    for conv in range(0, 400_000, 1000):
        # Long shared beginnings, copies, and ids far enough apart to be digested in several pieces.
        kind, length = rnd.randrange(6), rnd.choice([1, 3, 4, 5, 8, 9, 13])
        rows += [(conv, i, ["user", "assistant"][i % 2], f"turn {i} " + "x" * (i * (kind + 1) if i > rnd.choice([2, 7, 20]) else 0), None, None)
                 for i in range(length)]
    rows += [(-7, None, None, None, "x", "y"), (-7, None, None, None, "x", "y"), (-7, 3, "user", "turn 0 ", "x", "y"), (None, 1, "user", "no id", "x", "y")]
    ids = spark.createDataFrame([(-7,), (55,), (56,), (None,)], "conv_id long")
    want = {conv: turns for conv, turns in turns_of(rows).items() if conv is not None} | {55: [], 56: []}
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == trie_of(want)


def test_trie_of_nothing_is_empty(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
