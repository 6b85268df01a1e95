"""Token alignment against a plain comparison of all end positions, with the tokenizers' own ids.

All texts here are made up for the tests.
"""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from lading.llm.jobs import BYTE_BPE, PIECES
from lading.llm.token_alignment import LARGE_GROUP, align_tokens, rate_links, unequal_stretches

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [None, "", " ", "  ", "a", "The quick brown fox", "The quick brown fox", "tokenization of unbelievable words\n\n  indented \t x ",
         "<|endoftext|> </s> <s>", "déjà vu 東京 🙂 \x00", "has a ▁ mark", "#" * 3000, " " * 3001 + "=" * 77, "ab1" * 40_000,
         "one two three four. " * 300, "x y　z"]


def spellings():
    from tokenizers import Tokenizer
    import sentencepiece
    bytes_ = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bytes_.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECES))
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def first(text):
        return [(i, bytes(byte_of[c] for c in bytes_.id_to_token(i))) for i in bytes_.encode(" " + text, add_special_tokens=False).ids]

    def second(text):
        return [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
                for i in pieces.encode(text)]
    return first, second


def groups_of(text, first, second):
    sides = first(text), second(text)
    if any(b"".join(s for _, s in side) != (" " + text).encode() for side in sides):
        return []
    ends = [np.cumsum([len(s) for _, s in side]).tolist() for side in sides]
    shared = sorted(set(ends[0]) & set(ends[1]))
    out, at = [], [0, 0]
    for end in shared:
        stop = [ends[k].index(end, at[k]) + 1 for k in (0, 1)]
        out.append(tuple([i for i, _ in sides[k][at[k]:stop[k]]] for k in (0, 1)))
        at = stop
    return out


@pytest.mark.parametrize("frequent_pairs", [1 << 20, 40, 0])
def test_alignment_equals_comparing_all_ends(spark, frequent_pairs):
    rows = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, n_a int")
    aligned = align_tokens(docs, os.path.join(FOLDER, BYTE_BPE), os.path.join(FOLDER, PIECES)).cache()
    got = {r.doc_id: tuple(r) for r in rate_links(aligned, frequent_pairs=frequent_pairs).collect()}
    tokenizers = spellings()
    groups = {i: groups_of(text, *tokenizers) if text else [] for i, text in enumerate(TEXTS)}
    links = {i: Counter() for i in groups}
    for i, found in groups.items():
        for a, b in found:
            for (x, m), (y, n) in ((p, q) for p in Counter(a).items() for q in Counter(b).items()):
                links[i][x, y] += m * n
    counts = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for i, found in groups.items():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert got[i] == (i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(links[i].values()),
                          hashlib.sha256(written.encode()).hexdigest() if found else "",
                          sum(m for p, m in links[i].items() if counts[p] == best[p[0]]), sum(m * counts[p] for p, m in links[i].items())), TEXTS[i]
    assert max(len(a) * len(b) for a, b in groups[11]) > LARGE_GROUP


def test_stretches_meet_again():
    a, b = np.array([1, 2, 4, 5, 6, 7, 9, 12]), np.array([1, 3, 4, 5, 6, 7, 8, 12])
    assert unequal_stretches(a, b).tolist() == [[1, 3, 1, 3], [6, 8, 6, 8]]
    assert unequal_stretches(a, a).tolist() == [] and unequal_stretches(a[:0], a[:0]).tolist() == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rate_links(align_tokens(docs, os.path.join(FOLDER, BYTE_BPE), os.path.join(FOLDER, PIECES))).count() == 0
