"""Leak search against plain BM25 over all items.  All texts here are made up for the tests."""

import math
import random
from collections import Counter

import pytest

from lading.llm.decontamination import drop_leaks, find_leaks

LENGTH = 40


@pytest.fixture(scope="module")
def items():
    rnd = random.Random(6)
    common, rare = ["the", "of", "a", "is", "in"], [f"w{i}" for i in range(400)]
    made = []
    for _ in range(60):
        words = [rnd.choice(common) if rnd.random() < 0.4 else rnd.choice(rare) for _ in range(LENGTH)]
        made.append(" ".join(words[:30]) + "\n" + " ".join(words[30:]))
    return made


def shingles(words):
    width = min(5, len(words))
    return [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]


def bm25_leaks(items, docs):
    """(doc, item, score) of all pairs; texts are no longer than an item, so each is one passage."""
    split = [item.split() for item in items]
    held = Counter(word for words in split for word in set(words))
    out = {}
    for d, doc in enumerate(docs):
        found = doc.lower().replace("!", " ").split()
        for i, words in enumerate(split):
            weight = {w: math.log1p((len(items) - held[w] + 0.5) / (held[w] + 0.5)) * n * 2.2 / (n + 1.2) for w, n in Counter(words).items()}
            score = sum(weight[w] for w in set(words) & set(found)) / sum(weight.values())
            shares = [sum(s in shingles(found) for s in shingles(part)) / len(shingles(part)) for part in (words, words[:30], words[30:])]
            if score >= 0.6 and min(shares) >= 0.8:
                out[d, i] = round(score, 6)
    return out


@pytest.mark.parametrize("index_chars", [4_000_000, 2_500])
def test_leaks_equal_plain_bm25_whatever_the_index_size(spark, items, index_chars):
    rnd, docs = random.Random(7), []
    for i, item in enumerate(items):
        question, answer = item.split("\n")
        other = items[i - 1].split("\n")[1]
        docs += [item, item.upper().replace(" ", "!  "), question + "\n" + other, question, answer]
        words = item.split()
        words[rnd.randrange(LENGTH)] = "changed"
        docs.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.score, 6) for r in find_leaks(table, benchmark, index_chars=index_chars).collect()}
    want = bm25_leaks(items, docs)
    assert got == want and {d % 6 for d, _ in want} == {0, 1, 5}


def test_a_long_text_is_searched_whole(spark, items):
    filler = "filler words and nothing else " * 60_000
    docs = [filler + items[3] + " " + filler + items[9] + "%%%", filler, None, "", "x" * 3_000_000]
    rows = [(i, text, "clash") for i, text in enumerate(docs)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string")
    benchmark = spark.createDataFrame([*enumerate(items), (100, None), (101, " \n"), (102, "...")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(table, benchmark).collect()) == [(0, 3), (0, 9)]
    assert sorted(r.doc_id for r in drop_leaks(table, benchmark).collect()) == [1, 2, 3, 4]
