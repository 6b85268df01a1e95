"""Finding benchmark items inside training texts.

The benchmark items form a BM25 inverted index; every passage of every training text is a
query.  An item's score is the share of its own BM25 weight that the passage covers.  The
search is a block-max WAND over whole batches of passages: items lie in blocks, and each
term keeps its largest weight in every block.  Common terms can't lift an item over the
threshold without rarer ones, so only the rarer terms' lists are followed; where their
block maxima and all that the common terms could add reach the threshold, the passage is
scored in full.  Items above the threshold are then held against the passage: the word
shingles of both question and answer have to occur there.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lading.llm.common import SLICE_BYTES, map_batches, saved, slices, text_bytes
from lading.llm.hashing import LOWERED_VALUES, Spans, mix, word_bounds

BLOCK_ITEMS = 8
# Text of benchmark items that one index holds; a larger benchmark takes several in turn, with
# the same weights as in a single one.
INDEX_CHARS = 4_000_000
# Share of an item's weight that its common terms may have together.
COMMON_SHARE = 0.25
# Words are runs of letters and digits, so marks stuck to one don't hide it; beyond ASCII all counts as letters.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BETWEEN_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_K1, _B = 1.2, 0.75
_SHINGLE = 5


class ItemIndex:
    """BM25 index of benchmark items, with block maxima.

    ``counts`` says in how many items of the whole benchmark each word occurs, ``n_items`` how
    many there are and ``mean_length`` how many words they have on average."""

    def __init__(self, ids: list, texts: list[str], counts: dict[str, int], n_items: int, mean_length: float):
        column = pa.array(texts, pa.string())
        data, offsets = text_bytes(column)
        starts, ends, firsts = word_bounds(data, offsets, _BETWEEN)
        words = Spans(data, LOWERED_VALUES).hash(starts, ends)
        self.words = [words[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        # The last line is the answer, what comes before is the question.
        lines = [offsets[i] + len(t.rstrip().rpartition("\n")[0].encode()) for i, t in enumerate(texts)]
        self.questions = [int(np.searchsorted(starts[a:b], line)) for a, b, line in zip(firsts[:-1], firsts[1:], lines)]
        self.ids = ids
        self.longest = max([2, *map(len, self.words)])
        self.terms, term = np.unique(words, return_inverse=True)
        item = np.repeat(np.arange(len(ids)), np.diff(firsts))
        pair, count = np.unique(term.astype(np.int64) * len(ids) + item, return_counts=True)
        term, item = pair // len(ids), pair % len(ids)
        lengths = np.diff(firsts)
        held = np.bincount(term, minlength=len(self.terms))
        spelt, at = text_bytes(pa.array(list(counts), pa.string()))
        everywhere = np.zeros(len(self.terms))
        everywhere[np.searchsorted(self.terms, Spans(spelt, LOWERED_VALUES).hash(at[:-1], at[1:]))] = list(counts.values())
        rare = np.log1p((n_items - everywhere + 0.5) / (everywhere + 0.5))
        weight = rare[term] * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * lengths[item] / mean_length))
        weight /= np.bincount(item, weight, minlength=len(ids))[item]
        self.item, self.weight = item, weight
        self.first = np.concatenate(([0], np.cumsum(held)))
        self._divide(term, held)

    def _divide(self, term: np.ndarray, held: np.ndarray) -> None:
        """Set the common terms apart and list the rarer ones by block, with their maxima."""
        self.rare = np.ones(len(self.terms), bool)
        common = np.zeros(len(self.ids))
        for t in np.argsort(-held, kind="stable"):
            listed = slice(self.first[t], self.first[t + 1])
            more = common[self.item[listed]] + self.weight[listed]
            if more.max() > COMMON_SHARE:
                break
            common[self.item[listed]] = more
            self.rare[t] = False
        blocks = -(-len(self.ids) // BLOCK_ITEMS)
        self.spare = np.zeros(blocks)
        np.maximum.at(self.spare, np.arange(len(self.ids)) // BLOCK_ITEMS, common)
        pair, place = np.unique(term * blocks + self.item // BLOCK_ITEMS, return_inverse=True)
        self.bound = np.zeros(len(pair))
        np.maximum.at(self.bound, place, self.weight)
        self.block = pair % blocks
        self.block_first = np.searchsorted(pair // blocks, np.arange(len(self.terms) + 1))
        self._known = np.zeros(1 << 20, bool)
        self._known[(self.terms[self.rare] & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def _terms_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and terms of the words that the index holds."""
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[term] == words)
        return at, term[at]

    def find(self, column: pa.Array, threshold: float, overlap: float) -> list[tuple]:
        """(row, item id, score, overlap, question overlap, answer overlap) of the items found in each text."""
        best: dict[tuple[int, int], tuple] = {}
        data, offsets = text_bytes(column)
        if not len(self.terms):
            return []
        for first, last in slices(offsets):
            low = offsets[first]
            part, bounds = data[low:offsets[last]], offsets[first:last + 1] - low
            starts, ends, firsts = word_bounds(part, bounds, _BETWEEN)
            words = _word_hashes(part, starts, ends)
            for start, stop, items, scores in self._search(words, firsts, threshold):
                row = first + int(np.searchsorted(firsts, start, side="right")) - 1
                for item, score in zip(items.tolist(), scores.tolist()):
                    shares = self._overlap(item, words[start:stop])
                    if min(shares) >= overlap and (score, shares) > best.get((row, item), (0.0, ())):
                        best[row, item] = (score, shares)
        return [(row, self.ids[item], score, *shares) for (row, item), (score, shares) in sorted(best.items())]

    def _search(self, words: np.ndarray, firsts: np.ndarray, threshold: float) -> Iterator[tuple]:
        """(start, stop, items, scores) of the passages with items above the threshold.

        Texts are cut into cells of the longest item's length; a passage is two
        neighbouring cells, so every item lies whole in some passage.
        """
        maybe = np.flatnonzero(self._known[(words & np.uint64(0xFFFFF)).astype(np.int64)])
        at, term = self._terms_of(words[maybe])
        at, term = maybe[at][self.rare[term]], term[self.rare[term]]
        cells = -(-np.diff(firsts) // self.longest)
        base = np.concatenate(([0], np.cumsum(cells)))
        row = np.searchsorted(firsts, at, side="right") - 1
        pair = np.unique((base[row] + (at - firsts[row]) // self.longest) * len(self.terms) + term)
        cell, term = pair // len(self.terms), pair % len(self.terms)
        lists = self.block_first[term + 1] - self.block_first[term]
        listed = np.arange(lists.sum()) + np.repeat(self.block_first[term] - np.cumsum(lists) + lists, lists)
        blocks = len(self.spare)
        # What each cell can add to each block it has terms of; a passage adds up its two cells.
        pair, place = np.unique(np.repeat(cell, lists) * blocks + self.block[listed], return_inverse=True)
        bound = np.bincount(place, self.bound[listed], minlength=len(pair))
        second = ~np.isin(pair // blocks, base[:-1])
        passage, place = np.unique(np.concatenate((pair, pair[second] - blocks)), return_inverse=True)
        total = np.bincount(place, np.concatenate((bound, bound[second])), minlength=len(passage)) + self.spare[passage % blocks]
        passage = passage[total >= threshold]
        for c in np.unique(passage // blocks):
            live = np.zeros(blocks, bool)
            live[passage[slice(*np.searchsorted(passage, (c * blocks, (c + 1) * blocks)))] % blocks] = True
            row = int(np.searchsorted(base, c, side="right")) - 1
            start = firsts[row] + (c - base[row]) * self.longest
            stop = min(start + 2 * self.longest, firsts[row + 1])
            lists = [slice(self.first[t], self.first[t + 1]) for t in np.unique(self._terms_of(words[start:stop])[1])]
            if not lists:
                continue
            item = np.concatenate([self.item[x] for x in lists])
            score = np.bincount(item, np.concatenate([self.weight[x] for x in lists]), minlength=len(self.ids))
            items = np.flatnonzero((score >= threshold) & np.repeat(live, BLOCK_ITEMS)[:len(score)])
            if len(items):
                yield start, stop, items, score[items]

    def _overlap(self, item: int, passage: np.ndarray) -> tuple[float, float, float]:
        words, question = self.words[item], self.questions[item]
        return tuple(_contained(part, passage) for part in (words, words[:question], words[question:]))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words, a stretch of text at a time, so that long texts take little memory."""
    out, first = [np.zeros(0, np.uint64)], 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + SLICE_BYTES)), first + 1)
        low = starts[first]
        out.append(Spans(data[low:ends[last - 1]], LOWERED_VALUES).hash(starts[first:last] - low, ends[first:last] - low))
        first = last
    return np.concatenate(out)


def _contained(words: np.ndarray, passage: np.ndarray) -> float:
    """Share of the word shingles of ``words`` that the passage has; 1 if there are none."""
    width = min(_SHINGLE, len(words))
    if not width:
        return 1.0
    own, other = (_grams(x, width) for x in (words, passage))
    return float(np.isin(own, other).mean())


def _grams(words: np.ndarray, width: int) -> np.ndarray:
    count = max(len(words) - width + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = mix(out + words[i:i + count])
    return out


def _indexes(benchmark: DataFrame, item_col: str, text_col: str, index_chars: int = INDEX_CHARS) -> Iterator[ItemIndex]:
    """Indexes that together hold all items with words; each is of bounded size."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where(r"text RLIKE '\\S'")
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = items.select("item", "text", F.array_remove(F.split(lowered, _BETWEEN_PATTERN), "").alias("words"))
    chars, n_items, mean_length = words.where(F.size("words") > 0).agg(
        F.sum(F.length("text")), F.count("*"), F.avg(F.size("words"))).first()
    if not n_items:
        return
    counts = saved(words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "item-words")
    parts = -(-chars // index_chars)
    for part in range(parts):
        own = words.where((F.size("words") > 0) & (F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part))
        held = own.select("item", "text").orderBy("item", "text").collect()
        if held:
            known = counts.join(own.select(F.explode("words").alias("word")), "word", "left_semi").collect()
            yield ItemIndex([r["item"] for r in held], [r["text"] for r in held], dict(known), n_items, mean_length)


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", item_col: str = "item_id",
               text_col: str = "text", threshold: float = 0.6, overlap: float = 0.8, index_chars: int = INDEX_CHARS) -> DataFrame:
    """One row per text of ``docs`` and benchmark item found in it.

    Columns: the text's id, the item's id, ``score`` (share of the item's BM25 weight) and
    the shares of its five-word shingles found in the passage: ``overlap`` over the whole
    item, ``question_overlap`` and ``answer_overlap`` for what precedes its last line and for
    that line.  All three have to reach ``overlap``.  Null texts and items without words match nothing; repeated rows are
    reported each.  A very long text is searched whole, with memory for its words only.
    ``threshold`` has to be more than `COMMON_SHARE`.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = texts.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, score double, overlap double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, item_col, text_col, index_chars):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        item_type = benchmark.select(item_col).limit(0).toArrow().schema.field(0).type

        def search(batches, shared=shared, item_type=item_type) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = shared.value.find(batch["text"], threshold, overlap)
                row, item, *measures = zip(*hits) if hits else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row, pa.int64())), pa.array(item, item_type),
                     *(pa.array(m, pa.float64()) for m in measures)],
                    ["id", "item", "score", "overlap", "question_overlap", "answer_overlap"])

        found = found.union(map_batches(texts, search, schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, item_col: str = "item_id", text_col: str = "text",
               threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which `find_leaks` finds no item, unchanged and without a shuffle."""
    schema = docs.schema
    for index in _indexes(benchmark, item_col, text_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def sift(batches, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[hit[0] for hit in shared.value.find(batch[text_col], threshold, overlap)]] = False
                yield batch.filter(pa.array(clean))

        docs = map_batches(docs, sift, schema)
    return docs
