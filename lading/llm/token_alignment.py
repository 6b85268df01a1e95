"""Which tokens of two tokenizers stand for the same bytes, and which pairs of ids belong together.

Both tokenizers cut the same bytes.  Places where both cut divide a text into groups; the
tokens of a group, one or more on each side, are linked.  Most tokens match one to one, so
the end positions of both are compared at the current shift between their indices in
stretches that double as long as they agree.  Where they part, the group is followed token by
token until the ends meet again, which sets the next shift.

How often two ids are linked is counted over all texts.  The most frequent pairs fit into a
table of fixed size that every task holds; only rarer ones meet their counts in a join.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lading.llm.common import map_batches, saved, slices, text_bytes
from lading.llm.packing import REMEMBERED_WORDS, tokenizer

# Pairs in the table that goes to every task: 17 MB.
FREQUENT_PAIRS = 1 << 20
# From this many links on, repeated ids of a group are counted before they are paired.
LARGE_GROUP = 4096


class PieceIds:
    """Ids of texts under a SentencePiece model, remembering the ids of words.

    No piece goes on after a space that follows another character, so a text may be cut
    there; this also keeps the memory for very long texts small.
    """

    def __init__(self, model_file: str):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.spelling = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        self._cut = re.compile(r" +[^ ]*").findall
        self._known: dict[str, bytes] = {}

    def _encode(self, part: str) -> bytes:
        # The model puts a space before a text by itself, but not before an empty one.
        ids = self._model.encode(part[1:]) if part != " " else [self._model.piece_to_id("▁")]
        self._known[part] = found = np.array(ids, "<u4").tobytes()
        return found

    def of(self, spaced: str) -> bytes:
        """Ids of a text, given with the space before it, as little-endian 32-bit integers."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        known = self._known
        return b"".join([known.get(part) or self._encode(part) for part in self._cut(spaced)])


def unequal_stretches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rows (first, end in ``a``, first, end in ``b``) of all groups that aren't one to one.

    ``a`` and ``b`` are increasing end positions with the same last value.
    """
    ends_a, ends_b = a.astype("<i8").tobytes(), b.astype("<i8").tobytes()
    list_a, list_b = a.tolist(), b.tolist()
    i, j, size, out = 0, 0, 8 * len(a), []
    while i < size:
        step = 8
        while ends_a[i:i + step] == ends_b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
            if i >= size:
                return np.array(out, np.int64).reshape(-1, 4)
        while step > 8:
            step //= 2
            if ends_a[i:i + step] == ends_b[j:j + step]:
                i, j = i + step, j + step
        p, q = i // 8, j // 8
        first_p, first_q, x, y = p, q, list_a[p], list_b[q]
        while x != y:
            if x < y:
                p += 1
                x = list_a[p]
            else:
                q += 1
                y = list_b[q]
        out.append((first_p, p + 1, first_q, q + 1))
        i, j = 8 * (p + 1), 8 * (q + 1)
    return np.array(out, np.int64).reshape(-1, 4)


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... count - 1 for every count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Aligned:
    """Token ids of adjacent texts with their groups, as arrays.

    ``last_a`` and ``last_b`` mark the tokens that end a group.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray):
        self.a, self.b = a, b
        uneven = unequal_stretches(ends_a, ends_b)
        self.last_a, self.last_b = np.ones(len(a), bool), np.ones(len(b), bool)
        for last, first, end in ((self.last_a, uneven[:, 0], uneven[:, 1]), (self.last_b, uneven[:, 2], uneven[:, 3])):
            inner = end - first - 1
            last[np.repeat(first, inner) + _spread(inner)] = False
        self.group_a = np.cumsum(self.last_a) - self.last_a
        self.group_b = np.cumsum(self.last_b) - self.last_b
        self.ends_a, self.ends_b = np.flatnonzero(self.last_a) + 1, np.flatnonzero(self.last_b) + 1

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Group, id of each side and number of links; ids that repeat in a large group come once."""
        n_a, n_b = np.diff(self.ends_a, prepend=0), np.diff(self.ends_b, prepend=0)
        large = n_a * n_b > LARGE_GROUP
        small = np.where(large, 0, n_a * n_b)
        group, place = np.repeat(np.arange(len(n_a)), small), _spread(small)
        width = n_b[group]
        parts = [(group, self.a[(self.ends_a - n_a)[group] + place // width], self.b[(self.ends_b - n_b)[group] + place % width],
                  np.ones(len(group), np.int64))]
        for g in np.flatnonzero(large):
            ids_a, times_a = np.unique(self.a[self.ends_a[g] - n_a[g]:self.ends_a[g]], return_counts=True)
            ids_b, times_b = np.unique(self.b[self.ends_b[g] - n_b[g]:self.ends_b[g]], return_counts=True)
            parts.append((np.full(len(ids_a) * len(ids_b), g), np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a)),
                          np.outer(times_a, times_b).ravel()))
        return tuple(np.concatenate(column) for column in zip(*parts))


def align_tokens(docs: DataFrame, ranks_file: str, pieces_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token groups of every text under two tokenizers, with the distinct linked id pairs.

    The text is read with a space before it, and strings of special tokens are plain text.
    Returns the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` (of all groups
    written as ``a1,a2|b1;a3|b2,b3``), and the arrays ``pairs`` (first id times 2^32 plus
    second id) and ``links`` (how many links each has).  A text that is null or empty, or
    whose tokens don't spell it, has no tokens: zeros, an empty digest and empty arrays.
    Repeated rows each count; further columns are ignored.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = tokenizer(ranks_file), _pieces(pieces_file)
        sizes_a, sizes_b = (np.array([len(s) for s in t.spelling]) for t in (first, second))
        written = np.array([f"{i}{mark}" for marks, t in ((",|", first), (",;", second)) for mark in marks
                            for i in range(len(t.spelling))], object)
        for batch in batches:
            for low, high in slices(text_bytes(batch["text"])[1]):
                texts = [" " + text if text else "" for text in batch["text"][low:high].to_pylist()]
                yield _aligned_rows(batch["id"][low:high], texts, first, second, sizes_a, sizes_b, written)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, pairs array<long>, links array<long>")
    return map_batches(texts, align, schema).withColumnRenamed("id", id_col)


_piece_models: dict[str, PieceIds] = {}


def _pieces(model_file: str) -> PieceIds:
    if model_file not in _piece_models:
        _piece_models[model_file] = PieceIds(model_file)
    return _piece_models[model_file]


def _aligned_rows(ids: pa.Array, texts: list[str], first, second, sizes_a: np.ndarray, sizes_b: np.ndarray,
                  written: np.ndarray) -> pa.RecordBatch:
    found_a, found_b = [], []
    for text in texts:
        a, b = np.frombuffer(first.of(text), "<u4"), np.frombuffer(second.of(text), "<u4")
        if any(b"".join([t.spelling[i] for i in x.tolist()]) != text.encode() for t, x in ((first, a), (second, b))):
            a = b = a[:0]
        found_a.append(a)
        found_b.append(b)
    n_a, n_b = (np.array([len(x) for x in found], np.int64) for found in (found_a, found_b))
    a, b = (np.concatenate(found).astype(np.int64) for found in (found_a, found_b))
    all_ = Aligned(a, b, np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]))
    # Groups never cross texts, whose ends both tokenizers share.
    row_a, row_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
    row_of_group = row_a[all_.ends_a - 1]
    n_groups = np.bincount(row_of_group, minlength=len(texts))

    group, link_a, link_b, times = all_.links()
    row, pair = row_of_group[group], (link_a << 32) | link_b
    order = np.lexsort((pair, row))
    row, pair, times = row[order], pair[order], times[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])
    at = np.flatnonzero(new)
    links = np.add.reduceat(times, at) if len(at) else times
    row, pair = row[at], pair[at]
    offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    n_links = np.diff(np.concatenate([[0], np.cumsum(links)])[offsets])

    # Every token as it stands in the written groups: those of the first side come before the second's.
    size_a, size_b = len(sizes_a), len(sizes_b)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate([[0], all_.ends_b])[all_.group_a]] = a + size_a * all_.last_a
    order[np.arange(len(b)) + all_.ends_a[all_.group_b]] = b + 2 * size_a + size_b * all_.last_b
    stops = np.cumsum(n_a + n_b)
    digests = [hashlib.sha256("".join(written[order[stop - n:stop]])[:-1].encode()).hexdigest() if n else ""
               for stop, n in zip(stops.tolist(), (n_a + n_b).tolist())]
    lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)) for values in (pair, links)]
    return pa.RecordBatch.from_arrays(
        [ids, *(pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups, n_links)), pa.array(digests, pa.string()), *lists],
        ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (rows that have it linked) and ``best`` (no pair with its first id has more)."""
    counts = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.withColumn("first", first).join(most, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, *, id_col: str = "doc_id", frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` instead of the pairs.

    A pair counts as often as rows have it linked.  ``count_sum`` adds up the counts of all
    links of a row, and ``n_best`` is how many of them have the highest count of their first id.
    ``aligned`` should be a saved table, since it is read twice.
    """
    counts = saved(pair_counts(aligned), "rated-pairs")
    # The smallest power of two that few enough pairs reach.
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().collect())
    level = max(sizes, default=0) + 1
    while level and sum(n for size, n in sizes.items() if size >= level - 1) <= frequent_pairs:
        level -= 1
    table = counts.where(F.col("n") >= 1 << level).sort("pair").toArrow()
    frequent = aligned.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = frequent.value
        for batch in batches:
            pairs, links = (batch[c].flatten().to_numpy() for c in ("pairs", "links"))
            offsets = np.concatenate([[0], np.cumsum(batch["pairs"].value_lengths().to_numpy())])
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            at = at[found]
            sums = []
            for value in (links[found] * best[at], links[found] * n[at]):
                whole = np.zeros(len(pairs) + 1, np.int64)
                whole[1:][found] = value
                sums.append(pa.array(np.diff(np.cumsum(whole)[offsets])))
            left = np.concatenate([[0], np.cumsum(~found)])[offsets].astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(left), pa.array(v[~found])) for v in (pairs, links)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *sums, *rest], [*kept, "n_best", "count_sum", "pairs", "links"])

    kept = ["row", *[c for c in aligned.columns if c not in ("pairs", "links")]]
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    rated = saved(map_batches(rows.select(*kept, "pairs", "links"), rate,
                              fields + ", n_best long, count_sum long, pairs array<long>, links array<long>"), "rated-links")
    rare = (rated.where(F.size("pairs") > 0).select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links"))
            .join(counts.where(F.col("n") < 1 << level), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more")))
    return rated.join(rare, "row", "left").select(
        *kept[1:], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))
