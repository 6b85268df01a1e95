"""Packing tokenised texts into as few training sequences of fixed size as possible.

Texts are tokenised once; from there on only lengths matter, and there are at most as many
different lengths as a sequence has tokens.  The bin-packing problem over this histogram is
relaxed to its configuration linear program: how often to use each way of filling a
sequence.  Multiplicative weights solve it: lengths that are behind their demand grow
dearer, and a knapsack over the prices names the most valuable filling.  The solution is
rounded down, the rest placed by best fit, and every piece finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from lading.llm.common import map_batches, portions, saved

# The byte-level BPE's rule for splitting text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Its special tokens: such a string in a text is one token, not spelt out.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 500_000
PRICING_STEPS = 400


class TokenIds:
    """Token ids of texts as little-endian 32-bit integers, remembering the ids of words.

    The tokenizer splits before every space that stands next to a character other than
    white space, so the text from one such space to the next has the same ids anywhere.
    """

    def __init__(self, ranks_file: str):
        import re
        import tiktoken
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.spelling = sorted(ranks, key=ranks.get)
        self._encode = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._gap = re.compile(r"\s \s").search
        self.forget()

    def forget(self) -> None:
        """Let go of the remembered words: the worker lives on and may do other work next."""
        self._known = self._fresh()

    def _fresh(self) -> dict:
        encode = self._encode

        class Known(dict):
            def __missing__(self, word: str) -> bytes:
                self[word] = found = np.array(encode(" " + word), "<u4").tobytes()
                return found
        return Known()

    def of(self, text: str, special: dict[str, int] | None = None, remember: bool = True) -> bytes:
        """Ids of ``text``; strings of ``special`` tokens in it, if given, have their own id.

        Without ``remember`` the text is encoded as a whole and no word is kept in memory.
        """
        for mark, token in (special or {}).items():
            if mark in text:
                return np.array([token], "<u4").tobytes().join(
                    self.of(part, special, remember) for part in text.split(mark))
        if not remember or self._gap(text):
            return np.array(self._encode(text), "<u4").tobytes()
        if len(self._known) > REMEMBERED_WORDS:
            self._known = self._fresh()
        first, *words = text.split(" ")
        return np.array(self._encode(first), "<u4").tobytes() + b"".join(map(self._known.__getitem__, words))


_tokenizers: dict[str, TokenIds] = {}


def tokenizer(ranks_file: str) -> TokenIds:
    """The worker's tokenizer for a rank file, kept between tasks."""
    if ranks_file not in _tokenizers:
        _tokenizers[ranks_file] = TokenIds(ranks_file)
    return _tokenizers[ranks_file]


def token_pieces(docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 size: int = 1024, end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """Each text's ids and the end id, cut into pieces of at most ``size`` (the first may be shorter).

    Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``ids`` (binary); ``part`` and ``place`` number the pieces of one length within a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = tokenizer(ranks_file)
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in portions(batches, "text"):
            rows, out = [], [[] for _ in range(6)]
            for row, text in enumerate(batch["text"].to_pylist()):
                data = ids.of(text or "", SPECIAL_TOKENS, remember=False) + end
                total = len(data) // 4
                stop = total % size or min(size, total)
                start = piece = 0
                while start < total:
                    chunk = data[4 * start:4 * stop]
                    length = stop - start
                    rows.append(row)
                    for column, value in zip(out, (piece, start, length, zlib.crc32(chunk), seen[length], chunk)):
                        column.append(value)
                    seen[length] += 1
                    start, stop, piece = stop, stop + size, piece + 1
            piece, start, length, crc, place, chunks = out
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array([part] * len(rows), pa.int32()),
                 pa.array(place, pa.int64()), *([pa.array(chunks, pa.binary())] if keep_ids else [])],
                ["id", "piece", "start", "length", "ids_crc32", "part", "place", *(["ids"] if keep_ids else [])])
        ids.forget()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, "
              "part int, place long" + (", ids binary" if keep_ids else ""))
    return map_batches(texts, cut, schema).withColumnRenamed("id", id_col)


def pack_texts(docs: DataFrame, ranks_file: str, *, size: int = 1024, **options) -> DataFrame:
    """Pieces of all ``docs`` with their ``sequence_id`` and ``offset`` in that sequence.

    Every row of ``docs`` is packed, repeated ones too; a null text has only the end id.
    Pieces fill their sequences from 0 without gaps.  Options are those of `token_pieces`.
    """
    pieces = saved(token_pieces(docs, ranks_file, size=size, **options), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = saved(counts.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-bases")
    demand = np.zeros(size + 1, np.int64)
    for row in bases.groupBy("length").agg(F.sum("n").alias("n")).collect():
        demand[row["length"]] = row["n"]
    plan = pieces.sparkSession.sparkContext.broadcast(places(pack_lengths(demand), size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, each, offset, base = plan.value
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(starts, length * _RANKS + rank, side="right") - 1
            nth = length * _RANKS + rank - starts[at]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(base[at] + nth // each[at]),
                 pa.array(offset[at] + nth % each[at] * length)], [*kept, "sequence_id", "offset"])

    ranked = pieces.join(bases.select("length", "part", "base"), ["length", "part"])
    kept = [c for c in pieces.columns if c not in ("part", "place")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in kept)
    return map_batches(ranked.select(*kept, (F.col("base") + F.col("place")).alias("rank")), place,
                       fields + ", sequence_id long, offset long")


_RANKS = 1 << 48  # pieces of one length, at most


def places(groups: list[tuple[dict[int, int], int]], size: int) -> tuple[np.ndarray, ...]:
    """Lookup table of a packing: from which rank on pieces of a length go to which sequences."""
    used, rows, sequence = [0] * (size + 1), [], 0
    for filling, times in groups:
        offset = 0
        for length, each in filling.items():
            rows.append((length * _RANKS + used[length], each, offset, sequence))
            used[length] += each * times
            offset += each * length
        sequence += times
    return tuple(np.array(column, np.int64) for column in zip(*sorted(rows))) if rows else (np.zeros(0, np.int64),) * 4


def pack_lengths(demand: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Fillings (length to number of pieces) and how many sequences have each.

    ``demand[length]`` is the number of pieces of a length; the last index is the size of a
    sequence.  Sequences hold exactly the pieces asked for.
    """
    size = len(demand) - 1
    left = demand.copy()
    groups = [({size: 1}, int(left[size]))] if left[size] else []
    left[size] = 0
    for filling, times in _fractional(left).items():
        if times := int(times + 1e-9):
            groups.append((dict(filling), times))
            for length, each in filling:
                left[length] -= each * times
    return _best_fit(groups, left, size)


def _fractional(demand: np.ndarray) -> dict[tuple[tuple[int, int], ...], float]:
    """Near-optimal uses of fillings in the configuration linear program for ``demand``.

    Every step prices a piece by its length times its weight, takes the dearest filling for
    half of what its scarcest length still allows, and lowers the weights of the lengths it
    served by the share of their demand that it met.
    """
    size = len(demand) - 1
    lengths = np.flatnonzero(demand)
    need = demand[lengths].astype(float)
    unmet, weight = need.copy(), np.ones(len(lengths))
    uses: dict[tuple[tuple[int, int], ...], float] = {}
    for _ in range(PRICING_STEPS):
        live = np.flatnonzero(unmet >= 1)
        if not len(live):
            break
        chosen = _knapsack(lengths[live], lengths[live] * weight[live], size)
        at, each = live[list(chosen)], np.array(list(chosen.values()))
        most = (unmet[at] / each).min()
        times = max(most / 2, min(1, most))
        unmet[at] -= each * times
        weight[at] *= np.exp(-0.5 * each * times / need[at])
        filling = tuple(zip(lengths[at].tolist(), each.tolist()))
        uses[filling] = uses.get(filling, 0) + times
    return uses


def _knapsack(lengths: np.ndarray, value: np.ndarray, size: int) -> dict[int, int]:
    """The most valuable multiset of lengths that fits, by dynamic programming over the room used."""
    best, taken = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fit = np.searchsorted(lengths, room, side="right")
        best[room] = best[room - 1]
        if fit:
            total = value[:fit] + best[room - lengths[:fit]]
            i = int(total.argmax())
            if total[i] > best[room]:
                best[room], taken[room] = total[i], i
    out: dict[int, int] = {}
    room = size
    while room > 0:
        i = int(taken[room])
        if i < 0:
            room -= 1
        else:
            out[i] = out.get(i, 0) + 1
            room -= int(lengths[i])
    return out


def _best_fit(groups: list[tuple[dict[int, int], int]], left: np.ndarray, size: int) -> list[tuple[dict[int, int], int]]:
    """Place what is left, longest first, where it leaves the least room; equal sequences move together."""
    gaps: dict[int, list[tuple[dict[int, int], int]]] = {}

    def shelve(filling: dict[int, int], times: int) -> None:
        gaps.setdefault(size - sum(k * v for k, v in filling.items()), []).append((filling, times))

    for group in groups:
        shelve(*group)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            gap = min((g for g, held in gaps.items() if g >= length and held), default=None)
            if gap is None:
                each = min(size // length, count)
                shelve({length: each}, count // each)
                count %= each
                continue
            filling, times = gaps[gap].pop()
            each = max(1, min(gap // length, count // times))
            moved = min(times, count // each)
            shelve(filling | {length: filling.get(length, 0) + each}, moved)
            if times > moved:
                gaps[gap].append((filling, times - moved))
            count -= each * moved
    return [group for held in gaps.values() for group in held]
