"""Byte passages that occur more than once in a corpus, found with run-length text indexes.

A passage of ``length`` bytes is repeated if it also starts anywhere else, in the same text
or another.  One index over the whole corpus wouldn't fit anywhere, so windows first meet
by content: each window of ``length`` bytes is assigned to the anchor in it, the position
whose next ``ANCHOR_BYTES`` bytes have the smallest hash.  Equal windows have equal anchors.

The windows of one anchor form one stretch of text.  Stretches that are equal as a whole are
stored once with their number, as a run-length index stores copies.  Where an anchor has
several different stretches, these are indexed together: a Burrows-Wheeler transform whose
runs keep a sample at each end, from which the longest match of every position follows in
one pass over the text.

Bytes are compared as 64-bit hashes of spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lading.llm.common import key_filter, map_batches, passes, saved, shuffle_width, text_bytes
from lading.llm.hashing import Spans, mix

ANCHOR_BYTES = 100
# Stretches of one anchor that one index may hold; more are divided by longer shared text.
INDEX_STRETCHES = 2000
_END = 0xFF  # never a byte of UTF-8
_KEY, _SPANS = "_repeats_key", "_repeats_spans"


def remove_repeats(docs: DataFrame, text_col: str = "text", *, length: int = 400,
                   index_stretches: int = INDEX_STRETCHES, whole_characters: bool = False) -> DataFrame:
    """``docs`` with the bytes that repeated passages cover taken out of each text.

    Adds ``kept`` (binary, the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs); columns of ``docs`` with these names are replaced.  All
    occurrences of a passage go, the first included.  A null text counts as empty; a text
    shorter than ``length`` stays whole; rows with equal texts repeat each other.
    With ``whole_characters`` a character that a passage's end divides goes as a whole.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*added)
    key = F.xxhash64(F.col(text_col), F.lit(length))
    spans = repeated_spans(docs.select(F.col(text_col).alias("text")), length=length, index_stretches=index_stretches)
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_bytes = F.octet_length(text).cast("long")
    spans = spans.select(F.col("key").alias(_KEY), F.struct("starts", "ends").alias(_SPANS))
    starts, ends = F.col(_SPANS)["starts"], F.col(_SPANS)["ends"]
    data, first, last = text.cast("binary"), starts, ends
    if whole_characters:
        first, last = F.transform(starts, lambda at: _border(data, at, -1)), F.transform(ends, lambda at: _border(data, at, 1))
    return (docs.withColumn(_KEY, key).join(spans, _KEY, "left").drop(_KEY)
            .withColumn("kept", _without(data, first, last, n_bytes))
            .withColumn("n_bytes", n_bytes)
            .withColumn("n_removed", n_bytes - F.octet_length("kept"))
            .withColumn("n_spans", F.when(starts.isNull(), 0).otherwise(F.size(starts)).cast("long")).drop(_SPANS))


def _border(data: F.Column, at: F.Column, step: int) -> F.Column:
    """The nearest place from ``at`` on, in steps of ``step``, where no UTF-8 character is divided."""
    def divides(place: F.Column) -> F.Column:
        return F.substring(data, (place + 1).cast("int"), F.lit(1)).between(F.lit(b"\x80"), F.lit(b"\xbf"))

    return (F.when(~divides(at), at).when(~divides(at + step), at + step).when(~divides(at + 2 * step), at + 2 * step)
            .otherwise(at + 3 * step))


def _without(data: F.Column, starts: F.Column, ends: F.Column, size: F.Column) -> F.Column:
    """``data`` without the spans, joined again; unchanged where there are none."""
    begins = F.concat(F.array(F.lit(0).cast("long")), ends)
    stops = F.concat(starts, F.array(size))
    pieces = F.transform(F.arrays_zip(begins.alias("b"), stops.alias("e")),
                         lambda x: F.substring(data, (x["b"] + 1).cast("int"), F.greatest(x["e"] - x["b"], F.lit(0)).cast("int")))
    return F.when(starts.isNull(), data).otherwise(F.aggregate(pieces, F.lit(b""), lambda a, b: F.concat(a, b)))


def repeated_spans(texts: DataFrame, *, length: int, index_stretches: int = INDEX_STRETCHES) -> DataFrame:
    """(key, starts, ends) of the repeated bytes of each distinct text; the key is a hash of the text."""
    keyed = texts.where(F.octet_length("text") >= length).select(F.xxhash64("text", F.lit(length)).alias("key"), "text")
    anchors = saved(_anchors(keyed, length), "anchors")
    stretches = anchors.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"), F.min(
        F.struct("key", "start", "windows", "lead")).alias("at"))
    groups = stretches.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total"))
    repeated = saved(stretches.join(groups.where("total > 1"), "anchor"), "repeated-anchors")
    whole = repeated.where("copies > 1").select("anchor", "stretch", F.lit(0).alias("low"), F.col("at.windows").alias("high"))
    mixed = repeated.where("kinds > 1").select("anchor", "stretch", "copies", "at.*")
    partly = _indexed(_cut_out(keyed, mixed, length), length, index_stretches)
    found = whole.union(partly.join(repeated.where("copies = 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi"))
    places = anchors.join(found, ["anchor", "stretch"]).select(
        "key", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") - 1 + length).alias("end"))
    return _merged(places.distinct())


def _merged(places: DataFrame) -> DataFrame:
    """Union of overlapping and touching spans per key."""
    ordered = F.array_sort(F.collect_list(F.struct("start", "end")))
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done, x):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(x))
                .when(x["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(x))))

    spans = places.groupBy("key").agg(F.aggregate(ordered, empty, add).alias("spans"))
    return spans.select("key", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))


def _anchors(keyed: DataFrame, length: int) -> DataFrame:
    """Every anchor with its stretch: the text of all windows assigned to it.

    ``start`` is the first window's place, ``windows`` their number and ``lead`` the
    distance from the first window to the anchor.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            keys = batch["key"].to_numpy()
            columns: list[list[np.ndarray]] = [[] for _ in range(6)]
            for row, key in enumerate(keys):
                found = text_anchors(data[offsets[row]:offsets[row + 1]], length)
                for column, values in zip(columns, (np.full(len(found[0]), key), *found)):
                    column.append(values)
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in columns],
                    ["key", "anchor", "stretch", "start", "windows", "lead"])

    return map_batches(keyed, scan, "key long, anchor long, stretch long, start long, windows long, lead long")


def text_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, stretch, start, windows, lead) of each anchor of one text."""
    gram = min(ANCHOR_BYTES, length // 2)
    width = length - gram + 1
    spans = Spans(data)
    at = np.arange(len(data) - gram + 1)
    hashes = spans.hash(at, at + gram)
    count = len(data) - length + 1
    place = _window_minima(hashes, width)[:count]
    start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    stop = np.append(start[1:], count)
    lead = place[start] - start
    stretch = mix(spans.hash(start, stop - 1 + length) + lead.astype(np.uint64))
    return hashes[place[start]].view(np.int64), stretch.view(np.int64), start, stop - start, lead


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value, the leftmost of equals, in each window of ``width`` values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:count], ahead[width - 1:width - 1 + count])
    # The leftmost holder of a minimum is the next place, from the window's start on, that holds it.
    holder = np.where(values[:count] == least, np.arange(count), len(values))
    changes = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    tail = np.append(changes[1:], count) - 1
    missing = tail[holder[tail] == len(values)]
    for last in missing:
        holder[last] = last + int(np.argmax(values[last:last + width] == least[last]))
    return np.minimum.accumulate(holder[::-1])[::-1]


def _cut_out(keyed: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """``mixed`` with the bytes of each stretch, read from one of the texts that hold it."""
    wanted = saved(mixed.groupBy("key").agg(F.collect_list(F.struct("anchor", "stretch", "start", "windows", "lead")).alias("parts")),
                   "stretches")
    bits = keyed.sparkSession.sparkContext.broadcast(key_filter(wanted, "key"))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bits.value, batch["key"].to_numpy())))

    texts = map_batches(keyed, sift, "key long, text string").dropDuplicates(["key"])
    cut = F.transform("parts", lambda p: F.struct(
        p["anchor"].alias("anchor"), p["stretch"].alias("stretch"), p["windows"].alias("windows"), p["lead"].alias("lead"),
        p["anchor"].alias("shelf"), F.lit(0).cast("long").alias("skip"),
        F.substring(F.col("text").cast("binary"), (p["start"] + 1).cast("int"), (p["windows"] - 1 + length).cast("int")).alias("bytes")))
    return texts.join(wanted, "key").select(F.inline(cut))


def _indexed(stretches: DataFrame, length: int, most: int) -> DataFrame:
    """(anchor, stretch, low, high): runs of windows of each stretch that occur in another one.

    Stretches meet by ``shelf``.  A shelf with too many is divided: each stretch is cut in
    two where its windows reach a fixed distance from the anchor, and each half moves to
    the shelf of the text that all windows of such a half have in common.  A half that no
    other shares its shelf with holds no repeated window.  Cut down to single windows,
    stretches on a shelf are equal, so this ends.
    """
    stretches = saved(stretches, "stretch-bytes")
    done, reach = None, 1 << (length - 1).bit_length()
    while True:
        sizes = stretches.groupBy("shelf").agg(F.count("*").alias("held"))
        large = F.col("held") > most
        placed = stretches.join(sizes.where("held > 1"), "shelf")
        if reach == 1:
            return done.union(placed.select("anchor", "stretch", F.col("skip").alias("low"), (F.col("skip") + 1).alias("high")))
        found = _matches(placed.where(~large).drop("held"), length)
        done = found if done is None else done.union(found)
        rest = placed.where(large).drop("held")
        if rest.isEmpty():
            return done
        reach //= 2
        stretches = saved(_halved(rest, length, reach), "stretch-halves")


def _halved(stretches: DataFrame, length: int, reach: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                # Windows lie ``lead`` to ``lead - windows + 1`` before the anchor.
                far, near = row["lead"], row["lead"] - row["windows"] + 1
                for band in range(near // reach, far // reach + 1):
                    a, b = min(far, band * reach + reach - 1), max(near, band * reach)
                    skip, windows = far - a, a - b + 1
                    data = row["bytes"][skip:skip + windows - 1 + length]
                    shared = np.frombuffer(row["bytes"], np.uint8)[far - band * reach:][:length - reach + 1]
                    code = Spans(shared).hash(np.array([0]), np.array([len(shared)])) + np.uint64(band)
                    out.append(row | {"windows": windows, "lead": a, "skip": row["skip"] + skip, "bytes": data,
                                      "shelf": int(mix(code).view(np.int64)[0])})
            yield pa.RecordBatch.from_pylist(out, batch.schema)

    return map_batches(stretches, cut, stretches.schema.simpleString()[7:-1].replace(":", " "))


def _matches(stretches: DataFrame, length: int) -> DataFrame:
    """Index the stretches shelf by shelf and list their repeated windows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_shelf(batches):
            pieces = batch["bytes"].to_pylist()
            data = np.frombuffer(b"".join(x for piece in pieces for x in (piece, bytes([_END]))), np.uint8)
            ends = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
            begins = np.concatenate(([0], ends[:-1] + 1))
            long = longest_matches(data, length) >= length
            for end in ends:
                long[max(end - length + 1, 0):end + 1] = False
            low, high = _runs_over(long)
            row = np.searchsorted(ends, low)
            moved = batch["skip"].to_numpy()[row] - begins[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (batch["anchor"].to_numpy()[row], batch["stretch"].to_numpy()[row], low + moved, high + moved)],
                ["anchor", "stretch", "low", "high"])

    width = shuffle_width(stretches)
    dealt = stretches.select("shelf", "anchor", "stretch", "skip", "bytes").repartition(width, "shelf").sortWithinPartitions("shelf")
    return map_batches(dealt, search, "anchor long, stretch long, low long, high long")


# Text that one index covers at least, if there is as much; whole shelves only.
_INDEX_BYTES = 500_000


def _by_shelf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole shelves of a sorted partition, several at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        shelf = batch["shelf"].to_numpy()
        for a in range(0, len(shelf), 1000):
            part = batch.slice(a, 1000)
            if held and size >= _INDEX_BYTES:
                last = held[-1]["shelf"][-1].as_py()
                cut = int(np.argmax(part["shelf"].to_numpy() != last)) if (part["shelf"].to_numpy() != last).any() else -1
                if cut >= 0:
                    if cut:
                        held.append(part.slice(0, cut))
                    yield pa.Table.from_batches(held).combine_chunks()
                    held, size, part = [], 0, part.slice(cut)
            held.append(part)
            size += sum(map(len, part["bytes"].to_pylist()))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _runs_over(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def longest_matches(data: np.ndarray, length: int) -> np.ndarray:
    """For each position, the length of the longest string there that also starts elsewhere.

    ``data`` holds texts of up to ``2 * length`` bytes, each followed by an end byte.
    In the sorted order of suffixes a position's longest match is with a neighbour.  Where
    the transform repeats its character, moving one byte on in the text shortens the match
    by one, so only the positions at the ends of runs need a measured sample; a running
    maximum carries them on through the text.
    """
    size = len(data)
    if size < 2:
        return np.zeros(size, np.int64)
    order = _suffix_order(data, length)
    before = data[order - 1].astype(np.int64)
    before[(order == 0) | (before == _END)] = -1 - np.arange(np.count_nonzero((order == 0) | (before == _END)))
    run_starts = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))[1:]
    upper, lower = order[run_starts - 1], order[run_starts]
    match = _common_prefix(Spans(data), upper, lower, size, 2 * length)
    reach = np.zeros(size, np.int64)
    np.maximum.at(reach, upper, match + upper)
    np.maximum.at(reach, lower, match + lower)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(size), 0)


def _suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Positions in the order of the text from there on, compared over ``2 * length`` bytes or more."""
    size = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    code = np.zeros(size, np.uint64)
    for i in range(8):
        code = (code << np.uint64(8)) | padded[i:i + size]
    order = np.argsort(code)
    fresh = np.concatenate(([True], code[order][1:] != code[order][:-1]))
    first = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    rank = np.empty(size, np.int64)
    rank[order] = first
    known = 8
    while known < 2 * length:
        # Only positions that share a rank are still to be told apart.
        lone = fresh & np.append(fresh[1:], True)
        slots = np.flatnonzero(~lone)
        if not len(slots):
            break
        at = order[slots]
        ahead = at + known
        after = np.where(ahead < size, rank[np.minimum(ahead, size - 1)] + 1, 0)
        turn = np.argsort(rank[at] * np.int64(size + 1) + after)
        at, after = at[turn], after[turn]
        order[slots] = at
        own = rank[at]
        split = np.concatenate(([True], (own[1:] != own[:-1]) | (after[1:] != after[:-1])))
        fresh[slots] = split
        rank[at] = slots[np.maximum.accumulate(np.where(split, np.arange(len(at)), 0))]
        known *= 2
    return order


def _common_prefix(spans: Spans, a: np.ndarray, b: np.ndarray, size: int, most: int) -> np.ndarray:
    """Length of the common prefix of the text at ``a`` and at ``b``, up to ``most``."""
    room = np.minimum(most, size - np.maximum(a, b))
    length = np.zeros(len(a), np.int64)
    step = 1 << (most.bit_length() - 1)
    while step:
        longer = length + step
        fits = np.flatnonzero(longer <= room)
        same = spans.hash(a[fits], a[fits] + longer[fits]) == spans.hash(b[fits], b[fits] + longer[fits])
        length[fits[same]] = longer[fits[same]]
        step //= 2
    return length
