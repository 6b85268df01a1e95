"""Exact Jaccard similarity join of texts on word shingles, as a join in a metric space.

The Jaccard distance (one minus intersection over union) obeys the triangle inequality, so
a pivot set divides its neighbourhood: two sets whose distances to the pivot differ by more
than the allowed distance can't be linked.  Nearly all texts of a corpus are at distance 1
from each other, where no pivot tells them apart, so the join first finds which sets can
have a partner at all and lets these choose their own pivots:

1. Texts with equal shingle sets are one set from here on.
2. Linked sets share most of their smallest shingle hashes.  Sets that share too few of
   them with any other set have no partner and leave.
3. Of the remaining sets each takes its rarest shingles; linked sets have one of them in
   common.  The smallest set holding a shingle is the pivot of all that hold it, so every
   linked pair meets in the region of some pivot, and a set is in few regions.
4. Each region is joined: its members' distances to pivots leave only a window of members
   to compare.  A region too large for one task is divided into blocks, and its pivots
   visit all blocks, until what isn't connected yet fits in one task.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lading.llm.common import PORTION_BYTES, key_filter, map_batches, passes, saved, shuffle_width, slices, text_bytes
from lading.llm.components import component_labels
from lading.llm.hashing import mix, shingle_sets

# Share of its smallest hashes by which a set looks for company, in percent beyond the
# share that linked sets may differ in.  Larger finds lone sets better and moves more.
EXTRA_PREFIX = 15
# Shingles that one task joins at once.
REGION_SHINGLES = 1_000_000
# Counters that estimate how common shingles are: 4 MB however large the corpus.
RARITY_SLOTS = 1 << 20
# Shingle hashes, on average, of a range that is compared at once.
RANGE_HASHES = 500_000
_RARITY_PARTS = 16
# Pivots of a region whose distances to all members are kept for the windows.
_KEPT_DISTANCES = 4


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 4,
                       percent: int = 85, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """(doc id, n_shingles, component_id) of every row of ``docs``.

    Texts link when ``100 * intersection >= percent * union`` of their ``width``-word
    shingle sets; ``component_id`` is the smallest id reachable by links.  Words are runs
    without ASCII white space, A-Z lower-cased.  A text with fewer words than ``width`` has
    one shingle, its whole word sequence; a null text or one without words has none and is
    linked with nothing.  Repeated rows stay rows and link with each other; a null id is
    only reported where a component has no other.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sized = saved(_set_keys(texts, width), "set-keys")
    linked = component_labels(_links(texts, sized, width, percent, region_shingles))
    firsts = sized.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first"))
    rooted = firsts.join(linked.withColumnRenamed("node", "key"), "key")
    least = rooted.groupBy("component").agg(F.min("first").alias("least"))
    moved = rooted.join(least, "component").select("key", "least")
    named = firsts.join(moved, "key", "left").select("key", F.coalesce("least", "first").alias("component_id"))
    return sized.join(named, "key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _set_keys(texts: DataFrame, width: int) -> DataFrame:
    """Size and identity of each text's shingle set; no key for an empty set."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for _, found in shingle_sets(*text_bytes(batch["text"]), width):
                sizes.append(len(found))
                keys.append(_set_key(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["id", "n_shingles", "key"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, scan, f"id {kind}, n_shingles long, key long")


def _set_key(found: np.ndarray) -> int:
    return int(mix(mix(found).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def _links(texts: DataFrame, sized: DataFrame, width: int, percent: int, region_shingles: int) -> DataFrame:
    """Links (a, b) between set keys that connect all sets that are linked."""
    sets = saved(_sets_with_company(texts, sized, width, percent), "sets")
    regions = saved(_regions(sets, percent), "regions")
    links = None
    spent = regions.select("region", "key").limit(0)
    step = 0
    while True:
        weights = regions.groupBy("region").agg(F.sum("n").alias("weight"))
        regions = regions.join(weights, "region")
        whole = F.col("weight") <= region_shingles
        found = _join_regions(regions.where(whole).select("region", "key", F.lit(0).alias("block"), F.lit(True).alias("pivot")),
                              sets, percent)
        large = regions.where(~whole)
        last = large.isEmpty()
        if not last:
            turn = _pivots(large, spent, region_shingles if step else 0)
            blocks = F.ceil(F.col("weight") * 2 / region_shingles).cast("int")
            own = large.select("region", "key", F.pmod(F.col("key"), blocks).cast("int").alias("block"),
                               F.lit(False).alias("pivot"))
            sent = (large.select("region", blocks.alias("blocks")).distinct().join(turn, "region")
                    .select("region", "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                            F.lit(True).alias("pivot")))
            found = found.union(_join_regions(own.union(sent), sets, percent))
            spent = saved(spent.union(turn), "spent")
        found = saved(found, "region-links")
        links = found if links is None else links.union(found)
        if last:
            return links
        regions = saved(_unsettled(large.drop("weight"), component_labels(links), spent), "regions")
        step += 1


def _sets_with_company(texts: DataFrame, sized: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, n, shingles) of the sets that share enough hashes with others to have a partner.

    Of two linked sets take the ``share`` percent smallest hashes of each.  The one whose
    part ends first has all but (100 - percent) percent of its set's size in common there
    with the other, which bounds what both have in common from below.
    """
    differ = 100 - percent
    share = min(100, differ + EXTRA_PREFIX)
    hashes = (sized.agg(F.sum("n_shingles")).first()[0] or 0) * share // 100
    ranges = max(shuffle_width(texts), hashes // RANGE_HASHES + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _smallest_hashes(batch["text"], width, share, ranges)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many hashes of each set other sets have too, range by range."""
        for _, rows in _runs(batches, "range"):
            hashes = np.concatenate([np.frombuffer(x, np.uint64) for r in rows for x in r["hashes"].to_pylist()])
            owner = np.concatenate([np.frombuffer(x, np.int64) for r in rows for x in r["owners"].to_pylist()])
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            new_hash = np.concatenate(([True], hashes[1:] != hashes[:-1]))
            first = new_hash | np.concatenate(([True], owner[1:] != owner[:-1]))
            group = np.cumsum(new_hash)[first] - 1
            owner = owner[first]
            held = np.bincount(group)[group] > 1
            keys, counts = np.unique(owner[held], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts, pa.int64())], ["key", "shared"])

    packed = map_batches(texts.select("text"), pack, "range int, hashes binary, owners binary")
    packed = packed.repartition(shuffle_width(texts), "range").sortWithinPartitions("range")
    counts = map_batches(packed, shared, "key long, shared long").groupBy("key").agg(F.sum("shared").alias("shared"))
    sizes = sized.where("key IS NOT NULL").groupBy("key").agg(F.max("n_shingles").alias("n"))
    enough = F.col("shared") * 10000 > F.col("n") * (percent * (share - differ))
    wanted = saved(counts.join(sizes, "key").where(enough).select("key"), "wanted")
    bits = texts.sparkSession.sparkContext.broadcast(key_filter(wanted, "key"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent = {}
            for _, found in shingle_sets(*text_bytes(batch["text"]), width):
                if len(found):
                    key = _set_key(found)
                    if key not in sent and passes(bits.value, np.array([key]))[0]:
                        sent[key] = found
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sent), pa.int64()), pa.array([len(x) for x in sent.values()], pa.int64()),
                 pa.array([x.tobytes() for x in sent.values()], pa.binary())], ["key", "n", "shingles"])

    found = map_batches(texts.select("text"), fetch, "key long, n long, shingles binary")
    return found.join(wanted, "key", "left_semi").dropDuplicates(["key"])


def _smallest_hashes(texts: pa.Array, width: int, share: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """The ``share`` percent smallest shingles of each set with their owners: one row per range
    of hashes and portion of text."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets, PORTION_BYTES):
        parts, owners = [], {}
        for _, found in shingle_sets(data, offsets[first:last + 1], width):
            if len(found):
                key = _set_key(found)
                if key not in owners:
                    owners[key] = len(owners)
                    # A copy, as a view would keep the whole set in memory.
                    parts.append(found[:min(len(found), len(found) * share // 100 + 1)].copy())
        if not parts:
            continue
        hashes = np.concatenate(parts)
        owner = np.repeat(np.array(list(owners), np.int64), [len(p) for p in parts])
        low = hashes & np.uint64(0xFFFFFFFF)
        at = (low * np.uint64(ranges)) >> np.uint64(32)
        order = np.argsort(at, kind="stable")
        cuts = np.searchsorted(at[order], np.arange(ranges + 1, dtype=np.uint64))
        hashes, owner = hashes[order], owner[order]
        filled = np.flatnonzero(np.diff(cuts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()),
             pa.array([hashes[cuts[r]:cuts[r + 1]].tobytes() for r in filled], pa.binary()),
             pa.array([owner[cuts[r]:cuts[r + 1]].tobytes() for r in filled], pa.binary())],
            ["range", "hashes", "owners"])


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Rows of a partition sorted by ``column``, gathered value by value."""
    value, rows = None, []
    for batch in batches:
        keys = batch[column].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if rows and keys[a] != value:
                yield value, rows
                rows = []
            value = keys[a]
            rows.append(batch.slice(a, b - a))
    if rows:
        yield value, rows


def _rarity(sets: DataFrame) -> np.ndarray:
    """How many shingles fall in each of a fixed number of slots, over all sets."""
    size = RARITY_SLOTS // _RARITY_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(RARITY_SLOTS, np.int64)
        for batch in batches:
            for x in batch["shingles"].to_pylist():
                np.add.at(slots, _slot(np.frombuffer(x, np.uint64)), 1)
        yield _counter_rows(slots.reshape(_RARITY_PARTS, size))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, slots in zip(batch["part"].to_pylist(), batch["slots"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(slots, np.int64)
        if sums:
            yield _counter_rows(np.stack(list(sums.values())), list(sums))

    schema = "part int, slots binary"
    parts = map_batches(map_batches(sets.select("shingles"), count, schema).repartition(_RARITY_PARTS, "part"), add, schema)
    out = np.zeros((_RARITY_PARTS, size), np.int64)
    for row in parts.collect():
        out[row["part"]] = np.frombuffer(row["slots"], np.int64)
    return out.ravel()


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(RARITY_SLOTS - 1)).astype(np.int64)


def _counter_rows(parts: np.ndarray, names: list[int] | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(names if names is not None else range(len(parts)), pa.int32()),
         pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "slots"])


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """(region, key, n): the pivots with which each set has one of its rarest shingles in common."""
    rarity = sets.sparkSession.sparkContext.broadcast(_rarity(sets).astype(np.int32))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for x in batch["shingles"].to_pylist():
                found = np.frombuffer(x, np.uint64)
                keep = len(found) - -(-percent * len(found) // 100) + 1
                order = np.lexsort((found, rarity.value[_slot(found)]))
                parts.append(found[order[:keep]].view(np.int64))
            if parts:
                lengths = [len(p) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts)), pa.array(np.repeat(batch["key"].to_numpy(), lengths)),
                     pa.array(np.repeat(batch["n"].to_numpy(), lengths))], ["shingle", "key", "n"])

    held = map_batches(sets, rarest, "shingle long, key long, n long")
    pivots = held.groupBy("shingle").agg(F.min("key").alias("region"), F.max("key").alias("last")).where("region < last")
    return held.join(pivots, "shingle").select("region", "key", "n").distinct()


def _pivots(large: DataFrame, spent: DataFrame, weight: int) -> DataFrame:
    """The next pivots of each large region: one at first, later as many as half a task holds."""
    from pyspark.sql import Window
    fresh = large.join(spent, ["region", "key"], "left_anti")
    if not weight:
        return fresh.groupBy("region").agg(F.min("key").alias("key"))
    before = Window.partitionBy("region").orderBy("main", "key")
    main = F.col("main") if "main" in large.columns else F.lit(False)
    return (fresh.withColumn("main", main).withColumn("taken", F.sum("n").over(before) - F.col("n"))
            .where(F.col("taken") < weight / 2).select("region", "key"))


def _unsettled(regions: DataFrame, labels: DataFrame, spent: DataFrame) -> DataFrame:
    """Regions in which sets of different components haven't all been compared.

    Pairs with a spent pivot are done, and so are pairs within a component.  Hence a region
    is done when its other sets are all in one component.
    """
    known = (regions.drop("main").join(labels.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    fresh = known.join(spent, ["region", "key"], "left_anti")
    sizes = fresh.groupBy("region", "component").agg(F.count("*").alias("c"))
    main = sizes.groupBy("region").agg(F.max_by("component", F.struct("c", "component")).alias("most"),
                                       F.count("*").alias("parts")).where("parts > 1")
    return known.join(main, "region").select("region", "key", "n", (F.col("component") == F.col("most")).alias("main"))


def _join_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found between the pivots and all members of each (region, block)."""
    def join(table: pa.Table) -> pa.Table:
        pivot = table["pivot"].to_numpy()
        keys = table["key"].to_numpy()
        order = np.lexsort((keys, ~pivot))
        found = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        links = region_links([found[i] for i in order], int(pivot.sum()), percent)
        a, b = (keys[order[[pair[side] for pair in links]]] if links else np.zeros(0, np.int64) for side in (0, 1))
        return pa.table({"a": a, "b": b})

    ship = members.join(sets.select("key", "shingles"), "key")
    return ship.groupBy("region", "block").applyInArrow(join, "a long, b long")


def region_links(sets: list[np.ndarray], pivots: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect what the first ``pivots`` sets are linked with, as index pairs.

    A pivot is compared with the sets that no link connects with it yet, whose size allows
    a link and whose distance to an earlier pivot differs from its own by no more than the
    distance of linked sets.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(len(ids), np.int8)
    group = np.arange(len(sets))
    reach = (100 - percent) / 100 + 1e-9
    past: list[np.ndarray] = []
    links = []
    for p in range(min(pivots, len(sets))):
        near = (group != group[p]) & (100 * np.minimum(sizes, sizes[p]) >= percent * np.maximum(sizes, sizes[p]))
        for distance in past:
            near &= np.abs(distance - distance[p]) <= reach
        near = np.flatnonzero(near)
        if not len(near):
            continue
        own = ids[starts[p]:starts[p] + sizes[p]]
        marks[own] = 1
        measure = len(past) < _KEPT_DISTANCES
        if measure or 8 * len(near) > len(sets):
            common = np.add.reduceat(marks[ids], starts, dtype=np.int64)
        else:
            common = np.zeros(len(sets), np.int64)
            common[near] = [np.count_nonzero(marks[ids[starts[i]:starts[i] + sizes[i]]]) for i in near]
        marks[own] = 0
        union = sizes + sizes[p] - common
        if measure:
            past.append(1 - common / union)
        for i in near[100 * common[near] >= percent * union[near]]:
            if group[i] != group[p]:
                links.append((p, int(i)))
                group[group == group[i]] = group[p]
    return links
