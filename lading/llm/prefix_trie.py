"""The trie of conversation beginnings: which turns are shared, by whom, and what sharing saves.

Conversations are first grouped by blocks of `BLOCK_TURNS` turns: a digest stands for a
conversation up to the end of a block.  Where all conversations go on alike after a block,
the turns inside the next one need no grouping.  Only where they part are single turns
compared, and only those of one conversation for each different block.

A node is owned by its member with the smallest id.  Who owns a node owns every later node
of its own conversation.  So what a node's subtree holds can be added up over its members,
without climbing the trie: of every member only the turns that others own before it save
anything, and every leaf has one owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

from lading.llm.common import saved
from lading.operators.groups import through_groups

BLOCK_TURNS = 4
# Members of one node whose ids are put in order together.
IDS_TOGETHER = 1 << 16


def _prefixes(key: tuple, turns: Iterator[tuple]) -> Iterator[tuple]:
    """Every beginning of one conversation, from the empty one on, the last one marked."""
    node = parent = start = b""
    depth = before = chars = 0
    for turn in turns:
        if turn.digest is None:
            continue
        yield key[0], depth, node, parent, start, before, chars, False
        if depth % BLOCK_TURNS == 0:
            start = node
        parent, depth, before, chars = node, depth + 1, before + chars, turn.chars
        node = hashlib.blake2b(parent + turn.digest, digest_size=16).digest()
    yield key[0], depth, node, parent, start, before, chars, True


def _joined_digest(key: tuple, pieces: Iterator[tuple]) -> Iterator[tuple]:
    digest, comma = hashlib.sha256(), b""
    for piece in pieces:
        digest.update(comma + piece.ids.encode())
        comma = b","
    yield key[0], digest.hexdigest()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id",
                      order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning (node) of the conversations, the empty one included.

    ``conv_id`` and ``depth`` name a node: its smallest member and its number of turns;
    ``parent_conv_id`` names the node one turn before (null for the root).  ``n_convs``
    counts its members, ``n_children`` the different next turns, ``n_leaves`` the nodes without
    children in its subtree.  ``saved_tokens`` says what storing each turn once saves there:
    the characters of every node's last text times the members beyond the first.
    ``ends_sha256`` digests the ids of the members that end here, in order with commas between.

    Turns are equal if role and text are, null as empty.  They are ordered by ``order_col``,
    nulls first, equal places by content; repeated rows are turns of their own.  Ids are
    integers; turns without one are left out.  ``conversations`` may list further ids that
    have no turns, which count at the root.  Without any conversation there is no node.
    Turns are streamed and digested, so their number and length have no limit.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(order_col).alias("place"),
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"), F.length(text).alias("chars"))
    if conversations is not None:
        empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("place", "digest", "chars")]
        rows = rows.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), *empty))
    prefixes = saved(through_groups(
        rows, ["conv_id"], ["place", "digest"], _prefixes,
        "conv_id long, depth int, node binary, parent binary, start binary, before long, chars long, last boolean"),
        "trie-prefixes").withColumn("block", F.ceil(F.col("depth") / BLOCK_TURNS).cast("int"))

    # Distinct blocks, each with its first member; forks are places where different blocks follow.
    block_ends = prefixes.where(F.col("last") | (F.col("depth") % BLOCK_TURNS == 0))
    blocks = block_ends.groupBy("block", "start", F.col("node").alias("block_end")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("members"))
    blocks = saved(blocks, "trie-blocks")
    forks = blocks.groupBy("block", "start").agg((F.count("*") > 1).alias("forked"))
    first = blocks.join(forks, ["block", "start"]).select("conv_id", "block", "block_end", "members", "forked")
    shown = saved(prefixes.drop("start", "last").join(first, ["conv_id", "block"]), "trie-turns")

    nodes = _merged(shown, ["node", "parent", "depth", "before"], conv_id=F.min, members=F.sum).withColumnRenamed("members", "n_convs")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, ["node", "depth"], "left").fillna(0, "n_children"), "trie-nodes")

    # What each conversation owns: from which node on, the characters before it, and a leaf or not.
    top = F.min(F.struct("depth", "before", "parent"))
    deepest = F.struct("depth", (F.col("n_children") == 0).cast("long").alias("leaf"))
    owned = nodes.groupBy("conv_id").agg(top.alias("top"), F.max(deepest)["leaf"].alias("leaf"))
    owned = saved(owned, "trie-owners")
    shares = prefixes.where("last").join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("top.before", F.col("before") + F.col("chars")).alias("others"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = block_ends.select("conv_id", F.col("node").alias("block_end"), "block").join(shares, "conv_id").groupBy("block_end", "block").agg(
        F.sum("others").alias("others"), F.sum("leaf").alias("n_leaves"))
    subtrees = _merged(shown.join(sums, ["block_end", "block"]), ["node", "depth"], others=F.sum, n_leaves=F.sum)

    pieces = prefixes.where("last").groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = through_groups(pieces, ["node"], ["range"], _joined_digest, "node binary, ends_sha256 string")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    tops = owned.select("conv_id", F.col("top.depth").alias("top"), F.col("top.before").alias("others_before"),
                        F.when(F.col("top.depth") > 0, F.col("top.parent")).alias("parent")).join(above, "parent", "left").drop("parent")
    spared = F.col("others") - F.col("n_convs") * F.col("before") + F.greatest(F.col("before") - F.col("others_before"), F.lit(0))
    return (nodes.join(subtrees, ["node", "depth"]).join(ends, "node", "left").join(tops, "conv_id").select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("above")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", spared.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _merged(turns: DataFrame, same: list[str], **sums) -> DataFrame:
    """The turns of forked blocks grouped by node; those of other blocks are nodes as they are."""
    grouped = turns.where("forked").groupBy(*same).agg(*[add(c).alias(c) for c, add in sums.items()])
    return grouped.unionByName(turns.where("not forked").select(*same, *sums))
