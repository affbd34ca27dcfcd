"""A trie of conversations by their turns, built block by block.

Conversations that begin alike share the nodes of their common turns.  Instead
of comparing turn by turn, they are grouped by the digests of blocks of
``BLOCK`` turns: conversations with the same blocks so far are one group with a
count, however many they are.  Turns are only looked at inside a block where the
members of a group go on in more than one way; everywhere else a block's turns
are nodes with the members of the block.

A node's name is the sum of the digests of its turns, each mixed with the turn's
position.  Sums can be taken over pieces of a conversation, so one with very many
turns needs no task of its own.  Figures of whole subtrees are sums over
conversations too: each conversation carries the nodes for which it is the
smallest member, so no node is handed up to all of its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcube.llm.documents import content
from martcube.llm.tables import stored
from martcube.operators import running_totals

BLOCK = 4
_NAME = "decimal(38,0)"
_HALF = 1 << 50


def _name(position: Column, digest: Column) -> Column:
    """A number of 100 bits for a turn at its position."""
    halves = [F.pmod(F.xxhash64(*parts), F.lit(_HALF)).cast("decimal(16,0)") for parts in ((position, digest), (digest, position, F.lit("low")))]
    return (halves[0] * F.lit(_HALF).cast("decimal(16,0)") + halves[1]).cast(_NAME)


def _blocks(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's blocks, with the names of the nodes before and after, and the turns between."""
    said = F.concat_ws(":", F.length(content(role)), content(role), content(text))
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"),
        F.col(turn).alias("turn"),
        # Turns with one number follow by role and text; 64 characters and the digest tell texts apart.
        content(role).alias("role"),
        F.left(content(text), F.lit(64)).alias("begin"),
        F.substring(F.unhex(F.sha2(said, 256)), 1, 16).alias("digest"),
        F.length(content(text)).cast("long").alias("chars"),
    )
    placed = running_totals(rows, ["conv_id"], ["turn", "role", "begin", "digest"], {"depth": F.lit(1)})
    one = F.struct("depth", _name(F.col("depth"), F.col("digest")).alias("name"), "chars")
    blocks = (
        placed.select("conv_id", ((F.col("depth") - 1) / BLOCK).cast("long").alias("block"), one.alias("turn"))
        .groupBy("conv_id", "block")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.sum("turn.name").cast(_NAME).alias("_name"),
            F.sum("turn.chars").alias("_chars"),
        )
    )
    chained = running_totals(blocks, ["conv_id"], ["block"], {"after": F.col("_name"), "chars_after": F.col("_chars")})
    return chained.select(
        "conv_id",
        "block",
        (F.col("after") - F.col("_name")).cast(_NAME).alias("before"),
        F.col("after").cast(_NAME).alias("after"),
        (F.col("chars_after") - F.col("_chars")).alias("chars_before"),
        "turns",
    )


def _nodes(blocks: DataFrame, *sums: str) -> DataFrame:
    """The trie's nodes below the root, with members, smallest member and the members' ``sums``."""
    groups = blocks.groupBy("block", "before", "after").agg(
        F.count(F.lit(1)).alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.any_value("chars_before").alias("chars_before"),
        F.any_value("turns").alias("turns"),
        *[F.sum(c).alias(c) for c in sums],
    )
    groups = stored(groups, "blocks-alike")
    ways = groups.where("block > 0").groupBy("block", "before").agg((F.count(F.lit(1)) > 1).alias("splits"))
    later = groups.where("block > 0").join(ways, ["block", "before"])
    # The first blocks all follow the root, where conversations differ anyway.
    marked = groups.where("block = 0").withColumn("splits", F.lit(True)).unionByName(later)
    so_far = lambda column, i: F.aggregate(  # the sum over the first i turns of the block
        F.slice("turns", 1, i), F.lit(0).cast(_NAME), lambda total, t: (total + t[column]).cast(_NAME)
    )
    steps = F.transform(
        "turns",
        lambda t, i: F.struct(
            t["depth"].alias("depth"),
            (F.col("before") + so_far("name", i)).cast(_NAME).alias("parent"),
            (F.col("before") + so_far("name", i + 1)).cast(_NAME).alias("node"),
            t["chars"].alias("chars"),
            (F.col("chars_before") + so_far("chars", i)).cast("long").alias("chars_before"),
        ),
    )
    turns = marked.select("splits", F.explode(steps).alias("_at"), "n_convs", "conv_id", *sums).select(
        "splits", "_at.*", "n_convs", "conv_id", *sums
    )
    apart = turns.where("splits").groupBy("depth", "node").agg(
        *[F.any_value(c).alias(c) for c in ("parent", "chars", "chars_before")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", *sums)],
    )
    return apart.unionByName(turns.where("NOT splits").drop("splits"))


@dataclass
class Trie:
    """``nodes``, one row each, and ``ends``: the node (by depth and smallest member) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame,
    everyone: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> Trie:
    """The trie of all conversations.

    A conversation's turns are ordered by ``turn``, null first, and those with one
    number by role and text; a null role or text counts as empty, and repeated
    rows are turns of their own.  Rows without a conversation id take no part.
    ``everyone`` may list conversation ids in its first column, so that those
    without turns count at the root.  Without conversations there are no nodes.

    A node is known by its ``depth`` and ``conv_id``, its smallest member.
    ``saved_tokens`` is what sharing saves in its subtree: each node's text once
    for every member but one, in characters.
    """
    blocks = stored(_blocks(turns, conversation, turn, role, text), "blocks")
    convs = blocks.groupBy("conv_id").agg(
        F.sum(F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["chars"])).alias("all_chars"),
        F.sum(F.size("turns")).alias("depth"),
        F.max_by("after", "block").alias("node"),
    )
    if everyone is not None:
        ids = everyone.select(F.col(everyone.columns[0]).cast("long").alias("conv_id")).where("conv_id IS NOT NULL")
        convs = ids.distinct().join(convs, "conv_id", "full")
    convs = convs.na.fill(0, ["all_chars", "depth"])

    first = stored(_nodes(blocks), "nodes")
    parents = first.select(F.col("depth") - 1, "parent").distinct().toDF("depth", "node")
    leaves = first.join(parents, ["depth", "node"], "left_anti").select("conv_id", F.lit(1).alias("leaves"))
    own = first.groupBy("conv_id").agg(F.sum("chars").alias("own_chars"))
    weights = stored(
        convs.join(own, "conv_id", "left").join(leaves, "conv_id", "left").na.fill(0, ["own_chars", "leaves"]), "weights"
    )

    sums = ("all_chars", "own_chars", "leaves")
    nodes = stored(_nodes(blocks.join(weights.select("conv_id", *sums), "conv_id"), *sums), "nodes")
    top = weights.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.sum(c).alias(c) for c in sums])
    top = top.where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast(_NAME).alias("node"), F.lit(None).cast(_NAME).alias("parent"),
        *[F.lit(0).cast("long").alias(c) for c in ("chars", "chars_before")], "conv_id", "n_convs",
        "all_chars", "own_chars", F.greatest("leaves", F.lit(1)).alias("leaves"),
    )
    nodes = top.unionByName(nodes)
    children = nodes.where("depth > 0").groupBy(F.col("depth") - 1, "parent").count().toDF("depth", "node", "n_children")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    smallest = weights.select("conv_id", F.col("all_chars").alias("_all"), F.col("own_chars").alias("_own"))
    saved = (
        F.col("all_chars") - F.col("own_chars") + F.col("_own") - F.col("_all") - (F.col("n_convs") - 1) * F.col("chars_before")
    )
    described = (
        nodes.join(children, ["depth", "node"], "left")
        .join(above, ["depth", "parent"], "left")
        .join(smallest, "conv_id")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("leaves").cast("long").alias("n_leaves"),
            saved.cast("long").alias("saved_tokens"),
        )
    )
    last = weights.select(F.col("conv_id").alias("member"), "depth", F.coalesce("node", F.lit(0)).cast(_NAME).alias("node"))
    ends = last.join(nodes.select("depth", "node", "conv_id"), ["depth", "node"]).select("depth", "conv_id", "member")
    return Trie(described, ends)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's members, which come in order; a list of any length is hashed as it passes."""
    key, digest, out = None, None, []
    for batch in batches:
        depth, conv, member = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero((np.diff(depth) != 0) | (np.diff(conv) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(depth)]):
            if a == b:
                continue
            if (depth[a], conv[a]) != key:
                if key:
                    out.append((*key, digest.hexdigest()))
                key, digest = (depth[a], conv[a]), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, member[a:b].tolist())).encode())
        if len(out) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["depth", "conv_id", "ends_sha256"])
            out = []
    if key:
        out.append((*key, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["depth", "conv_id", "ends_sha256"])


def describe_trie(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """The trie's nodes; ``ends_sha256`` is the SHA-256 of the ids, comma-joined, of the conversations that end there."""
    trie = prefix_trie(turns, everyone)
    sorted_ends = trie.ends.repartition("depth", "conv_id").sortWithinPartitions("depth", "conv_id", "member")
    digests = sorted_ends.mapInArrow(_listed, "depth long, conv_id long, ends_sha256 string")
    empty = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(digests, ["depth", "conv_id"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", empty).alias("ends_sha256"),
    )
