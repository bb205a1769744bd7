"""The tree of shared openings of conversations, and the text that storing each opening once would save.

A node is a sequence of turns with which some conversation starts; its children
add one turn.  To sum over subtrees without walking the tree level by level, a
tour enters and leaves each node once.  Each of these arcs knows the next one;
ranking that list gives every arc its position, and what lies in a subtree lies
between the positions at which the tour enters and leaves its top.

A node is named by its smallest conversation and its depth, an arc by that
conversation and its ``place``: twice the depth, plus one where the tour leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statgrid.llm.running_sums import running_sums
from statgrid.llm.tasks import saved

#: Bits of the conversation and of the place that arcs joined in one group differ in: at most 2**17 arcs.
CONVERSATION_BITS, PLACE_BITS = 8, 9
#: Siblings, and conversations that end at one node, are taken together if their ids differ in these bits only.
BLOCK_BITS = 16


def turn_digest() -> Column:
    """A digest of a turn's ``role`` and ``text``, in which null counts as empty."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(F.col("text").cast("string"), F.lit(""))))


def openings(turns: DataFrame) -> DataFrame:
    """Every opening of every conversation: ``conv_id``, ``depth``, ``node``, the node ``above`` and the last turn's ``bytes``."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", turn_digest().alias("digest"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), F.lit(1).alias("depth")
    )
    rows = running_sums(rows, ["conv_id"], ["turn", "digest"], ["depth"]).withColumn("depth", F.col("before_depth") + 1).drop("before_depth", "turn")
    # Turns are told apart by place and content, so a sum names a sequence and can be formed in parts.
    halves = {"a": F.xxhash64("depth", "digest"), "b": F.xxhash64("digest", "depth", F.lit("b"))}
    rows = running_sums(rows.select("*", *(h.cast("decimal(20,0)").alias(c) for c, h in halves.items())), ["conv_id"], ["depth"], ["a", "b"])

    def node(depth: Column, a: Column, b: Column) -> Column:
        return F.md5(F.concat_ws(":", *((x.cast("decimal(38,0)").cast("string")) for x in (depth, a, b))))

    before = F.col("before_a"), F.col("before_b")
    return rows.select(
        "conv_id", "depth", node(F.col("depth"), before[0] + F.col("a"), before[1] + F.col("b")).alias("node"),
        F.when(F.col("depth") > 1, node(F.col("depth") - 1, *before)).otherwise("").alias("above"), "bytes",
    )


def ends_of(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 digest of their ascending ids, joined by commas.

    Ids are joined in blocks; one pass over a node's blocks then takes one of
    them at a time.
    """
    last = found.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ended = conversations.join(last, "conv_id", "left").fillna("", ["node"])
    blocks = ended.groupBy("node", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[str, str]] = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name == node:
                    state.update(b",")
                elif node is not None:
                    done.append((node, state.hexdigest()))
                    state = hashlib.sha256()
                node = name
                state.update(ids.encode())
            yield pa.record_batch([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([[node], [state.hexdigest()]], ["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(digest, "node string, ends_sha256 string")


def with_family(nodes: DataFrame) -> DataFrame:
    """Add to each node its ``parent``, ``first_child`` and ``next_sibling`` (by smallest conversation), and ``n_children``."""
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent"))
    nodes = saved(nodes.join(parents, "above", "left").withColumn("block", F.shiftright("conv_id", BLOCK_BITS)), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("above").alias("node")).agg(F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child"))
    # A node can have very many children: they are lined up in blocks, then the blocks.
    blocks = nodes.groupBy("above", "block").agg(F.min("conv_id").alias("first"))
    blocks = blocks.select("above", "block", F.lead("first").over(Window.partitionBy("above").orderBy("block")).alias("next_block"))
    after = F.lead("conv_id").over(Window.partitionBy("above", "block").orderBy("conv_id"))
    nodes = nodes.withColumn("after", after).join(blocks, ["above", "block"]).withColumn("next_sibling", F.coalesce("after", "next_block"))
    return nodes.drop("after", "next_block", "block").join(children, "node", "left").fillna(0, ["n_children"])


def tour(nodes: DataFrame) -> DataFrame:
    """The arcs: ``conv_id``, ``place`` and those of the next arc (``next_place`` -1 after the last), with what they count.

    Entering a childless node counts as a leaf, entering any node as what it saves.
    """
    place, node = F.col("depth") * 2, F.col("conv_id")
    enter = F.struct(
        place.alias("place"), F.coalesce("first_child", node).alias("next_conv"),
        (place + F.when(F.col("first_child").isNull(), 1).otherwise(2)).alias("next_place"),
        (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    leave = F.struct(
        (place + 1).alias("place"), F.coalesce("next_sibling", "parent", node).alias("next_conv"),
        (place - F.when(F.col("next_sibling").isNull(), 1).otherwise(0)).alias("next_place"), F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved"),
    )
    return nodes.select("conv_id", F.explode(F.array(enter, leave)).alias("arc")).select("conv_id", "arc.*")


def chained(arcs: pd.DataFrame) -> pd.DataFrame:
    """Join the arcs of one group that follow each other: each one's chain (named by its first arc) and steps from there."""
    bits = (1 << CONVERSATION_BITS) - 1, (1 << PLACE_BITS) - 1
    conv, place, next_conv, next_place = (arcs[c].to_numpy() for c in ("conv_id", "place", "next_conv", "next_place"))
    row = np.empty(1 << CONVERSATION_BITS + PLACE_BITS, dtype=np.int64)
    row[(conv & bits[0]) << PLACE_BITS | place & bits[1]] = np.arange(len(arcs))
    inside = (next_conv >> CONVERSATION_BITS == conv >> CONVERSATION_BITS) & (next_place >> PLACE_BITS == place >> PLACE_BITS)
    after = row[(next_conv[inside] & bits[0]) << PLACE_BITS | next_place[inside] & bits[1]]
    first, steps = np.arange(len(arcs)), np.zeros(len(arcs), dtype=np.int64)
    first[after], steps[after] = np.flatnonzero(inside), 1
    while (more := steps[first]).any():
        steps, first = steps + more, first[first]
    return arcs.assign(chain_conv=conv[first], chain_place=place[first], steps=steps, last=~inside)


def ranked(arcs: DataFrame) -> DataFrame:
    """Add ``at`` to each arc: its position in the tour, counted back from the end (-1 is the last).

    Neighbours are joined to chains first.  Then each chain looks up how far
    the one after it has come, which doubles the stretch it knows, until all
    reach the end.
    """
    group = F.shiftright("conv_id", CONVERSATION_BITS), F.shiftright("place", PLACE_BITS)
    schema = "conv_id long, place long, next_conv long, next_place long, leaf long, saved long, chain_conv long, chain_place long, steps long, last boolean"
    arcs = saved(arcs.groupBy(*group).applyInPandas(chained, schema), "arcs")
    chain = ["chain_conv", "chain_place"]
    known = arcs.where("last").select(*chain, "next_conv", "next_place", (F.col("steps") + 1).alias("length"))
    while True:
        known = saved(known, "chains")
        going = known.where("next_place >= 0")
        if going.isEmpty():
            break
        ahead = known.toDF("next_conv", "next_place", "then_conv", "then_place", "more")
        longer = going.join(ahead, ["next_conv", "next_place"]).select(*chain, "then_conv", "then_place", F.col("length") + F.col("more"))
        known = known.where("next_place < 0").union(longer)
    return arcs.join(known.select(*chain, "length"), chain).withColumn("at", F.col("steps") - F.col("length"))


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree of openings, the empty one at its root.

    ``turns``: ``conv_id``, ``turn`` (their order, null first; ties in the order
    of their digests), ``role`` and ``text``, in which null counts as empty.
    Repeated rows are turns of their own; those without ``conv_id`` are left
    out.  ``conversations`` may list ``conv_id`` of conversations without turns.

    Returns ``conv_id``, the node's smallest conversation; ``depth``, its number
    of turns; ``parent_conv_id``; ``n_convs``, conversations that start so;
    ``n_children``; ``n_leaves``, childless nodes in its subtree;
    ``saved_tokens``, the bytes of text in its subtree that would not be stored
    again; and ``ends_sha256``, a digest of the conversations that end here.
    Without conversations there are no nodes.
    """
    ids = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    ids = ids.where("conv_id is not null").distinct()
    found = saved(openings(turns), "openings")
    nodes = found.groupBy("node", "above", "depth").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit("").alias("node"), F.lit("-").alias("above"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("bytes"))
    nodes = saved(with_family(nodes.union(root)), "family")

    sums = running_sums(ranked(tour(nodes)).select("conv_id", "place", "at", "leaf", "saved"), [], ["at"], ["leaf", "saved"])
    side = F.when(F.col("place") % 2 == 1, 1).otherwise(-1)
    inside = sums.groupBy("conv_id", F.shiftright("place", 1).alias("depth")).agg(
        F.sum(F.col("before_leaf") * side).alias("n_leaves"), F.sum(F.col("before_saved") * side).alias("saved_tokens")
    )
    return nodes.join(inside, ["conv_id", "depth"]).join(ends_of(ids, found), "node", "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
