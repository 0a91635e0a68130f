"""The prefix trie of conversations: which ones begin alike, for how long, and what a shared prefix saves.

Conversations are cut into blocks of a few turns. A digest stands for all turns up to the end of a block, so grouping
by digests joins conversations that agree block by block, and only one of each class goes on. Turn boundaries are worked out
inside a block: where a class has siblings, its turns are grouped with theirs; where it has none, they are nodes as they are.

Sums over subtrees are taken within blocks first. Between blocks, each round doubles the distance that the sums
travel, so the number of rounds is the logarithm of the longest conversation's.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixlens.llm.common import keep

NO_IDS = hashlib.sha256(b"").hexdigest()
WORD = r"[^\x20\x09-\x0D]+"

#: Turns in a block.
BLOCK = 4


def _root() -> Column:
    """The digest of no turns. Two 64-bit hashes make a digest."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's blocks: the digests up to their first and last turn, their turns, and whether they are the last.

    Texts stay where they are read: what is sorted are their hashes. A digest joins hashes of places and turns by XOR,
    so it is a running aggregate and no conversation is held as a whole.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digest = F.struct(*(F.expr(f"bit_xor(xxhash64(depth, {h}))").over(so_far).alias(h) for h in "ab"))
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long")).select("conv_id", "depth", "words", digest.alias("node"))
    blocks = placed.groupBy("conv_id", F.expr(f"(depth - 1) div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "node", "words"))).alias("turns")
    )
    end, by_block = F.element_at("turns", -1)["node"], Window.partitionBy("conv_id").orderBy("block")
    return blocks.select(
        "conv_id", F.coalesce(F.lag(end).over(by_block), _root()).alias("entry"), end.alias("end"), "turns",
        F.lead("block").over(by_block).isNull().alias("last"),
    )


def _nodes(blocks: DataFrame, ends: DataFrame) -> DataFrame:
    """All nodes: members, their smallest id, how many end there, and ``path``, the block's nodes down to this one."""
    classes = blocks.groupBy("entry", "end").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.count_if("last").alias("ends"), F.any_value("turns").alias("turns")
    )
    siblings = classes.groupBy("entry").agg((F.count(F.lit(1)) > 1).alias("diverges"))
    turns = classes.join(siblings, "entry").select("*", F.posexplode("turns").alias("place", "turn")).select(
        "turn.node", "turn.depth", "turn.words", "entry", F.expr("slice(turns.node, 1, place + 1)").alias("path"), "conv_id", "n_convs",
        F.when(F.col("turn.node") == F.col("end"), F.col("ends")).otherwise(0).alias("ends"), "diverges",
    )
    same = ["depth", "words", "entry", "path"]
    refined = turns.where("diverges").groupBy("node").agg(
        *(F.any_value(c).alias(c) for c in same), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("ends").alias("ends")
    )
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if(F.col("end") == _root()).alias("ends")).select(
        _root().alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
        F.lit(None).cast(blocks.schema["entry"].dataType).alias("entry"), F.array(_root()).alias("path"), "conv_id", "n_convs", "ends",
    )
    return refined.unionByName(turns.where("not diverges").drop("diverges")).unionByName(root.where("n_convs > 0"))


def _with_sums(nodes: DataFrame) -> DataFrame:
    """Nodes with their children and the leaves and savings of their subtree, in their own block (``leaves``, ``saved``)
    and in a block that begins below them (``next_leaves``, ``next_saved``; ``has_next``)."""
    own = F.struct("depth", "entry", "path", "conv_id", "n_convs")
    target = lambda node, up: F.struct(node.alias("node"), up.cast("int").alias("up"))
    above = F.concat(
        F.array(target(F.col("entry"), F.size("path"))), F.transform("path", lambda node, i: target(node, F.size("path") - 1 - i))
    )
    sent = nodes.select(
        (F.col("ends") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saving"),
        own.alias("own"), F.size("path").alias("size"), F.explode(above).alias("to"),
    ).where("to.node is not null")
    below = F.col("to.up") == F.col("size")
    total = lambda column, where: F.sum(F.when(where, F.col(column)).otherwise(0))
    return sent.groupBy("to.node").agg(
        F.max(F.when(F.col("to.up") == 0, F.col("own"))).alias("own"), F.count_if(F.col("to.up") == 1).alias("n_children"),
        total("leaf", ~below).alias("leaves"), total("saving", ~below).alias("saved"),
        total("leaf", below).alias("next_leaves"), total("saving", below).alias("next_saved"), F.bool_or(below).alias("has_next"),
    ).select("node", "own.*", "n_children", "leaves", "saved", "next_leaves", "next_saved", "has_next")


def _from_next_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """For each node the leaves and savings in all blocks below its own.

    After k rounds, a boundary between blocks knows the sums of the next 2 ** k blocks.
    """
    sums = nodes.where("has_next").select(
        "node", F.col("entry").alias("up"), "path", F.col("next_leaves").alias("leaves"), F.col("next_saved").alias("saved")
    )
    for _ in range((levels - 1).bit_length() if levels else 0):
        arriving = sums.groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("more"), F.sum("saved").alias("more_saved"))
        above = sums.select(F.col("node").alias("up"), F.col("up").alias("next"))
        sums = keep(
            sums.join(arriving, "node", "left").join(above, "up", "left").select(
                "node", F.col("next").alias("up"), "path", (F.col("leaves") + F.coalesce("more", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            ),
            "trie-sums",
        )
    return sums.select(F.explode("path").alias("node"), "leaves", "saved").groupBy("node").agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
    )


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from rows sorted by node and id. Holds a batch and a running hash."""
    node, running = None, hashlib.sha256()
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        starts = np.flatnonzero(np.r_[len(a) > 0, (np.diff(a) != 0) | (np.diff(b) != 0)])
        lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(a)], pa.int32()), pc.cast(batch.column(2), pa.string()))
        done = []
        for start, ids in zip(starts, pc.binary_join(lists, ",").to_pylist()):
            if node == (a[start], b[start]):
                running.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((*node, running.hexdigest()))
            node, running = (a[start], b[start]), hashlib.sha256(ids.encode())
        yield _hashes(done)
    if node is not None:
        yield _hashes([(*node, running.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    types = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node at depth d is a sequence of d turns (role, text) with which one or more conversations, its members, begin; the root
    is the empty one. Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``, members; ``n_children``;
    ``n_leaves``, childless nodes in the subtree; ``saved_tokens``, the words of the subtree's turns that needn't be
    processed again if each node is processed once; ``ends_sha256``, of the ids of the members that end there, ascending and comma-joined.

    Turns are ordered by ``turn``, null first; those with equal numbers by a hash of their content. Repeated rows are turns
    like others. Null roles and texts count as empty. Rows without a ``conv_id`` are left out. ``conversations`` may name (in
    ``conv_id``) conversations without any turn, which end at the root. Without conversations there are no rows.
    """
    blocks = keep(_blocks(turns), "trie-blocks")
    ends = blocks.where("last").select("end", "conv_id")
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.unionByName(ids.join(ends, "conv_id", "left_anti").select(_root().alias("end"), "conv_id"))
    nodes = keep(_with_sums(_nodes(blocks, ends)), "trie-nodes")
    levels = -(-(nodes.agg(F.max("depth")).first()[0] or 0) // BLOCK)
    hashed = ends.select("end.a", "end.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _hash_ids, "a long, b long, ends_sha256 string"
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.size("path") > 1, F.try_element_at("path", F.lit(-2))).otherwise(F.col("entry"))
    found = nodes.withColumn("parent", parent).join(parents, "parent", "left").join(_from_next_blocks(nodes, levels), "node", "left")
    return found.join(hashed.select(F.struct("a", "b").alias("node"), "ends_sha256"), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
