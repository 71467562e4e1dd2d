"""The trie of conversations that begin alike, with totals over every subtree.

Two conversations share a node as long as their turns (role and text) agree.
Caching a shared prefix once saves its tokens for all but one of them, which is
what the subtree totals measure.

A node is named by the XOR of its turns' hashes, each mixed with its place, so
texts are hashed where they are read and never shuffled.  Totals go up by
time-forward processing: nodes are sorted by subtree and reverse level order,
and each one sends its totals to its parent through a priority queue that hands
them over when the parent's turn comes.  A queue that grows too long spills
sorted runs to the task's scratch space.

Subtrees with at most ``SHARD`` conversations are whole within one task, however
many follow a popular opening.  Their roots' totals, added up per parent, are
what the nodes above start from; these are dealt in the same way with a limit
that grows ``SHARD`` times, until none is left but the root.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.sources.paths import new_run_dir

#: Conversations below the root of a subtree that one task works through.
SHARD = 100_000
#: Messages that a queue holds in memory.
QUEUE = 1_000_000
#: Ids next to each other that are joined to one text before a node's ids are hashed.
IDS_AT_ONCE = 4096
WORDS = r"[^\x20\x09-\x0D]+"

NODE = "ra long, rb long, a long, b long, pa long, pb long, depth int, conv long, n long, own long, children long, leaves long, saved long"


class Messages:
    """A priority queue of tuples; beyond ``limit`` the later half moves to a file, in order."""

    def __init__(self, limit: int = QUEUE):
        self.limit, self.heap, self.runs = limit, [], []

    def send(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.limit:
            self.heap.sort()
            half = len(self.heap) // 2
            # Spark names its scratch folders to its workers; the file has no name and goes with the task
            scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
            run = tempfile.TemporaryFile(dir=scratch)
            for m in self.heap[half:]:
                pickle.dump(m, run)
            run.seek(0)
            del self.heap[half:]
            self._next(run)

    def _next(self, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def receive(self, address: tuple) -> Iterator[tuple]:
        """Messages that begin with ``address``; there must be none before it."""
        n = len(address)
        while self.heap and self.heap[0][:n] == address:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:n] == address:
            message, _, run = heapq.heappop(self.runs)
            self._next(run)
            yield message


def _pass_upward(queue: int):
    """Task-side step over nodes sorted by subtree, falling depth and name: adds what their children sent."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = Messages(queue)
        for batch in batches:
            ra, rb, a, b, pa_, pb, depth, own, children, leaves, saved = (
                batch.column(c).to_pylist() for c in ("ra", "rb", "a", "b", "pa", "pb", "depth", "own", "children", "leaves", "saved")
            )
            for i in range(len(a)):
                for m in messages.receive((ra[i], rb[i], -depth[i], a[i], b[i])):
                    children[i] += 1
                    leaves[i] += m[5]
                    saved[i] += m[6]
                leaves[i] = leaves[i] or 1
                saved[i] += own[i]
                if (a[i], b[i]) != (ra[i], rb[i]):
                    messages.send((ra[i], rb[i], 1 - depth[i], pa_[i], pb[i], leaves[i], saved[i]))
            totals = {"children": children, "leaves": leaves, "saved": saved}
            yield pa.RecordBatch.from_pydict({c: totals.get(c, batch.column(c)) for c in batch.schema.names}, batch.schema)

    return step


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, ids) sorted by node and id to one digest per node, of which only the state is held."""
    node, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) != node:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["a", "b", "ends"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], ["a", "b", "ends"])


def _steps(turns: DataFrame, key: str) -> DataFrame:
    """One row per conversation and depth: the node (a, b) reached there, its parent, and the words of the turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), "turn", F.xxhash64(F.lit(1), role, text).alias("h"), F.xxhash64(F.lit(2), text, role).alias("i"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "h", "i")
    placed = hashed.withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("h").over(order).isNull())
    mixed = placed.withColumns({"h": F.xxhash64("depth", "h", "i"), "i": F.xxhash64("i", "depth", "h")})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = mixed.withColumns({"a": F.bit_xor("h").over(so_far), "b": F.bit_xor("i").over(so_far)})
    return nodes.select("conv", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("h")).alias("pa"), F.col("b").bitwiseXOR(F.col("i")).alias("pb"), "words", "last")


def build(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", shard: int = SHARD, queue: int = QUEUE) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns`` (key, turn, role, text).

    Returns conv_id (the smallest conversation that begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (over the whole
    subtree, words of each turn times all conversations but one that share it)
    and ends_sha256 (digest of the ids that end here, ascending, joined by
    commas).  Turns are ordered by number, null first, and equal numbers by
    content.  Null roles and texts count as empty, rows without a conversation
    are ignored.  ``conversations`` may name ones without turns, which end at
    the root.  Without any conversation there is no node.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "prefix-trie")

    def saved(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    steps = saved("steps", _steps(turns, key))
    zero = F.lit(0).cast("long")
    totals = [F.min("conv").alias("conv"), F.count("*").alias("n"), *[F.max(c).alias(c) for c in ("depth", "pa", "pb", "words")]]
    nodes = steps.groupBy("a", "b").agg(*totals).withColumn("own", (F.col("n") - 1) * F.col("words"))
    left = nodes = saved("nodes", nodes.withColumns({"children": zero, "leaves": zero, "saved": zero}))

    done, limit, turn = [], shard, 0
    while True:
        above = saved(f"above-{turn}", left.filter(F.col("n") > limit))
        # a subtree begins below the deepest node with too many conversations
        deepest = steps.join(above.select("a", "b"), ["a", "b"], "left_semi").groupBy("conv").agg(F.max("depth").alias("top"))
        roots = steps.join(deepest, "conv", "left").filter(F.col("depth") == F.coalesce("top", F.lit(0)) + 1)
        within = left.filter(F.col("n") <= limit).join(roots.select("conv", F.col("a").alias("ra"), F.col("b").alias("rb")), "conv")
        sorted_nodes = within.repartition("ra", "rb").sortWithinPartitions("ra", "rb", F.desc("depth"), "a", "b")
        done.append(saved(f"done-{turn}", sorted_nodes.select(*[c.split()[0] for c in NODE.split(", ")]).mapInArrow(_pass_upward(queue), NODE)))
        if above.isEmpty():
            break
        sent = done[-1].filter("a = ra AND b = rb").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b"))
        sent = sent.agg(F.count("*").alias("c"), F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        added = {name: F.col(name) + F.coalesce(F.col(c), zero) for name, c in (("children", "c"), ("leaves", "l"), ("saved", "s"))}
        left = above.join(sent, ["a", "b"], "left").withColumns(added).drop("c", "l", "s")
        limit, turn = limit * max(shard, 2), turn + 1

    ended = steps.filter("last").select("a", "b", "conv")
    everyone = (turns if conversations is None else conversations).select(F.col(key).cast("long").alias("conv")).filter("conv IS NOT NULL").distinct()
    silent = everyone.join(steps.select("conv").distinct(), "conv", "left_anti") if conversations is not None else everyone.limit(0)
    ended = ended.unionByName(silent.select(zero.alias("a"), zero.alias("b"), "conv"))
    near = ended.groupBy("a", "b", F.floor(F.col("conv") / IDS_AT_ONCE).alias("at")).agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))
    ends = near.repartition("a", "b").sortWithinPartitions("a", "b", "at").select("a", "b", "ids").mapInArrow(_digest, "a long, b long, ends string")

    everything = done[0]
    for more in done[1:]:
        everything = everything.unionByName(more)
    size = everyone.agg(F.min("conv").alias("first"), F.count("*").alias("n")).first()
    top = everything.filter("depth = 1").agg(F.count("*").alias("children"), F.coalesce(F.sum("leaves"), F.lit(1)).alias("leaves"), F.coalesce(F.sum("saved"), zero).alias("saved"))
    first, none = F.lit(size.first).cast("long"), F.lit(None).cast("long")
    root = top.filter(F.lit(size.n > 0)).select(
        zero.alias("a"), zero.alias("b"), F.lit(0).alias("depth"), first.alias("conv"), F.lit(size.n).cast("long").alias("n"), "children", "leaves", "saved", none.alias("parent")
    )
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv").alias("parent"))
    below = everything.filter("depth > 1").join(parents, ["pa", "pb"]).unionByName(everything.filter("depth = 1").withColumn("parent", first))
    rows = below.select(root.columns).unionByName(root).join(ends, ["a", "b"], "left")
    return rows.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
