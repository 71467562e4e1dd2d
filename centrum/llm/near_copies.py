"""Near-duplicate documents by a parity-sketch Jaccard join.

A document is its set of distinct word shingles.  A sketch has many blocks;
every shingle's 64-bit code is XORed into one of them.  Equal shingles cancel
out, so the sketches of two sets differ in no more blocks than the sets differ
in shingles.  Sets of a and b shingles with Jaccard similarity t differ in at
most (1 - t) / (1 + t) * (a + b) of them.  With more blocks than that, similar
sets agree on some, and it is enough to join on as many blocks as can differ,
plus one.  Every document names its fullest blocks, in an order that both
sides of a pair share, and pairs that meet are verified: first on a finer sketch of single bits, whose
Hamming distance is no more than the number of shingles in which they differ,
then on their whole sets.

Block layouts belong to size bands.  A document joins in its own band and in
the band below if that may hold similar smaller sets.

Equal sets are one node from the start.  In each block key's group the nodes
are compared with one pivot only, so thousands of copies of a text cost
thousands of comparisons.  What is still in different components afterwards is
compared where it shares one of its least frequent shingles: a set can spare
few of its shingles in a similar one, so those that only it has rule out most
of a large family whose texts resemble each other, but not enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.llm.components import connect
from centrum.llm.samples import bounded
from centrum.llm.windows import groups, mix, words
from centrum.sources.paths import new_run_dir
from centrum.sources.tables import read_table, save_step

SHINGLE = 5
#: Similar sets have at least NUM / DEN of their union in common.
NUM, DEN = 75, 100
#: Rounds with one pivot per group before different components are compared over their least frequent shingles.
#: The first round has one pivot for all groups of a family, later ones have ever more, for what is left.
PIVOT_ROUNDS = 3
#: Texts sampled for common shingles, the least number of them that share one, and the longest list.
SAMPLE, COMMON, MOST_COMMON = 5_000, 4, 100_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of texts, text, hash) of the distinct shingles of consecutive texts, sorted by text and hash.

    A text with fewer words than ``size`` has its whole word sequence as the only shingle.
    """
    for at, data, offsets in groups(texts):
        w = words(data, offsets, lower=True)
        first, hashes = w.windows(size)
        text = w.text[first]
        counts = np.bincount(w.text, minlength=len(offsets) - 1)
        for n in range(1, size):
            if len(short := np.flatnonzero(counts == n)):
                own, h = w.windows(n)
                mine = np.isin(w.text[own], short)
                text, hashes = np.concatenate([text, w.text[own[mine]]]), np.concatenate([hashes, h[mine]])
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        yield at, len(offsets) - 1, text[new], hashes[new]


def block_keys(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of the blocks that each set joins on; bands hold sizes from one power of two to the next.

    Blocks with most shingles outside ``common`` (sorted) come first, so that sets seldom meet over boilerplate.
    """
    band = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    below = np.floor(np.log2(np.maximum(np.ceil(sizes * (NUM / DEN)), 1))).astype(np.int64)
    # in its own band a set can be the smaller one of a pair, in the band below only the larger one
    spread = (DEN - NUM) / (DEN + NUM)
    rare = np.ones(len(hashes), np.int64)
    if len(common):
        rare[common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes] = 0
    own = _keys_in_band(text, hashes, rare, band, np.floor(spread * (sizes + np.floor(sizes * (DEN / NUM))) + 1e-9))
    lower = (below < band)[text]
    low = _keys_in_band(text[lower], hashes[lower], rare[lower], below, np.floor(spread * 2 * sizes + 1e-9))
    return np.concatenate([own[0], low[0]]), np.concatenate([own[1], low[1]])


def _keys_in_band(text: np.ndarray, hashes: np.ndarray, rare: np.ndarray, band: np.ndarray, differ: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's ``differ + 1`` fullest blocks."""
    if not len(text):
        return text, hashes
    # the largest set of a band has 2 / NUM * DEN times its least size; more blocks than can differ there
    blocks = np.ceil(0.85 * 2.0**band).astype(np.uint64) + np.uint64(1)
    block = ((hashes >> np.uint64(32)) * blocks[text]) >> np.uint64(32)  # ascends with the hash
    begins = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (block[1:] != block[:-1])]))
    sketch = np.bitwise_xor.reduceat(mix(hashes), begins)
    full = (np.add.reduceat(rare, begins) << 32) + np.diff(np.append(begins, len(text)))
    owner, block = text[begins], block[begins]
    filled = np.bincount(owner, minlength=len(band))
    few = np.flatnonzero((filled > 0) & (filled <= differ))
    if len(few):  # then blocks without a shingle count too, as the last ones
        empty = [np.setdiff1d(np.arange(blocks[t], dtype=np.uint64), block[owner == t]) for t in few]
        owner, block = np.concatenate([owner, np.repeat(few, [len(e) for e in empty])]), np.concatenate([block, *empty])
        pad = np.zeros(len(owner) - len(full), np.uint64)
        sketch, full = np.concatenate([sketch, pad]), np.concatenate([full, pad.astype(np.int64)])
    key = mix(sketch ^ mix(block + (band[owner].astype(np.uint64) << np.uint64(40))))
    order = np.lexsort((key, -full, owner))
    owner, key = owner[order], key[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    keep = rank <= differ[owner]
    return owner[keep], key[keep]


def _set_ids(text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """One number per set, from its shingles in any order."""
    total = np.zeros(n, np.uint64)
    if len(text):
        begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        total[text[begins]] = np.add.reduceat(mix(hashes + np.uint64(1)), begins)
    return mix(total).view(np.int64)


def _unmet(nodes: np.ndarray, sizes: np.ndarray, met: set[int]) -> np.ndarray:
    """True for sets with shingles that are not in ``met``, which then holds them."""
    new = sizes > 0
    for i in np.flatnonzero(new):
        new[i] = nodes[i] not in met
        met.add(int(nodes[i]))
    return new


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_shingles, node, text); the text only where the task first meets the set."""
    met: set[int] = set()
    for batch in batches:
        for at, n, text, hashes in shingle_sets(batch.column("text")):
            sizes, nodes = np.bincount(text, minlength=n), _set_ids(text, hashes, n)
            new = _unmet(nodes, sizes, met)
            # copied first: a slice of a string column makes if_else build wrong offsets
            own = pc.if_else(pa.array(new), pa.concat_arrays([batch.column("text").slice(at, n)]), None)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").slice(at, n), "n_shingles": sizes.astype(np.int64), "node": nodes, "text": own})


def _name_blocks(common):
    """The task-side function: (text) to (key, node, n); a set that the task has met before is left out."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for _, n, text, hashes in shingle_sets(batch.column("text")):
                nodes, sizes = _set_ids(text, hashes, n), np.bincount(text, minlength=n)
                fresh = _unmet(nodes, sizes, met)[text]
                owner, key = block_keys(text[fresh], hashes[fresh], sizes, common.value)
                yield pa.RecordBatch.from_pydict({"key": key.view(np.int64), "node": nodes[owner], "n": sizes[owner].astype(np.int32)})

    return name


def _own_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to (node, n, shingle), a row for each shingle."""
    for batch in batches:
        for at, n, text, hashes in shingle_sets(batch.column("text")):
            nodes, sizes = batch.column("node").slice(at, n).to_numpy(), np.bincount(text, minlength=n)
            yield pa.RecordBatch.from_pydict({"node": nodes[text], "n": sizes[text].astype(np.int32), "shingle": hashes.view(np.int64)})


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, _, hashes in shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_pydict({"shingle": hashes.view(np.int64)})


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many texts share, sorted, from a sample of about ``SAMPLE`` texts.

    They only decide which blocks a set names first.  Any such order finds the
    same links, a good one with fewer comparisons.
    """
    counts = bounded(docs, SAMPLE, "id").select("text").mapInArrow(_list_shingles, "shingle long").groupBy("shingle").count()
    most = counts.filter(F.col("count") >= COMMON).orderBy(F.desc("count"), "shingle").limit(MOST_COMMON)
    return np.sort(np.array([r.shingle for r in most.select("shingle").collect()], np.int64).view(np.uint64))


def bit_sketches(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Each set's shingles XORed into single bits, four to eight for each shingle; the length is a power of two."""
    width = np.int64(1) << np.maximum(np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64), 3)
    ends = np.cumsum(width)
    bit = mix(hashes).astype(np.int64) & (8 * width[text] - 1)
    data = np.zeros(width.sum(), np.uint8)
    np.bitwise_xor.at(data, (ends - width)[text] + (bit >> 3), (1 << (bit & 7)).astype(np.uint8))
    data = data.tobytes()
    return [data[b - w : b] for b, w in zip(ends.tolist(), width.tolist(), strict=True)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) to (node, n, sketch, text)."""
    for batch in batches:
        for at, n, text, hashes in shingle_sets(batch.column("text")):
            sizes, own = np.bincount(text, minlength=n), batch.slice(at, n)
            sketch = pa.array(bit_sketches(text, hashes, sizes), pa.binary())
            yield pa.RecordBatch.from_pydict({"node": own.column("node"), "n": sizes.astype(np.int32), "sketch": sketch, "text": own.column("text")})


def bits_apart(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Hamming distance of the sketches in each row; the longer one is folded to the length of the other."""
    size = [pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (a, b)]
    apart = np.zeros(len(a), np.int64)
    for both in np.unique(np.stack(size), axis=1).T:
        rows = np.flatnonzero((size[0] == both[0]) & (size[1] == both[1]))
        bits = [np.frombuffer(b"".join(x.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1) for x in (a, b)]
        bits = [np.bitwise_xor.reduce(x.reshape(len(rows), -1, both.min() // 8), axis=1) for x in bits]
        apart[rows] = np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1)
    return apart


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose sketches do not rule out that they are similar enough."""
    for batch in batches:
        total = sum(batch.column(c).to_numpy().astype(np.int64) for c in ("n_a", "n_b"))
        apart = bits_apart(batch.column("sketch_a"), batch.column("sketch_b"))
        yield batch.select(["a", "b"]).filter(pa.array((DEN + NUM) * apart <= (DEN - NUM) * total))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, text_a, text_b) to the pairs (a, b) that are similar enough."""
    for batch in batches:
        rows, n = [], batch.num_rows
        for side in ("text_a", "text_b"):
            found = [(at + text, hashes) for at, _, text, hashes in shingle_sets(batch.column(side))]
            rows.append(tuple(np.concatenate(c) for c in zip(*found, strict=True)))
        text, hashes = (np.concatenate(c) for c in zip(*rows, strict=True))
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        common = np.bincount(text[1:][(text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1])], minlength=n)
        union = np.bincount(text, minlength=n) - common
        yield batch.select(["a", "b"]).filter(pa.array((DEN * common >= NUM * union) & (union > 0)))


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    def beside(pairs: DataFrame, *columns: str) -> DataFrame:
        for x in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns]), x)
        return pairs

    near = beside(pairs, "n", "sketch").mapInArrow(_near, "a long, b long")
    return beside(near, "text").mapInArrow(_compare, "a long, b long")


def _fits(n: Column, m: Column) -> Column:
    """Sets of these sizes can be similar enough."""
    return F.least(n, m) * DEN >= F.greatest(n, m) * NUM


def rare_shingles(texts: DataFrame) -> DataFrame:
    """(key, node, n, spare) of the shingles over which each set can first meet a similar one, least frequent first.

    ``spare`` counts the set's shingles from this one on: it has no more in
    common with a set that it meets here first.
    """
    shingles = texts.select("node", "text").mapInArrow(_own_shingles, "node long, n int, shingle long")
    shared = shingles.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).filter("sets > 1")
    # shingles that no other set has come first in the order, so only the others need to be sorted
    last_first = Window.partitionBy("node").orderBy(F.desc("sets"), F.desc("shingle"))
    ranked = shared.withColumn("spare", F.row_number().over(last_first))
    return ranked.filter(F.col("spare") * DEN >= F.col("n") * NUM).select(F.col("shingle").alias("key"), "node", "n", "spare")


def _pairs_apart(rare: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that can be similar enough by the ``rare`` shingle they share."""
    rows = rare.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("rows"))
    largest = parts.groupBy("key").agg(F.max_by("component", F.struct("rows", "component")).alias("largest"), F.count("*").alias("parts"))
    rows = rows.join(largest.filter("parts > 1").drop("parts"), "key")
    # every pair of different components has a side outside the largest one
    outside = rows.filter("component != largest").select("key", *[F.col(c).alias(f"{c}_a") for c in ("node", "n", "spare", "component")])
    least = (F.col("n_a") + F.col("n")) * NUM
    met = outside.join(rows, "key").filter((F.col("component_a") != F.col("component")) & (F.least("spare_a", "spare") * (DEN + NUM) >= least))
    return met.select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b"))


def link(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of every row: the smallest key reachable over links between similar rows.

    Words are split at white space and folded to lower case (A to Z); a text
    with fewer than five words is one shingle.  A null or blank text has no
    shingle and is linked with nothing, rows with equal sets are linked.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-copies")

    def saved(name: str, rows: DataFrame) -> DataFrame:
        return save_step(rows, f"{folder}/{name}")

    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = dict(docs.dtypes)["id"]
    sets = saved("sets", docs.mapInArrow(_describe, f"id {kind}, n_shingles long, node long, text string"))
    common = spark.sparkContext.broadcast(common_shingles(docs))
    named = docs.select("text").mapInArrow(_name_blocks(common), "key long, node long, n int")
    group = Window.partitionBy("key")
    met = named.select("*", F.min("node").over(group).alias("least"), F.max("node").over(group).alias("most")).filter("least < most")
    met = saved("groups", met.select("key", "node", "n"))
    # one text for each set that met another
    owners = sets.filter("text IS NOT NULL").select("node", "text").join(met.select("node").distinct(), "node", "left_semi")
    texts = saved("texts", owners.dropDuplicates(["node"]).mapInArrow(_sketch, "node long, n int, sketch binary, text string"))

    links, labels = None, None
    for turn in range(PIVOT_ROUNDS + 1):
        now = met if labels is None else met.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        part = F.col("node") if labels is None else F.col("component")
        if turn < PIVOT_ROUNDS:
            pivot = now.withColumn("part", part).groupBy("key").agg(F.min_by(F.struct("node", "n", "part"), F.xxhash64("node", F.pmod("key", F.lit(8**turn)))).alias("p"))
            pairs = now.withColumn("part", part).join(pivot, "key").filter((F.col("part") != F.col("p.part")) & _fits(F.col("n"), F.col("p.n")))
            pairs = pairs.select(F.least("node", "p.node").alias("a"), F.greatest("node", "p.node").alias("b"))
        else:
            pairs = _pairs_apart(saved("rare", rare_shingles(texts)), labels)
        pairs = saved(f"pairs-{turn}", pairs.distinct())
        found = saved(f"links-{turn}", _verify(pairs, texts))
        links = found if links is None else links.unionByName(found)
        labels = saved(f"labels-{turn}", connect(links))

    joined = sets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.filter("n_shingles > 0").groupBy("component").agg(F.min("id").alias("first"))
    rows = joined.join(smallest, "component", "left")
    return rows.select(F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents into near-duplicate classes; returns doc_id, n_shingles, component_id."""
    return link(read_table(spark, tables_dir, "documents"))
