"""Documents in shards of bounded size, and what recurs between them.

A shard is what one task holds at a time: a couple of megabytes of whole
texts.  To find repeated windows without shuffling every window, each text
names keys: the least hash among the short grams inside a window.  Equal
windows have equal keys, and neighbouring windows mostly share theirs, so a
text names far fewer keys than it has windows.  Only windows under a key that
recurs are looked at again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text in a shard, about.
BYTES_AT_ONCE = 2_000_000
#: Keys only nominate windows, so some forty bits are enough and shuffle better than sixty-four.
KEY_BITS = np.uint64((1 << 42) - 1)


def shard(docs: DataFrame, key: str, text: str, replaced: tuple[str, ...] = ()) -> DataFrame:
    """(shard, id, row, text, rest) with texts dealt evenly; null ids come before all others, null texts are empty.

    ``row`` is a hash of id and text, by which rows are dealt and found again:
    many different texts may share an id.  ``rest`` holds the other columns, without those named in ``replaced``.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(1, -(-size // BYTES_AT_ONCE))
    number = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text and c not in replaced])
    named = docs.select(number.alias("id"), F.coalesce(text, F.lit("")).alias("text"), rest.alias("rest")).withColumn("row", F.xxhash64("id", "text"))
    return named.select(F.pmod("row", F.lit(shards)).cast("int").alias("shard"), "id", "row", "text", "rest")


def first_copies(rows: np.ndarray) -> np.ndarray:
    """True for the first of equal entries."""
    first = np.zeros(len(rows), bool)
    first[np.unique(rows, return_index=True)[1]] = True
    return first


def rewrite(sharded: DataFrame, other: DataFrame, change: Callable[[pa.Table, pa.Table], pa.Table], added: str) -> DataFrame:
    """Each shard's documents changed with the help of its rows in ``other``: the columns in ``rest`` and those in ``added``.

    ``change`` returns one row per document, in the given order.
    """

    def whole(docs: pa.Table, found: pa.Table) -> pa.Table:
        return change(docs, found).add_column(0, "rest", docs.column("rest"))

    schema = StructType([sharded.schema["rest"], *StructType.fromDDL(added)])
    rows = sharded.groupBy("shard").cogroup(other.groupBy("shard")).applyInArrow(whole, schema)
    return rows.select("rest.*", *schema.names[1:])


def _slide(x: np.ndarray, reach: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``reach`` consecutive entries, by doubling spans."""
    span = 1
    while span < reach:
        step = min(span, reach - span)
        x = choose(x[: len(x) - step], x[step:])
        span += step
    return x


def window_keys(grams: np.ndarray, owner: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """First gram and key of each window of ``reach`` consecutive grams of one owner: their least hash."""
    if len(grams) < reach:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(owner[: len(owner) - reach + 1] == owner[reach - 1 :])
    return first, _slide(grams, reach, np.minimum)[first] & KEY_BITS


def key_grams(grams: np.ndarray, owner: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and key of every gram that is the least of some window, so that a key counts as often as its gram occurs."""
    if len(grams) < reach:
        return owner[:0], grams[:0]
    least = np.where(owner[: len(owner) - reach + 1] == owner[reach - 1 :], _slide(grams, reach, np.minimum), np.uint64(0))
    chosen = _slide(np.pad(least, reach - 1), reach, np.maximum) == grams
    return owner[chosen], grams[chosen] & KEY_BITS


def recurring(sharded: DataFrame, keys_of: Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]) -> DataFrame:
    """(shard, key) of the keys that occur in several places.

    ``keys_of`` yields (first row, text, key) for consecutive texts, as ``key_grams`` gives them.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, ids = (batch.column(c).to_numpy() for c in ("shard", "id"))
            for at, text, key in keys_of(batch.column("text")):
                order = np.lexsort((key, text))
                text, key = text[order], key[order]
                begins = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (key[1:] != key[:-1])])) if len(text) else text
                times = np.diff(np.append(begins, len(text)))
                own = at + text[begins]
                yield pa.RecordBatch.from_pydict({"key": key[begins].view(np.int64), "id": ids[own], "shard": shards[own], "again": times > 1})

    named = sharded.select("shard", "id", "text").mapInArrow(name, "key long, id long, shard int, again boolean")
    group = Window.partitionBy("key")
    seen = named.select("*", F.min("id").over(group).alias("lo"), F.max("id").over(group).alias("hi"))
    return seen.filter("lo < hi OR again").select("shard", "key").distinct()
