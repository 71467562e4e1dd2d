"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the largest length are cut into pieces.  Pieces, longest
first, go to the open bin that they fill best.  If none has room, a new bin
opens, of the size with the least cost for each byte that the pieces still to
come can fill; no two bins count on the same piece.  At the end every bin
shrinks to the smallest permitted length that holds its contents.  All this is
done once for each least size of a new bin, and the cheapest result stays: larger
bins, shrunk at the end, can cost less than small ones from the start.

Spark deals the documents to shards of bounded size, so that each is packed in
memory; only ids and lengths travel there.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources.tables import read_table

#: Permitted sequence lengths, in bytes of text.
CAPACITIES = (2_048, 8_192, 32_768)
PER_SHARD = 50_000


def price(capacity: int | np.ndarray, largest: int) -> float | np.ndarray:
    """What a sequence costs: its length plus a share for attention, which grows with the square."""
    return capacity * (1 + 0.1 * capacity / largest)


class _Pieces:
    """Pieces, longest first, that no open bin counts on yet."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths, self.rising = lengths.tolist(), -lengths
        self.onward = list(range(len(lengths) + 1))  # to the next piece that may be free

    def _free_from(self, at: int) -> int:
        while self.onward[at] != at:
            self.onward[at] = at = self.onward[self.onward[at]]
        return at

    def fill(self, at: int, room: int) -> tuple[list[int], int]:
        """Pieces from ``at`` on that fit into ``room``, the longest first, and the room they leave."""
        found = []
        while room and at < len(self.lengths):
            if self.lengths[at] > room:
                at = int(np.searchsorted(self.rising, -room))
            at = self._free_from(at)
            if at < len(self.lengths):
                found.append(at)
                room -= self.lengths[at]
                at += 1
        return found, room

    def take(self, found: list[int]) -> None:
        for at in found:
            self.onward[at] = at + 1


def _fit(lengths: np.ndarray, capacities: tuple[int, ...], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Bin and offset of each piece, capacity of each bin, and total cost, if no bin opens smaller than ``least``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    pieces, room, used = _Pieces(lengths), [], []  # room: (free space, bin), sorted
    for i, size in enumerate(pieces.lengths):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            plans = [(c, *pieces.fill(i + 1, c - size)) for c in capacities if c >= max(size, least)]
            free, found, _ = min(plans, key=lambda p: (price(p[0], capacities[-1]) / (p[0] - p[2]), p[0]))
            pieces.take(found)
            b = len(used)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += size
        if free > size:
            insort(room, (free - size, b))
    final = np.array(capacities)[np.searchsorted(capacities, used)] if used else np.zeros(0, np.int64)
    return bins, offsets, final, float(price(final, capacities[-1]).sum())


def best_fit(sizes: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset in the bin, and final bin capacity of each piece.  ``sizes``: positive, none above the largest capacity."""
    order = np.argsort(-sizes, kind="stable")
    bins, offsets, final, _ = min((_fit(sizes[order], capacities, least) for least in capacities), key=lambda packed: packed[3])
    back = np.argsort(order)
    return bins[back], offsets[back], final[bins[back]]


def pack(docs: DataFrame, length: Column | None = None, capacities: tuple[int, ...] = CAPACITIES, key: str = "doc_id") -> DataFrame:
    """Where each piece of each document goes.

    ``length`` is any measure of a document, bytes of ``text`` by default.
    Returns the key, piece (from 0), start and length in the document, bin,
    offset in the bin, and capacity of the bin.  A document without length
    gets one piece of length 0 and no bin; repeated rows are packed each.
    """
    capacities = tuple(sorted(capacities))
    largest = capacities[-1]
    length = F.octet_length("text") if length is None else length
    sized = docs.select(F.col(key).alias("doc"), F.coalesce(length, F.lit(0)).cast("long").alias("size"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(largest).cast("long"))
    pieces = sized.select("doc", "size", F.posexplode(starts).alias("piece", "start")).select("doc", "piece", "start", F.least(F.col("size") - F.col("start"), F.lit(largest)).alias("length"))
    shards = max(1, -(-docs.count() // PER_SHARD))
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc", "start", "length"), F.lit(shards)))

    def fill(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc", "start"], ascending=[False, True, True], ignore_index=True)
        some = shard["length"].to_numpy() > 0
        bins, offsets, capacity = best_fit(shard["length"].to_numpy()[some], capacities)
        for name, values in (("bin", bins + (int(shard["shard"].iloc[0]) << 32)), ("offset", offsets), ("capacity", capacity)):
            shard[name] = pd.array([None] * len(shard), "Int64")
            shard.loc[some, name] = values
        return shard[["doc", "piece", "start", "length", "bin", "offset", "capacity"]]

    kind = dict(sized.dtypes)["doc"]
    packed = pieces.groupBy("shard").applyInPandas(fill, f"doc {kind}, piece int, start long, length long, bin long, offset long, capacity long")
    return packed.withColumnRenamed("doc", key)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document; see ``pack`` for the columns."""
    return pack(read_table(spark, tables_dir, "documents"))
