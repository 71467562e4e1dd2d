"""Removal of repeated passages with Aho-Corasick automata.

First, recurring passages are confirmed.  Neighbouring 20-word windows mostly
share a key, so they travel as one run.  Where all runs under a key are equal,
they recur as a whole; only the other keys' windows are looked at one by one.
Spark keeps the earliest place of each passage.  Then every shard of documents compiles an automaton from the passages that occur in it,
each taken once, and streams its documents through it to locate every
occurrence.  Words are single characters to the automaton, so a passage is a
short string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm.shards import KEY_BITS, first_copies, key_grams, recurring, rewrite, shard, window_keys
from centrum.llm.windows import Words, groups, range_hashes, words
from centrum.sources.paths import new_run_dir
from centrum.sources.tables import read_table

WINDOW, GRAM = 20, 8
#: Words of passages in one automaton, which has a character for each different one.
WORDS_AT_ONCE = 1_000_000
#: Windows joined to one passage at most, about.
LONGEST = 10_000


def _window_keys(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every window."""
    first, grams = w.windows(GRAM)
    at, key = window_keys(grams, w.text[first], WINDOW - GRAM + 1)
    return first[at], key


def _keys(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for at, data, offsets in groups(texts):
        w = words(data, offsets)
        first, grams = w.windows(GRAM)
        yield at, *key_grams(grams, w.text[first], WINDOW - GRAM + 1)


def _whole(texts: pa.Table) -> tuple[np.ndarray, Words]:
    """The ids and words of a shard's documents."""
    data = [t.encode() for t in texts.column("text").to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    return texts.column("id").to_numpy(), words(np.frombuffer(b"".join(data), np.uint8), offsets)


def _picked(docs: pa.Table, keys: pa.Table) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, words, and the first word, key and place in its text of each window under the given keys."""
    ids, w = _whole(docs)
    first, key = _window_keys(w)
    key = key.view(np.int64)
    picked = np.isin(key, keys.column("key").to_numpy()) & first_copies(docs.column("row").to_numpy())[w.text[first]]
    first = first[picked]
    return ids, w, first, key[picked], first - np.searchsorted(w.text, w.text[first])


def _placed(docs: pa.Table, ids: np.ndarray, text: np.ndarray, start: np.ndarray) -> dict:
    shard = np.full(len(text), docs.column("shard")[0].as_py() if len(docs) else 0, np.int32)
    return {"shard": shard, "id": ids[text], "row": docs.column("row").to_numpy()[text], "start": start.astype(np.int32)}


def _runs(docs: pa.Table, keys: pa.Table) -> pa.Table:
    """(key, hash, n, loops, shard, id, row, start): ``n`` consecutive windows that share a recurring key.

    The key is the least gram of each window.  If it occurs once in the run, no
    two of its windows are equal; otherwise the run ``loops``.
    """
    ids, w, first, key, start = _picked(docs, keys)
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (first[1:] != first[:-1] + 1) | (w.text[first[1:]] != w.text[first[:-1]])
    begins = np.flatnonzero(new)
    n, at = np.diff(np.append(begins, len(key))), first[begins]
    hashes = range_hashes(w.data, w.starts[at], w.ends[at + n + WINDOW - 2]) if len(at) else np.zeros(0, np.uint64)
    where, grams = w.windows(GRAM)
    by_word = np.zeros(len(w.text) + 1, np.int64)
    by_word[where] = (grams & KEY_BITS).view(np.int64)
    inside = n + WINDOW - GRAM
    run = np.repeat(np.arange(len(at)), inside)
    gram = by_word[np.arange(len(run)) - np.repeat(np.cumsum(inside) - inside, inside) + at[run]]
    loops = np.bincount(run[gram == key[begins][run]], minlength=len(at)) > 1
    return pa.table({"key": key[begins], "hash": hashes.view(np.int64), "n": n.astype(np.int32), "loops": loops} | _placed(docs, ids, w.text[at], start[begins]))


def _windows(docs: pa.Table, keys: pa.Table) -> pa.Table:
    """(hash, shard, id, row, start) of every window under the given keys."""
    ids, w, first, _, start = _picked(docs, keys)
    hashes = range_hashes(w.data, w.starts[first], w.ends[first + WINDOW - 1]) if len(first) else np.zeros(0, np.uint64)
    return pa.table({"hash": hashes.view(np.int64)} | _placed(docs, ids, w.text[first], start))


def _joined(start: np.ndarray, text: np.ndarray, first_id: np.ndarray, size: np.ndarray, once: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The passages with those that occur only once in the shard joined where one follows another.

    Nothing else in the shard can match a part of them.  If the earliest place is
    this one, there is nothing to remove, and they are left out.
    """
    late = first_id < ids[text]
    order = np.flatnonzero(~once | late)
    order = order[np.lexsort((start[order], once[order]))]
    start, text, first_id, size, once = (c[order] for c in (start, text, first_id, size, once))
    new = np.ones(len(start), bool)
    # cut now and then, since an automaton takes a limited number of words
    new[1:] = ~once[:-1] | (start[1:] != start[:-1] + size[:-1]) | (text[1:] != text[:-1]) | (start[1:] // LONGEST != start[:-1] // LONGEST)
    begins = np.flatnonzero(new)
    return start[begins], text[begins], first_id[begins], np.add.reduceat(size, begins) if len(begins) else size


def _remove(docs: pa.Table, passages: pa.Table) -> pa.Table:
    """Locate the shard's passages with one automaton and drop the words of all but the earliest occurrences."""
    import ahocorasick

    ids, w = _whole(docs)
    begin = np.searchsorted(w.text, np.arange(len(ids) + 1))
    gone = np.zeros(len(w.text) + 1, np.int64)
    text_of = {x: i for i, x in enumerate(docs.column("row").to_pylist())}
    text = np.array([text_of[x] for x in passages.column("row").to_pylist()], np.int64)
    start, first_id, size, once = (passages.column(c).to_numpy(zero_copy_only=False) for c in ("start", "first_id", "n", "once"))
    start, text, first_id, size = _joined(begin[text] + start, text, first_id, size, once, ids)
    size = size + WINDOW - 1
    _, word = np.unique(range_hashes(w.data, w.starts, w.ends), return_inverse=True) if len(start) else (None, start)
    for part in np.split(np.arange(len(start)), np.flatnonzero(np.diff(np.cumsum(size) // WORDS_AT_ONCE)) + 1) if len(start) else ():
        # one character for each distinct word of the passages, from 256 on and without the surrogates;
        # 1 lies between documents, 2 is any other word
        used = np.unique(np.concatenate([word[a : a + n] for a, n in zip(start[part].tolist(), size[part].tolist(), strict=True)]))
        code = np.full(word.max() + 1, 2, np.uint32)
        code[used] = np.arange(256, 256 + len(used))
        code[code >= 0xD800] += 0x800
        line = np.insert(code[word], begin[1:-1], 1).tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton()
        for i in part.tolist():
            at = start[i] + np.searchsorted(begin[1:-1], start[i], side="right")
            automaton.add_word(line[at : at + size[i]], i)
        automaton.make_automaton()
        hits = np.array(list(automaton.iter(line)), np.int64).reshape(-1, 2)
        which = hits[:, 1]
        at = hits[:, 0] - size[which] + 1
        own = np.searchsorted(begin[1:-1] + np.arange(1, len(ids)), at, side="right")
        at = at - own  # back to word numbers
        later = (first_id[which] < ids[own]) | ~first_copies(own * len(start) + which)  # hits come in order
        np.add.at(gone, at[later], 1)
        np.add.at(gone, at[later] + size[which[later]], -1)
    keep = np.cumsum(gone)[:-1] == 0
    lengths = w.ends - w.starts + 1
    left = np.concatenate([[0], np.cumsum(np.where(keep, lengths, 0))])[begin]
    data = w.data[np.repeat(keep, lengths)].tobytes()
    kept = [data[a : max(b - 1, a)].decode() for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)]
    n_kept = np.concatenate([[0], np.cumsum(keep)])[begin]
    n_words = np.diff(begin)
    return pa.table({"n_words": n_words, "n_removed": n_words - np.diff(n_kept), "kept": kept})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with n_words, n_removed and ``kept`` in place of its text: what is left without passages that occur earlier.

    A word goes when a window of 20 consecutive words that covers it also
    starts earlier: in a document with a smaller key, or before in the same
    one.  ``kept`` joins the other words by spaces.  Null or blank texts have no
    words; rows with one key don't count as earlier than each other.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    sharded = shard(docs, key, text, ("n_words", "n_removed", "kept"))
    keys = recurring(sharded, _keys)

    def saved(name: str, found: DataFrame) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def nominated(keys: DataFrame, step, columns: str) -> DataFrame:
        return sharded.drop("rest").groupBy("shard").cogroup(keys.groupBy("shard")).applyInArrow(step, f"{columns}, shard int, id long, row long, start int")

    place, kind = F.struct("id", "row", "start"), F.struct("hash", "n")
    runs = saved("runs", nominated(keys, _runs, "key long, hash long, n int, loops boolean"))
    ends = [f(c).alias(name) for c, names in ((place, ("first", "last")), (kind, ("least", "most"))) for f, name in zip((F.min, F.max), names, strict=True)]
    known = saved("keys", runs.groupBy("key").agg(*ends, F.bool_or("loops").alias("loops")).filter("first < last OR loops").select("key", "first", (F.col("loops") | (F.col("least") != F.col("most"))).alias("mixed")))
    whole = runs.join(known.filter("NOT mixed").select("key", F.col("first.id").alias("first_id")), "key")
    whole = whole.groupBy("shard", "key").agg(F.min(F.struct("row", "start", "n")).alias("here"), F.first("first_id").alias("first_id"), (F.count("*") == 1).alias("once"))

    mixed = runs.join(known.filter("mixed").select("key"), "key", "left_semi").select("shard", "key").distinct()
    windows = saved("windows", nominated(mixed, _windows, "hash long"))
    confirmed = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last").select("hash", F.col("first.id").alias("first_id"))
    single = windows.join(confirmed, "hash").groupBy("shard", "hash").agg(F.min(F.struct("row", "start", F.lit(1).alias("n"))).alias("here"), F.first("first_id").alias("first_id"), (F.count("*") == 1).alias("once"))
    passages = whole.drop("key").unionByName(single.drop("hash")).select("shard", "here.*", "first_id", "once")
    return rewrite(sharded, passages, _remove, "n_words long, n_removed long, kept string")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document: doc_id, n_words, n_removed, kept_sha256."""
    rows = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
