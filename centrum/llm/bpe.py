"""Byte-level BPE encoding and decoding as relational queries.

Each task keeps a small in-process DuckDB with the vocabulary and its merge
table.  Texts are split into pieces; the distinct pieces a task has not met
yet become rows (piece, position, token), and a recursive query joins
neighbouring rows with the merge table and contracts every piece's leftmost
pair of least rank until no pair can merge.  Decoding joins token rows with
the vocabulary and concatenates them in order.

Vocabularies are rank files: a base64 token and its rank per line.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import accumulate, chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Contracting one pair a round is quadratic in a piece's length; longer pieces go to the tokenizer library.
LONGEST_PIECE = 200
#: Encoded pieces kept per task before the memory is emptied, and pieces or tokens per query.
MAX_REMEMBERED, PER_QUERY, TOKENS_PER_QUERY = 300_000, 20_000, 500_000
#: Characters of text split at a time.
CHARS_AT_ONCE = 1_000_000

MERGE = """
WITH RECURSIVE t(piece, ids) AS (
    SELECT piece, list(token ORDER BY pos) FROM start GROUP BY piece
    UNION ALL
    (
        WITH pairs AS (
            SELECT piece, ids, unnest(ids[:-2]) AS l, unnest(ids[2:]) AS r, unnest(range(1, len(ids))) AS pos
            FROM t WHERE len(ids) > 1
        ),
        best AS (
            SELECT piece, any_value(ids) AS ids, min(struct_pack(merged := m.merged, pos := p.pos)) AS b
            FROM pairs p JOIN merges m ON m.l = p.l AND m.r = p.r
            GROUP BY piece
        )
        SELECT piece, ids[:b.pos - 1] || [b.merged] || ids[b.pos + 2:] FROM best
    )
)
SELECT piece, arg_min(ids, len(ids)) AS ids FROM t GROUP BY piece
"""
DECODE = "SELECT text, string_agg(piece, '' ORDER BY pos) AS decoded FROM tokens JOIN vocabulary USING (token) GROUP BY text"


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _database(tokens: list[bytes]):
    """An in-process database with the vocabulary (bytes as Latin-1 characters) and the merge table."""
    import duckdb

    db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
    rank = {t: i for i, t in enumerate(tokens)}
    merges = [(rank[t[:k]], rank[t[k:]], i) for i, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank]
    l, r, merged = (pa.array(c, pa.int32()) for c in zip(*merges, strict=True)) if merges else [pa.array([], pa.int32())] * 3
    arrow = {"merges": pa.table({"l": l, "r": r, "merged": merged}), "vocabulary": pa.table({"token": pa.array(range(len(tokens)), pa.int32()), "piece": [t.decode("latin-1") for t in tokens]})}
    for name, table in arrow.items():
        db.register("given", table)
        db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        db.unregister("given")
    return db


def _encoder(shared, pattern: str):
    """The task-side function: texts to their token ids."""
    import regex

    split = regex.compile(pattern)
    task = SimpleNamespace(db=None, single=None, library=None)
    known: dict[str, list[int]] = {}

    def learn(pieces: list[str]) -> None:
        """Encode pieces not met before."""
        short = []
        for p in pieces:
            data = p.encode()
            if len(data) <= LONGEST_PIECE:
                short.append((p, data))
                continue
            if task.library is None:
                import tiktoken

                task.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(shared.value)}, special_tokens={})
            known[p] = task.library.encode_ordinary(p)
        for at in range(0, len(short), PER_QUERY):
            part = short[at : at + PER_QUERY]
            symbols = np.frombuffer(b"".join(data for _, data in part), np.uint8)
            piece = np.repeat(np.arange(len(part)), [len(data) for _, data in part])
            task.db.register("start", pa.table({"piece": piece, "pos": np.arange(len(symbols)), "token": task.single[symbols]}))
            for i, ids in task.db.execute(MERGE).fetchall():
                known[part[i][0]] = ids
            task.db.unregister("start")

    def encode(texts: pa.Array) -> pa.Array:
        if task.db is None:
            task.db, task.single = _database(shared.value), np.zeros(256, np.int32)
            for i, t in enumerate(shared.value):
                if len(t) == 1:
                    task.single[t[0]] = i
        values, sizes = [], []
        for group in _groups(texts.to_pylist()):
            pieces = [split.findall(t) for t in group]
            if len(known) > MAX_REMEMBERED:
                known.clear()
            if new := {p for ps in pieces for p in ps} - known.keys():
                learn(sorted(new))
            for ps in pieces:
                ids = list(chain.from_iterable(map(known.__getitem__, ps)))
                sizes.append(len(ids))
                values.append(pa.array(ids, pa.int32()))
        ends = pa.array([0, *accumulate(sizes)], pa.int32())
        return pa.ListArray.from_arrays(ends, pa.concat_arrays(values) if values else pa.array([], pa.int32()))

    return encode


def _groups(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive texts of about ``CHARS_AT_ONCE`` characters together; null counts as empty."""
    group, size = [], 0
    for t in texts:
        group.append(t or "")
        size += len(group[-1])
        if size >= CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _decoder(shared):
    """The task-side function: token ids to bytes."""
    db = None

    def decode(ids: pa.Array) -> pa.Array:
        nonlocal db
        db = db or _database(shared.value)
        out = [b""] * len(ids)
        at = 0
        while at < len(ids):
            end, size = at, 0
            while end < len(ids) and (end == at or size < TOKENS_PER_QUERY):
                size += len(ids[end]) if ids[end].is_valid else 0
                end += 1
            part = ids.slice(at, end - at)
            token = part.flatten()
            db.register("tokens", pa.table({"text": pa.compute.list_parent_indices(part), "pos": pa.array(range(len(token)), pa.int64()), "token": token}))
            for text, decoded in db.execute(DECODE).fetchall():
                out[at + text] = decoded.encode("latin-1")
            db.unregister("tokens")
            at = end
        return pa.array(out, pa.binary())

    return decode


def encode(docs: DataFrame, tokens: list[bytes], text: str = "text", pattern: str = SPLIT) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text (a column of that name is replaced); null gives no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    return docs.withColumn("ids", F.arrow_udf(_encoder(shared, pattern), "array<int>")(F.col(f"`{text}`")))


def decode(rows: DataFrame, tokens: list[bytes], ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the bytes their token ids stand for; null or no ids give no bytes."""
    shared = rows.sparkSession.sparkContext.broadcast(tokens)
    return rows.withColumn("decoded", F.arrow_udf(_decoder(shared), "binary")(F.col(f"`{ids}`")))


def tokenize_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both.

    ``ranks`` defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids between spaces),
    decoded_sha256 (of the decoded bytes).
    """
    tokens = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokens).select("doc_id", "ids")
    line = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode(rows, tokens).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(line, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
