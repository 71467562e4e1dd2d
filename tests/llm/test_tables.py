"""Archives, vector search and packing on small rows made up here."""

import base64
import gzip
import hashlib
import random
import time

import numpy as np
from pyspark.sql import functions as F

from centrum.llm import packing, topk, warc
from centrum.sources.paths import new_run_dir


def test_archives_return_every_payload(spark):
    # invented pages: separators inside the payload, many segments, equal payloads, nulls
    tricky = "é\r\n\r\nWARC/1.1\r\n" * 3000
    pages = [(1, "u", None), (2, None, ""), (3, "a\r\nb", tricky), (4, "u", tricky), (5, "v", "x"), (6, "w", "😀" * 50_000)]
    folder = new_run_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    segments = warc.read_archives(spark, folder)
    assert segments.filter("record_type = 'continuation'").count() > 3
    rows = {r.page_id: r for r in warc.payloads(warc.reassemble(segments)).collect()}
    for page_id, _, html in pages:
        data, r = (html or "").encode(), rows[page_id]
        assert (r.payload_bytes, r.digest, r.complete) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), True)
        assert r.record_type == "revisit" or bytes(r.payload) == data
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    lost = warc.reassemble(segments.filter("segment IS NULL OR segment != 2"))
    assert not any(r.complete for r in lost.filter("page_id = 6").collect())


def test_archives_with_one_gzip_member_per_record(spark, scratch):
    # two invented records as other tools write them, padded at the end
    blocks = [b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\none", b"HTTP/1.1 200 OK\r\n\r\ntwo"]
    head = "WARC/1.0\r\nWARC-Type:response\r\nWARC-Record-ID: <urn:{}>\r\nContent-Length: {}\r\n\r\n"
    members = [gzip.compress(head.format(i, len(b)).encode() + b + b"\r\n\r\n") for i, b in enumerate(blocks)]
    with open(f"{scratch}/made-up.warc.gz", "wb") as f:
        f.write(b"".join(members) + b"\0" * 9)
    rows = warc.payloads(warc.reassemble(warc.read_archives(spark, scratch))).collect()
    assert {r.record_id: bytes(r.payload) for r in rows} == {"<urn:0>": b"one", "<urn:1>": b"two"}


def test_pages_are_cut_in_linear_time(spark):
    def seconds(size):
        rows = spark.range(1).select(F.repeat(F.lit("é\n😀x"), size // 4).alias("t"))
        began = time.monotonic()
        assert rows.select(F.array_join(warc._pieces(F.col("t"), 1000), "") == F.col("t"), F.size(warc._pieces(F.col("t"), 1000))).first()[:] == (True, size // 1000)
        return time.monotonic() - began

    seconds(1_000_000)
    assert seconds(8_000_000) < 10 * seconds(2_000_000) + 1


def test_top_k_equals_all_products(spark):
    rng = random.Random(5)
    vectors = {i: [rng.randint(-3, 3) / 4 for _ in range(4)] for i in range(300)}
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, []), (None, [1.0] * 4)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "id long, embedding array<double>").select("id", topk.quantized().alias("v"))
    found = topk.top_k(rows, rows.filter(F.col("id") % 50 == 0), 5).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_packing_places_every_byte_once(spark):
    rng = random.Random(2)
    texts = [None, "", *("x" * rng.choice([1, 50, 2048, 5000, 70_000]) for _ in range(200))]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    sizes = rows.groupby("doc_id")["length"].sum()
    assert all(sizes[i] == len(t or "") for i, t in enumerate(texts))
    assert rows[rows["length"] == 0]["bin"].isna().all()
    for _, pieces in rows.dropna().sort_values("offset").groupby("bin"):
        ends = (pieces["offset"] + pieces["length"]).tolist()
        assert pieces["offset"].tolist() == [0, *ends[:-1]]
        assert pieces["capacity"].iloc[0] == min(c for c in packing.CAPACITIES if c >= ends[-1])


def test_packing_opens_larger_sequences_where_small_ones_stay_half_empty():
    rng = np.random.default_rng(4)
    mixed = np.where(np.arange(3000) % 3 == 0, 1100, rng.integers(100, 6000, 3000))
    for sizes, least in ((np.full(700, 1100), 0.93), (mixed, 0.98)):
        bins, _, capacity = packing.best_fit(sizes, packing.CAPACITIES)
        assert sizes.sum() >= least * capacity[np.unique(bins, return_index=True)[1]].sum()


def test_empty_tables(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    none = spark.createDataFrame([], "id long, v array<long>")
    assert topk.top_k(none, none).count() == 0
