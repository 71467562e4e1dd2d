"""Personal data in texts, found by labelers that vote and a classifier trained on their votes.

Four strict patterns (e-mail and IP addresses, card and phone numbers) give the
spans that always count.  Looser patterns nominate more: written-out addresses
("name (at) host (dot) org"), IPv6, numbers in national formats.  Nobody labels
any of them by hand.  For every span, labelers vote for, against or not at all:

* format: check digits, number lengths and value ranges;
* gazetteer: top-level domains, issuer prefixes, calling codes, public networks;
* context: cue words before the span;
* edges: what touches the span on both sides.

Expectation-maximisation estimates from the votes alone how reliable each
labeler is, and with that how likely each span is personal data.  A naive Bayes
classifier is trained on these probabilities, with the span's shape, its
neighbouring words and its votes as features; nominated spans that it accepts
are added.  The corpus is scanned once.  Both models are fitted on counts over
all its spans, of a size that does not depend on the corpus.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources.paths import new_run_dir
from centrum.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

#: What follows the @ of an address, and the characters that may stand before it.
DOMAIN, LOCAL = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), string.ascii_letters + string.digits + "._%+-"
#: Matches begin where a run of digits does, so that long runs are read once.
QUAD = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser patterns: an @ in words, the rest of such an address, IPv6, other long numbers.
AT = re.compile(r" ?[(\[{]at[)\]}] ?| at ", re.I)
SPELLED = re.compile(r"[a-z0-9-]{1,63}(?:(?: ?[(\[{]dot[)\]}] ?| dot )[a-z0-9-]{2,24}){1,4}", re.I)
COLONS = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")
NUMBER = re.compile(r"(?<![0-9A-Za-z+.,])\(?[0-9][0-9 ().-]{6,22}[0-9](?![0-9A-Za-z])")

#: Common top-level domains, first digits of card numbers, and calling codes of large countries.
DOMAINS = frozenset("com org net edu gov info biz io co de fr es uk us it nl be ch at eu ca au jp cn in br mx ru pl se no dk fi pt".split())
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|35|36|6011|65|62")
CALLING = re.compile(r"(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])")
#: Words that announce each kind, and words that announce other numbers.
CUES = {
    EMAIL: re.compile(r"\b(?:e-?mail|mail|contact|write to|correo|courriel|kontakt)\b", re.I),
    IP: re.compile(r"\b(?:ip|address|host|server|client|adresse|dirección)\b", re.I),
    CARD: re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b", re.I),
    PHONE: re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono|móvil)\b", re.I),
}
OTHER = re.compile(r"\b(?:version|isbn|issn|doi|order|invoice|serial|part|section|figure|table|id|no)\b|[=#§$€£]", re.I)
AROUND = 40

LABELERS = 4
PATTERNS = 3**LABELERS
#: Hashed features of the classifier, and rounds of expectation-maximisation.
BUCKETS, ROUNDS = 4096, 50

FOUND = "array<struct<kind: int, start: int, end: int, certain: boolean, votes: int, features: array<int>>>"


def luhn(digits: str) -> bool:
    """True when the last digit is the check digit of the others."""
    return (sum(map(int, digits[::-2])) + sum(int("0246813579"[int(d)]) for d in digits[-2::-2])) % 10 == 0


def _digits(span: str) -> str:
    return re.sub(r"[^0-9]", "", span)


def _byte_parts(span: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in span.split("."))


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the strict patterns, by kind and start.

    Matches are leftmost and do not overlap within a kind.  One that fails its
    check (value range, number of digits, check digit) is dropped as a whole.
    """
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        begin = after + len(text[after:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            found.append((EMAIL, begin, domain.end()))
        after = domain.end() if domain else at + 1
        at = text.find("@", after)
    found += [(IP, *m.span()) for m in QUAD.finditer(text) if _byte_parts(m[0])]
    found += [(CARD, *m.span()) for m in DIGITS.finditer(text) if m.end() - m.start() > 15 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return found + [(PHONE, *m.span()) for m in PLUS.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def nominated_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the looser patterns."""
    found = []
    for m in AT.finditer(text) if "dot" in text.lower() else ():
        name, host = text[max(m.start() - 64, 0) : m.start()], SPELLED.match(text, m.end())
        if host and (begin := len(name.rstrip(LOCAL))) < len(name):
            found.append((EMAIL, m.start() - len(name) + begin, host.end()))
    if text.count(":") > 6:
        found += [(IP, *m.span()) for m in COLONS.finditer(text)]
    for m in NUMBER.finditer(text):
        n = len(_digits(m[0]))
        if 7 <= n <= 19 and m[0].count(".") != 3:
            found.append((PHONE if n < 13 else CARD, *m.span()))
    return found


def votes(kind: int, span: str, before: str, after: str) -> tuple[int, ...]:
    """Each labeler's vote: 1 for personal data, -1 against, 0 for neither."""
    digits = _digits(span)
    if kind == EMAIL:
        top = re.split(r"[^a-z]+", span.lower())[-1]
        form, known = 1 if "@" in span else 0, 1 if top in DOMAINS else -1
    elif kind == IP:
        first = int(span.split(".")[0][-4:]) if "." in span else -1
        form, known = 1, 0 if first < 0 else 1 if 0 < first < 224 and first not in (10, 127) else -1
    elif kind == CARD:
        form, known = 1 if luhn(digits) else -1, 1 if ISSUERS.match(digits) else -1
    else:
        form, known = 1 if span[0] == "+" else 0 if re.search(r"[ ().-]", span) else -1, 1 if CALLING.match(span) else 0
    context = -1 if OTHER.search(before[-12:]) else 1 if CUES[kind].search(before) else 0
    touching = (before[-1:] + after[:1]).strip(" \t\r\n.,;:!?()<>|\"'")
    return form, known, context, -1 if touching else 1


def features(kind: int, span: str, before: str, after: str, cast: tuple[int, ...]) -> list[int]:
    """Buckets of what the classifier sees: shape, neighbouring words and votes."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", span))[:40]
    left, right = (before.split() or [""])[-1], (after.split() or [""])[0]
    seen = [f"shape {shape}", f"left {left.lower()}", f"right {right.lower()}", *(f"vote {i} {v}" for i, v in enumerate(cast))]
    return [zlib.crc32(f"{kind} {f}".encode("utf-8", "replace")) % BUCKETS for f in seen]


def spans_of(text: str) -> list[dict]:
    """Certain spans and, where they leave room, nominated ones, with votes and features."""
    if not text:
        return []
    certain = certain_spans(text)
    rows = [(k, s, e, True) for k, s, e in certain]
    taken, last = sorted((s, e) for _, s, e in certain), 0
    for kind, begin, end in sorted(nominated_spans(text), key=lambda x: (x[1], -x[2])):
        while taken and taken[0][1] <= begin:
            taken.pop(0)
        if begin >= last and not (taken and taken[0][0] < end):
            rows.append((kind, begin, end, False))
            last = end
    out = []
    for kind, begin, end, sure in rows:
        where = kind, text[begin:end], text[max(begin - AROUND, 0) : begin], text[end : end + AROUND]
        cast = votes(*where)
        number = sum((v + 1) * 3**i for i, v in enumerate(cast))
        out.append({"kind": kind, "start": begin, "end": end, "certain": sure, "votes": number, "features": features(*where, cast)})
    return out


def reliabilities(counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """How likely each vote pattern is personal data, from how often each one occurs.

    Expectation-maximisation with votes independent given the truth.  It starts
    from the majority, and every vote keeps a little weight in both classes.
    """
    cast = np.array([[number // 3**i % 3 for i in range(LABELERS)] for number in range(PATTERNS)])
    likely = 1 / (1 + np.exp(-(cast - 1).sum(axis=1, dtype=float)))
    for _ in range(rounds if counts.sum() else 0):
        score = np.zeros((2, PATTERNS))
        for side, weight in enumerate((counts * (1 - likely), counts * likely)):
            score[side] = np.log(weight.sum() + 1)
            for i in range(LABELERS):
                share = np.bincount(cast[:, i], weights=weight, minlength=3) + 1
                score[side] += np.log(share / share.sum())[cast[:, i]]
        likely = 1 / (1 + np.exp(score[0] - score[1]))
    return likely


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) to (key, found)."""
    inner = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_()), ("votes", pa.int32()), ("features", pa.list_(pa.int32()))]))
    for batch in batches:
        found = pa.array([spans_of(t) for t in batch.column("text").to_pylist()], inner)
        yield pa.RecordBatch.from_arrays([batch.column("key"), found], ["key", "found"])


def _constant(values: np.ndarray) -> Column:
    """The values as one constant array; thousands of literals would take the planner seconds."""
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")


def _weights(spans: DataFrame, likely: np.ndarray) -> tuple[float, np.ndarray]:
    """Prior log-odds and each bucket's log-odds, from spans that count as both classes by their probability."""
    p = F.get(_constant(likely), F.col("kind") * PATTERNS + F.col("votes"))
    weighed = spans.select(p.alias("p"), F.explode(F.array_append("features", F.lit(BUCKETS))).alias("bucket"))
    rows = weighed.groupBy("bucket").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    seen = np.ones((BUCKETS + 1, 2))
    for r in rows:
        seen[r.bucket] += r.yes, r.no
    prior = seen[BUCKETS]
    return float(np.log(prior[0] / prior[1])), np.log(seen[:BUCKETS] / prior) @ np.array([1.0, -1.0])


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) of every row: personal data as (kind, start, end, certain), by kind and start.

    Offsets count code points, ``end`` is exclusive, ``kind`` is a position in
    ``KINDS``.  Null and empty texts have no spans, repeated rows get equal ones,
    and an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "private-data")
    kind = dict(docs.dtypes)[key]
    docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(_scan, f"key {kind}, found {FOUND}").write.parquet(folder)
    scanned = spark.read.parquet(folder)

    spans = scanned.select(F.inline("found"))
    counts = np.zeros((len(KINDS), PATTERNS))
    for r in spans.groupBy("kind", "votes").count().collect():
        counts[r.kind, r.votes] = r["count"]
    prior, weights = _weights(spans, np.concatenate([reliabilities(c) for c in counts]))

    table = _constant(weights)

    def accepted(span: Column) -> Column:
        return span["certain"] | (F.aggregate(span["features"], F.lit(prior), lambda total, i: total + F.get(table, i)) > 0)

    kept = F.transform(F.filter("found", accepted), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["certain"].alias("certain")))
    return scanned.select(F.col("key").alias(key), F.array_sort(kept).alias("spans"))


def named(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the documents: counts and digest of the certain spans, and all spans.

    Returns doc_id, n_email, n_ip, n_card, n_phone (certain spans of each kind),
    base_sha256 (of the certain spans as text) and spans (all of them, as text).
    """
    rows = find(read_table(spark, tables_dir, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(len(KINDS))]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{name}") for n, name in zip(counts, KINDS, strict=True)]
    return rows.select("doc_id", *counts, F.sha2(named(certain), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))
