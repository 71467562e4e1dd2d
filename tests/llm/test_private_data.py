"""Personal data on texts made up here; every address, card and number is invented."""

import random
import re

import numpy as np
import pytest

from centrum.llm import private_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def check_digit(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def plain_spans(text):
    """One pattern after another, each match checked afterwards."""
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(len(p.lstrip("0")) > 3 or int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and check_digit(digits)):
                continue
            if kind != "phone" or 8 <= len(digits) <= 15:
                yield k, m.start(), m.end()


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(3)
    pieces = ["a@b.c", "@", "x.y", "@m-1.org_", "4111 1111-1111 1111", "0", "12", ".", "256.1.1.1", "10.0.0.7", "+1 (555) 010-9999", "+", "-", " ", "é", "%", "7"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(5000)]
    for text in texts + ["a" * 50_000 + "@", "1" * 5_000 + ".1.1.1", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "@" * 1000]:
        assert pd.certain_spans(text) == list(plain_spans(text)), text[:200]


def test_long_runs_are_read_once():
    for run in ("a" * 3_000_000, "@" * 3_000_000, "1" * 3_000_000, "+" * 3_000_000, "1." * 1_500_000, "(at)" * 500_000 + "dot"):
        assert not [s for s in pd.certain_spans(run) if s[0] != pd.IP]
        pd.nominated_spans(run)


def test_votes_tell_reliable_labelers_apart():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.6, 0.8])
    cast = np.where(rng.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]) * 2
    number = cast @ 3 ** np.arange(4)
    likely = pd.reliabilities(np.bincount(number, minlength=pd.PATTERNS))
    assert ((likely[number] > 0.5) == truth).mean() > 0.95
    assert np.isfinite(pd.reliabilities(np.zeros(pd.PATTERNS))).all()


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    texts = [None, "", "no data at all"]
    for i in range(300):
        texts.append(f"{word()} mail {word()}@{word()}.com {word()}, call +1 (555) 010-{i:04} {word()}")
        texts.append(f"{word()} order no {rng.randrange(10**9, 10**10)} version {i}.{i}.{i + 300} {word()}")
    texts += ["Please write, e-mail ann.b (at) garden (dot) org today", "we met at noon dot", "x@y.zz " * 3000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a@b.cc", "y"), (5, texts[5], "x")]
    return texts, pd.find(spark.createDataFrame(rows, "id long, text string, spans string"), "id").collect()


def test_certain_spans_stay_and_every_row_is_returned(found):
    texts, rows = found
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "a@b.cc" if r.id is None else texts[r.id] or ""
        assert [tuple(s)[:3] for s in r.spans if s.certain] == list(plain_spans(text))


def test_written_out_addresses_are_added_and_other_numbers_are_not(found):
    texts, rows = found
    added = [(r.id, texts[r.id][s.start : s.end]) for r in rows if r.id is not None for s in r.spans if not s.certain]
    assert [a for _, a in added] == ["ann.b (at) garden (dot) org"]


def test_empty_table(spark):
    assert pd.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0
