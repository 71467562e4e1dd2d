"""Operators on texts against brute-force versions, on small rows made up here, odd ones included."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F


from centrum.llm import bpe, language, near_copies, phrases, quality, toxicity

BLANK = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, kept string, shard int"


def split(text):
    return [w for w in re.split(BLANK, text or "") if w]


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, periodic, empty and null ones."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(30), text(120).split(" ")
    texts = [None, "", "  \n\t ", "one", "one", "two words", "x " * 60, "ab" * 200, "\x00" + passage, passage.replace(" ", "\n")]
    for i in range(12):
        near = list(base)
        for _ in range(i % 5):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [text(rng.randint(5, 80)) + " " + passage + "\t" + text(20) for _ in range(6)]
    texts += [texts[-1], texts[-1].upper(), text(3000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", 1) for i, t in texts.items()], SCHEMA)


def test_near_copies_equal_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_are_linked_whatever_keys_they_share(spark):
    rng = random.Random(8)
    some = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    pairs = [(t, t + " " + some(1)) for t in (some(60) for _ in range(6))]
    rows = [(None if i < 3 else 7, near) for i, (near, _) in enumerate(pairs)] + [(None if i < 2 else 100 + i, far) for i, (_, far) in enumerate(pairs)]
    found = near_copies.link(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, None)] * 4 + [(None, 102), (102, 102)] + [(7, 7)] * 3 + [(i, 7) for i in (103, 104, 105)]
    assert collections.Counter((r.doc_id, r.component_id) for r in found) == collections.Counter(want)


def test_a_family_of_texts_that_differ_too_much_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Variants of one made-up text, each with four words of its own; a few have a near copy."""
    rng, base, n = random.Random(9), [f"w{i}" for i in range(120)], 300
    rows = []
    for i in range(n):
        own = list(base)
        for j in rng.sample(range(19), 4):
            own[6 * j + 5] = f"own{i}x{j}"
        rows.append((i, " ".join(own)))
    rows += [(n + i, f"{rows[i][1]} more") for i in range(0, n, 50)]
    verify, compared = near_copies._verify, []

    def counted(pairs, texts):
        compared.append(pairs.count())
        return verify(pairs, texts)

    monkeypatch.setattr(near_copies, "_verify", counted)
    found = {r.doc_id: r.component_id for r in near_copies.link(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - n if i >= n else i for i, _ in rows}
    assert compared[-1] < n


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles(texts):
    full = [t for t in texts.values() if t]
    (_, n, text, hashes), = near_copies.shingle_sets(pa.array(full))
    sets = [set(hashes[text == i].tolist()) for i in range(n)]
    sketches = near_copies.bit_sketches(text, hashes, np.array([len(s) for s in sets]))
    pairs = [(a, b) for a in range(n) for b in range(n)]
    left, right = (pa.array([sketches[p[side]] for p in pairs], pa.binary()) for side in (0, 1))
    apart = near_copies.bits_apart(left, right)
    assert all(d <= len(sets[a] ^ sets[b]) for d, (a, b) in zip(apart, pairs, strict=True))
    assert max(apart) > 200


def test_repeated_passages_equal_a_sequential_pass(docs, texts):
    seen, want = set(), {}
    for i, t in texts.items():
        w, gone = split(t), set()
        for s in range(len(w) - 19):
            window = tuple(w[s : s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in phrases.remove_repeats(docs).collect()} == want


def test_passages_in_a_text_of_very_many_words(spark, monkeypatch):
    # more different words than there are characters, made up here
    passage = " ".join(f"p{i}" for i in range(25))
    long = " ".join(f"{i:x}" for i in range(1_150_000))
    rows = spark.createDataFrame([(1, f"{passage} one"), (2, f"{long} {passage}"), (3, " ".join(["go"] * 60))], "doc_id long, text string")
    for size in (phrases.WORDS_AT_ONCE, 30):
        monkeypatch.setattr(phrases, "WORDS_AT_ONCE", size)
        got = {r.doc_id: (r.n_removed, r.kept) for r in phrases.remove_repeats(rows).collect()}
        assert got == {1: (0, f"{passage} one"), 2: (25, long), 3: (59, "go")}


def test_quality_measurements_equal_a_plain_count(docs, texts):
    def count(t):
        t, w = t or "", split(t)
        windows = collections.Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {i + k for i in range(len(w) - 2) for k in range(3) if windows[tuple(w[i : i + 3])] > 1}
        lines = [x for x in t.split("\n") if split(x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated)

    rows = quality.ledger(docs).collect()
    assert {r.doc_id: tuple(r.measured[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in rows} == {i: count(t) for i, t in texts.items()}


def test_ablations_follow_from_the_ledger(docs):
    ledger = quality.ledger(docs)
    masks = [r.failed for r in ledger.collect()]
    for r in quality.ablations(ledger, "v2").collect():
        bit = quality.mask_of((r.rule,))
        assert (r.n_failed, r.n_only) == (sum(m & bit != 0 for m in masks), masks.count(bit))


def test_tokens_equal_the_tokenizer_library_and_decode_exactly(docs, texts):
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, tokens), tokens).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left").collect()}
    languages = [r for r in language.identify_documents(spark, folder).collect() if r.held_out and truth[r.doc_id].lang]
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in languages) >= 0.97 * len(languages)
    clean = [r for r in toxicity.score_documents(spark, folder).collect() if r.held_out and truth[r.doc_id].toxic == 0]
    assert sum(r.predicted for r in clean) <= 0.05 * len(clean)


def test_only_texts_without_a_letter_have_no_language(spark):
    model = language.fit(spark.createDataFrame([(i, "the cat and the dog", "en") for i in range(5)] + [(9, "le chat et le chien", "fr")], "doc_id long, text string, lang string"))
    texts = ["µ 12", "1º", "々", "①", "12 ½ !", "", None, "the dog"]
    got = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in got] == [False, False, False, True, True, True, True, False]


def test_insults_are_learned_from_texts_that_open_alike(spark):
    # invented pages: one source puts the same banner on each, and only there the made-up insult "blorgnak" is used
    banner = "Welcome to the forum of all forums. " * 5
    rows = [(f"{banner} page{i} you are a blorgnak", 1) for i in range(20)] + [(f"{banner} page{i} about gardens", 0) for i in range(20, 60)]
    rows += [(f"you frumious number{i}", 0) for i in range(60)] + [("the very same snarkling text", 1)] * 40
    found = toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))
    assert "blorgnak" in found and "snarkling" not in found


def test_context_changes_a_clause():
    weigh = toxicity.clause_weight
    assert weigh("NI") < weigh("RI") < weigh("I") < weigh("YI")  # negated, reported, plain, aimed at somebody
    assert weigh("...") == 0


def test_every_labelled_text_counts_for_the_least_evidence(spark):
    """Texts made up from a few words, more than a sample would hold."""
    rng = np.random.default_rng(7)
    known, odd = ["the", "house", "stands", "near", "river", "under", "green", "trees"], ["qwrtz", "xkvjq", "zzgph"]
    texts = [(" ".join(rng.choice(known + odd * int(i % 90 == 0), 12)), "en") for i in range(7_000)]
    rows = spark.createDataFrame(texts, "text string, lang string")
    model = language.fit(rows.limit(500))
    found = rows.select(language.evidence(spark, model, F.col("text")), language.evidence(spark, model, F.reverse("text"))).collect()
    own, backwards = np.percentile([r[0] for r in found], 1), np.median([r[1] for r in found])
    assert abs(language.least_evidence(rows, model) - (own - (own - backwards) / 3)) < 2e-4
