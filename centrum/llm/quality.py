"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document and leaves one bit in ``failed``
beside the measurements it used.  A policy is a named, versioned set of rules,
that is, a mask over those bits: applying another policy, or asking what
dropping one rule would change, needs the ledger only, never the texts.

Everything here is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources.tables import read_table

SEPARATOR = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

#: Rules in bit order; new rules go to the end, so stored ledgers stay readable.
#: A rule's condition is true when the document fails it.
RULES: dict[str, str] = {
    "too_short": "measured.n_words < 50",
    "repeated_phrases": "100 * measured.n_repeat_words > 50 * measured.n_words",
    "symbol_heavy": "2 * measured.n_symbols > measured.n_words",
    "repeated_lines": "10 * measured.n_dup_lines > 5 * measured.n_lines",
    "odd_word_length": "measured.word_chars < 2 * measured.n_words OR measured.word_chars > 25 * measured.n_words",
}

#: Policy versions: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("too_short", "repeated_phrases"),
    "v2": ("too_short", "repeated_phrases", "symbol_heavy", "repeated_lines", "odd_word_length"),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Each window becomes one number, its hash with the window's position in the
    low bits (as many as the text needs).  Once sorted, equal windows are
    neighbours that differ in the low bits only, and the positions of repeated
    windows give the covered words.
    """
    low = F.pow(F.lit(2), F.ceil(F.log2(F.size(words) + 1))).cast("long")

    def keys(h: Column, m: Column) -> Column:
        window = lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))  # the last two are short and equal no other
        return F.sort_array(F.transform(h, lambda x, i: window(x, i).bitwiseAND(-m).bitwiseOR(i.cast("long"))))

    def repeated(s: Column, m: Column) -> Column:
        same = lambda x, y: F.coalesce(x.bitwiseXOR(y).between(F.lit(0), m - 1), F.lit(False))
        hits = F.filter(s, lambda x, j: same(x, F.get(s, j + 1)) | same(x, F.get(s, j - 1)))
        return F.sort_array(F.transform(hits, lambda x: x.bitwiseAND(m - 1)))

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda x, j: F.least(F.lit(3), F.get(p, j + 1) - x)), F.lit(0).cast("long"), lambda a, x: a + x)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(low, lambda m: _let(hashes, lambda h: _let(keys(h, m), lambda s: _let(repeated(s, m), covered))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text and with one struct column ``measured``.

    Measurements (long): n_words, word_chars, n_symbols, n_lines (lines with a
    word), n_dup_lines, n_repeat_words.  A null or blank text measures 0 everywhere.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    long = lambda c: c.cast("long")

    def of_words(words: Column, t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))
        return _let(lines, lambda ls: F.struct(
            long(F.size(words)).alias("n_words"),
            long(F.length(F.array_join(words, ""))).alias("word_chars"),
            long(F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).alias("n_symbols"),
            long(F.size(ls)).alias("n_lines"),
            long(F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
        ))

    measured = _let(t, lambda t: _let(F.filter(F.split(t, SEPARATOR), lambda w: w != ""), lambda words: of_words(words, t)))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(*others, measured.alias("measured"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: its other columns, ``measured`` and ``failed`` (one bit per rule of ``RULES``)."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    return measure(docs, text).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def apply_policy(rows: DataFrame, version: str) -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return rows.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[version]))) == 0)


def ablations(rows: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy does: (rule, n_failed, n_only), from the ledger alone.

    ``n_only`` counts documents that only this rule rejects, those that come
    back when the rule is dropped.  Documents are first counted per failure
    mask, of which there are at most 2 to the number of rules.
    """
    mask = mask_of(POLICIES[version])
    masks = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("m")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).cast("long").alias("bit")) for r in POLICIES[version]])
    each = masks.select("m", "n", F.explode(rules).alias("r"))
    total = lambda c: F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        total(F.col("m").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
        total(F.col("m") == F.col("r.bit")).alias("n_only"),
    )


def judge_documents(spark: SparkSession, tables_dir: str, policy: str = "v2") -> DataFrame:
    """Measurements and verdict of every document under ``policy``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too short or mostly repeated phrases), kept
    and the ``failed`` bits.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = apply_policy(ledger(docs), policy)
    base = F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES["v1"]))) != 0
    measures = [F.col(f"measured.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *measures, base.alias("base_failed"), (F.col("kept") & ~base).alias("kept"), "failed")
