"""Toxicity scoring with a weighted finite-state clause grammar.

Every word has a role: insult, threat, target, negation, reported speech,
clause end or none.  Three small transducers read a clause's roles: one lowers
what a negation covers, one lowers what is reported, one raises what is aimed
at somebody.  They are composed into a single machine, so a clause is read
once, and its weight is that of the matched insults and threats in context,
not of isolated words.  A logistic curve over a text's summed clause weights
gives the score.

Insults are learned from labelled texts: words, and beginnings of words, that
occur almost only in toxic ones.  The other roles are short word lists.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm.samples import NOT_LETTERS, WORD, bounded, held_out
from centrum.sources.tables import read_table

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, END = "ITYNR.|"

#: Words of the fixed roles in English, German, French and Spanish.
ROLE_WORDS = {
    THREAT: "kill hurt destroy beat stab shoot burn töten umbringen verletzen schlagen tuer frapper brûler détruire matar golpear quemar herir",
    TARGET: "you your yours he she they them him her du dich dir ihr euch tu toi vous tú ti usted ustedes vosotros",
    NEGATION: "not never nobody nicht kein keine niemals jamais aucun nunca jamás tampoco",
    REPORT: "said says wrote called reported quoted sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó",
}
#: Word beginnings of these lengths may become insults; "*" marks them.
BEGINNINGS = (4, 5, 6, 7, 8)
MAX_REMEMBERED = 500_000


@dataclass(frozen=True)
class Transducer:
    """Reads roles; ``step`` maps (state, role) to (next state, factor for an insult or threat read there)."""

    states: tuple[int, ...]
    step: dict[tuple[int, str], tuple[int, float]]


def _within(trigger: str, reach: int, factor: float) -> Transducer:
    """Multiplies by ``factor`` what comes at most ``reach`` words after ``trigger``."""
    step = {(s, r): (reach if r == trigger else max(s - 1, 0), factor if s else 1.0) for s in range(reach + 1) for r in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER)}
    return Transducer(tuple(range(reach + 1)), step)


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One machine whose states are tuples of the parts' and whose factors are their product."""
    table = {}
    for states in itertools.product(*(p.states for p in parts)):
        for role in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER):
            moves = [p.step[s, role] for p, s in zip(parts, states, strict=True)]
            table[states, role] = (tuple(m[0] for m in moves), float(np.prod([m[1] for m in moves])))
    return table


#: A negation covers the next three words, reported speech the next eight; a target raises the next six.
GRAMMAR = compose(_within(NEGATION, 3, 0.3), _within(REPORT, 8, 0.5), _within(TARGET, 6, 1.3))
#: A threat counts fully only when aimed at somebody.
ROLE_WEIGHT = {INSULT: 1.0, THREAT: 0.5}


@dataclass
class ToxicityModel:
    insults: set[str] = field(default_factory=set)
    slope: float = 2.0
    offset: float = -2.5


def clause_weight(roles: str) -> float:
    """The weight of one clause, given as a string of roles."""
    state, total = (0, 0, 0), 0.0
    for role in roles:
        state, factor = GRAMMAR[state, role]
        total += ROLE_WEIGHT.get(role, 0.0) * factor
    return total


def _weigher(shared):
    """The task-side function: texts to their summed clause weight."""
    tokens = re.compile(WORD + r"|[.!?;\n]+")
    fixed = {w: role for role, words in ROLE_WORDS.items() for w in words.split()}

    class Roles(dict):
        def __missing__(self, word: str) -> str:
            insults = shared.value
            if word[0] in ".!?;\n":
                role = END
            elif word in insults or any(word[:n] + "*" in insults for n in BEGINNINGS if len(word) > n):
                role = INSULT
            else:
                role = OTHER
            self[word] = role
            return role

    roles = Roles(fixed)

    def weigh(texts: pa.Array) -> pa.Array:
        nonlocal roles
        out = []
        for text in texts.to_pylist():
            if len(roles) > MAX_REMEMBERED:
                roles = Roles(fixed)
            line = "".join(map(roles.__getitem__, tokens.findall(text.lower()))) if text else ""
            out.append(sum(clause_weight(c) for c in line.split(END) if INSULT in c or THREAT in c))
        return pa.array(out, pa.float64())

    return weigh


def _weighed(docs: DataFrame, model: ToxicityModel, text: str):
    weigh = F.arrow_udf(_weigher(docs.sparkSession.sparkContext.broadcast(model.insults)), "double")
    return weigh(F.col(f"`{text}`"))


def _beginnings(n: int) -> Column:
    """The distinct first ``n`` letters of the longer ones in column ``words``, marked with "*"."""
    return F.array_distinct(F.transform(F.filter("words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))))


def learn_insults(rows: DataFrame, min_odds: float = 20.0, min_evidence: float = 16.0) -> set[str]:
    """Words and beginnings (``abcd*``) found almost only in toxic texts.  ``rows``: text, toxic.

    ``min_odds`` compares the share of toxic texts with a term to that of the
    others; ``min_evidence`` is the least log-likelihood ratio, so that rare
    words don't pass by chance.  Copies of a text with one label count once; only
    case and white space may differ in them.
    """
    rows = rows.filter("text IS NOT NULL AND toxic IS NOT NULL").select("toxic", F.lower("text").alias("text"))
    rows = rows.withColumn("copy", F.xxhash64(F.trim(F.regexp_replace("text", r"\s+", " ")))).dropDuplicates(["copy", "toxic"])
    rows = rows.select("toxic", F.array_distinct(F.split("text", NOT_LETTERS)).alias("words")).persist()
    try:
        size = rows.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
        n_bad, n_good = size.bad or 0, size.n - (size.bad or 0)
        if not n_bad or not n_good:
            return set()
        starts = [_beginnings(n) for n in BEGINNINGS]
        terms = rows.select("toxic", F.explode(F.concat("words", *starts)).alias("term")).filter("length(term) > 2")
        bad, good = F.col("bad"), F.col("n") - F.col("bad")
        share = n_bad / (n_bad + n_good)
        part = lambda k, p: F.when(k > 0, k * F.log(k / (F.col("n") * p))).otherwise(0.0)
        found = (
            terms.groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
            .filter(((bad + 0.5) / (n_bad + 1)) / ((good + 0.5) / (n_good + 1)) >= F.least(F.lit(min_odds), bad * 2))
            .filter(2 * (part(bad, share) + part(good, 1 - share)) >= min_evidence)
            .filter(bad >= 9 * good)
            .orderBy(F.desc("bad"), "term").limit(5_000)
        )
        return {r.term for r in found.select("term").collect()}
    finally:
        rows.unpersist()


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn insults and the score curve from labelled texts (toxic 0 or 1), a bounded sample."""
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).alias("toxic"))
    model = ToxicityModel(learn_insults(rows))
    seen = rows.filter("toxic IS NOT NULL").select("toxic", _weighed(rows, model, "text").alias("w")).groupBy("toxic", F.round(F.log1p("w"), 2).alias("x")).count().toPandas()
    if seen["toxic"].nunique() == 2:
        x, y, n = np.column_stack([seen["x"], np.ones(len(seen))]), seen["toxic"].to_numpy(float), seen["count"].to_numpy(float)
        at, prior = np.array([model.slope, model.offset]), np.array([model.slope, model.offset])
        for _ in range(50):  # Newton's method, held near the starting curve so that separable samples have a solution
            p = 1 / (1 + np.exp(-x @ at))
            grad = x.T @ (n * (p - y)) + 0.5 * (at - prior)
            at = at - np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), grad)
        model.slope, model.offset = map(float, at)
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3, out: tuple[str, str] = ("score", "predicted")) -> DataFrame:
    """``docs`` with the two columns ``out``: a score from 0 to 1, and 1 where it reaches ``threshold``.

    Columns of these names are replaced.  A null or empty text has no clause
    and gets the lowest score.
    """
    score, predicted = out
    weight = F.log1p(_weighed(docs, model, text))
    return docs.withColumn(score, 1 / (1 + F.exp(-(F.lit(model.slope) * weight + F.lit(model.offset))))).withColumn(predicted, (F.col(score) >= threshold).cast("int"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Training texts: (text, toxic) of at most about ``max_rows`` labelled documents outside the held-out fold."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(bounded(known, max_rows)), "doc_id").select("text", "toxic")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fold.

    Returns doc_id, held_out, score, predicted.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(labelled_sample(docs, read_table(spark, tables_dir, "labels")))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
