"""Word-first language identification with back-off to character n-grams.

A known word scores by its log-frequency in each language.  An unseen word
falls back to the longest of its character n-grams that are known, four
characters first, then three, two and one.  A text's language is the one with
the largest summed score.

Only counting touches the training texts, as Spark aggregations.  The model
holds a bounded number of words and n-grams and travels to the tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm.samples import NOT_LETTERS, WORD, bounded, held_out
from centrum.sources.tables import read_table

UNKNOWN = "und"
LONGEST_GRAM = 4
#: Three-letter pieces that a text needs before it can be said to be in no known language.
LEAST_GRAMS = 20
#: Scores of unseen words kept per task before the memory is emptied.
MAX_REMEMBERED = 500_000
#: The same for the evidence of words, which takes more memory each.
MAX_WEIGHED = 100_000


@dataclass
class LanguageModel:
    """Log-frequencies, one column per language, of words and of padded n-grams."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    word_scores: np.ndarray
    gram_scores: np.ndarray


def _counts(rows: DataFrame, term: str, most: int):
    """Counts per term and language of the ``most`` commonest terms."""
    by_term = rows.groupBy(term).agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    return by_term.orderBy(F.desc("total"), term).limit(most).select(term, "by_lang").toPandas()


def _grams(n: int) -> Column:
    """The ``n``-grams of column ``word`` between spaces; none when it is too short."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1)))
    return F.filter(F.transform(starts, lambda i: F.substring(padded, i, F.lit(n))), lambda g: F.length(g) == n)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", max_docs: int = 20_000, max_words: int = 60_000, max_grams: int = 40_000) -> LanguageModel:
    """Learn from a sample of at most about ``max_docs`` rows; rows without text or language are left out.

    Without any usable row the model knows no language and answers ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    rows = bounded(rows, max_docs, "text")
    words = (
        rows.select("lang", F.explode(F.split(F.lower("text"), NOT_LETTERS)).alias("word"))
        .filter("word != ''")
        .groupBy("word", "lang")
        .agg(F.count("*").alias("n"))
        .persist()
    )
    grams = F.flatten(F.array(*[_grams(n) for n in range(1, LONGEST_GRAM + 1)]))
    try:
        by_word = _counts(words, "word", max_words)
        pieces = words.select("lang", "n", F.explode(grams).alias("gram")).filter("gram != ' '").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
        by_gram = _counts(pieces, "gram", max_grams)
        languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    finally:
        words.unpersist()

    def scores(by_lang) -> np.ndarray:
        table = np.array([[d.get(x, 0) for x in languages] for d in map(dict, by_lang)], dtype=float).reshape(len(by_lang), len(languages))
        return np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table) + 1.0))

    return LanguageModel(languages, {w: i for i, w in enumerate(by_word["word"])}, {g: i for i, g in enumerate(by_gram["gram"])}, scores(by_word["by_lang"]), scores(by_gram["by_lang"]))


def _scorer(shared):
    """The task-side function: texts to (lang_pred, score).  ``shared`` broadcasts the model's fields."""
    import regex

    letter, letters, split = regex.compile(r"\p{L}"), regex.compile(r"[\p{L}\p{M}]+"), re.compile(WORD)
    out = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    class Rows(dict):
        """Word to row of ``table``; unseen words get a row of their own when first met."""

        def __init__(self, model):
            super().__init__(model.words)
            self.model, self.table, self.used = model, np.vstack([model.word_scores, np.zeros((1024, len(model.languages)))]), len(model.words)

        def __missing__(self, word: str) -> int:
            m, padded, row = self.model, f" {word} ", np.zeros(len(self.model.languages))
            for n in range(LONGEST_GRAM, 0, -1):
                known = [m.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in m.grams]
                if known:
                    row = m.gram_scores[known].mean(axis=0)
                    break
            if self.used == len(self.table):
                self.table = np.vstack([self.table, np.zeros_like(self.table)])
            self.table[self.used] = row
            self[word] = self.used
            self.used += 1
            return self.used - 1

    rows = None

    def score(texts: pa.Array) -> pa.Array:
        nonlocal rows
        model = SimpleNamespace(**shared.value)
        langs, found = [], []
        for text in texts.to_pylist():
            if rows is None or rows.used > len(model.words) + MAX_REMEMBERED:
                rows = Rows(model)
            # letters among the signs that divide words, like the one in 1º, count if there is nothing else
            words = split.findall(text.lower()) or letters.findall(text.lower()) if text and letter.search(text) else []
            if not words or not model.languages:
                langs.append(UNKNOWN)
                found.append(0.0)
                continue
            at = np.fromiter(map(rows.__getitem__, words), dtype=np.int64, count=len(words))
            total = rows.table[at].sum(axis=0)
            best = int(total.argmax())
            langs.append(model.languages[best])
            # mean evidence of a word, weighted as that of ten at most: long texts don't all come out as certain
            found.append(float(1 / np.exp((total - total[best]) / len(words) * min(len(words), 10)).sum()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.float64())], fields=list(out))

    return score


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", out: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the two columns ``out``: the language and its score (0 to 1); columns of these names are replaced.

    A null text, or one without a letter, gets ``und`` and score 0.  Ties go to
    the language that comes first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    found = F.arrow_udf(_scorer(shared), "lang_pred string, score double")(F.col(f"`{text}`"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in out]
    rows = docs.select(F.struct(*rest).alias("rest"), found.alias("found"))
    return rows.select("rest.*", F.col("found.lang_pred").alias(out[0]), F.col("found.score").alias(out[1]))


def _explainer(shared):
    """The task-side function: texts to their evidence.  ``shared`` broadcasts the model's grams and their scores."""
    split = re.compile(WORD)
    known: dict[str, np.ndarray] = {}

    def explain(texts: pa.Array) -> pa.Array:
        model = SimpleNamespace(**shared.value)
        least, out = model.gram_scores.min(axis=0), []

        def weigh(word: str) -> np.ndarray:
            padded = f" {word} "
            grams = [padded[i : i + 3] for i in range(len(padded) - 2)]
            return np.append(sum(model.gram_scores[model.grams[g]] if g in model.grams else least for g in grams), len(grams))

        for text in texts.to_pylist():
            if len(known) > MAX_WEIGHED:
                known.clear()
            words = split.findall(text.lower()) if text else []
            for word in words:
                if word not in known:
                    known[word] = weigh(word)
            total = np.sum([known[w] for w in words], axis=0) if words else np.zeros(1)
            out.append(float(total[:-1].max() / total[-1]) if total[-1] >= LEAST_GRAMS else None)
        return pa.array(out, pa.float64())

    return explain


def evidence(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """How well the language that explains a text best does so: mean log-frequency of the three-letter pieces of its words.

    Null for texts with too few of them to tell.
    """
    shared = spark.sparkContext.broadcast({"grams": model.grams, "gram_scores": model.gram_scores})
    return F.arrow_udf(_explainer(shared), "double")(text)


def least_evidence(labelled: DataFrame, model: LanguageModel, text: str = "text") -> float:
    """The evidence below which a text is in none of the model's languages.

    It lies a third of the way from nearly all ``labelled`` texts, which the
    model should not have learned from, to the same texts read backwards.
    Those have the letters of the languages, but not their words.
    """
    spark = labelled.sparkSession
    # rounded, so that the percentiles of any number of texts come from a bounded number of values
    both = labelled.select(*[F.round(evidence(spark, model, t), 4).alias(c) for c, t in (("own", F.col(text)), ("backwards", F.reverse(text)))])
    own, backwards = both.agg(F.percentile("own", 0.01), F.percentile("backwards", 0.5)).first()
    return float("-inf") if own is None else own - max(own - backwards, 0.0) / 3


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold.

    Returns doc_id, held_out, lang_pred, score.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
