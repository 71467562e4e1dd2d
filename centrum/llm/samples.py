"""Training samples shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: letters with their combining marks (anything but ASCII non-letters and common punctuation blocks).
WORD = r"[^\x00-\x40\x5b-\x60\x7b-\xbf\u2000-\u206f\u3000-\u303f]+"
#: The same for Spark's patterns, as what lies between words.
NOT_LETTERS = r"[^\p{L}\p{M}]+"

#: Rows whose fold is HELD_OUT never train a model.
FOLDS, HELD_OUT = 4, 2


def held_out(key: str = "doc_id") -> Column:
    """True for the fold of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def bounded(rows: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of ``key``, so repeated runs agree."""
    n = rows.count()
    if n <= max_rows:
        return rows
    steps = 1_000_000
    return rows.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(steps)) < int(steps * max_rows / n))
