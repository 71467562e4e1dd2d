"""Column expressions that turn raw delimited text into numbers.

Input lines are split on every comma with no quoting rules, and trailing
empty fields are kept.  A selected field is read the way a Java
``Double.valueOf`` reads it: surrounding characters up to U+0020 are trimmed,
then the text must be a decimal or exponent literal (optionally signed, with an
optional ``d``/``D``/``f``/``F`` suffix), a hexadecimal floating literal, or one
of ``NaN`` / ``Infinity``.  Spark's cast also accepts ``inf`` and ``nan``, so
the grammar is checked with a regular expression wherever a non-finite or
unparsable field must be told apart from text.  All of this stays inside JVM
expressions and is code-generated together with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a field: every code point up to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Grammar of a number after trimming: signed decimal/exponent literal with an
# optional type suffix, a hexadecimal floating literal, NaN or Infinity.
NUMBER_PATTERN = (
    r"^[+-]?(NaN|Infinity|(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+[.]?[0-9a-fA-F]*|[.][0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)

INFINITY = float("inf")


def split_line(line: Column | str) -> Column:
    """Split on every comma, keeping empty pieces (also trailing ones)."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def trim_field(field: Column) -> Column:
    """Trim characters up to U+0020 from both ends (Java ``String.trim``)."""
    return F.btrim(field, F.lit(TRIM_CHARS))


def is_number(trimmed: Column) -> Column:
    return trimmed.rlike(NUMBER_PATTERN)


class ParsedFields:
    """Per-position parse of selected fields, as columns.

    The hot path is one ``try_cast`` per field and one comparison:
    ``abs(v) < inf`` is false for NaN, infinities and nulls alike, so
    ``usable`` costs a split, a cast and a compare per field.  Spark's cast
    accepts exactly Java's grammar for finite values (it parses with
    ``Double.parseDouble`` first), so a finite result needs no further check.
    The grammar test (a regular expression) is only needed to tell missing,
    malformed and non-finite lines apart, and callers evaluate it in
    ``CASE`` branches that usable lines never reach.

    ``value[i]`` - the parsed double (null when absent, empty or unparsable);
    ``present[i]`` - the position exists and is non-empty after trimming;
    ``number[i]`` - it is non-empty and follows the number grammar.
    """

    def __init__(self, fields: Column, positions: Sequence[int]):
        if not positions:
            raise ValueError("at least one position is required")
        for p in positions:
            if not isinstance(p, int) or isinstance(p, bool) or p < 0:
                raise ValueError(f"positions must be non-negative integers, got {p!r}")
        self.positions = list(positions)
        raw = [F.get(fields, p) for p in self.positions]
        self.value = [r.try_cast("double") for r in raw]
        self._raw, self._trimmed = raw, [trim_field(r) for r in raw]

    @property
    def present(self) -> list[Column]:
        return [t.isNotNull() & (t != F.lit("")) for t in self._trimmed]

    @property
    def number(self) -> list[Column]:
        return [pr & is_number(t) for pr, t in zip(self.present, self._trimmed)]

    @property
    def usable(self) -> Column:
        """Every selected field holds a finite number."""
        return _all([F.abs(v) < F.lit(INFINITY) for v in self.value])

    @property
    def any_missing(self) -> Column:
        return _any([~p for p in self.present])

    @property
    def any_absent(self) -> Column:
        """Some selected position does not exist or holds no character at all."""
        return _any([r.isNull() | (r == F.lit("")) for r in self._raw])

    @property
    def any_malformed(self) -> Column:
        """Some selected field is non-empty text outside the number grammar."""
        return _any([p & ~n for p, n in zip(self.present, self.number)])

    def features(self) -> Column:
        """array<double> of the selected values, in the given order."""
        return F.array(*self.value)


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def _all(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def usable_filter(parsed: "ParsedFields", line: Column, strict: bool) -> Column:
    """Filter condition for usable lines; with ``strict`` a complete line holding
    non-numeric text raises instead (missing fields win over text)."""
    if not strict:
        return parsed.usable
    bad = ~parsed.any_missing & parsed.any_malformed
    err = F.raise_error(F.concat(F.lit("non-numeric text in a selected field: "), F.substring(line, 1, 200)))
    return F.when(parsed.usable, F.lit(True)).when(bad, err).otherwise(F.lit(False))
