"""Feature selection and incomplete-row filtering.

Raw lines become points by taking fields at chosen 0-based positions (order
kept, repeats allowed), parsing them as doubles and dropping any line where a
selected field is absent, empty, NaN or infinite.  Gaps in other fields do
not matter.  Text that is not a number in a selected field of an otherwise
complete line fails the job, so a file with the wrong layout writes nothing.

Everything here is a projection plus a filter, so it fuses with the Parquet
scan in one code-generated stage; only the ``line`` column is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.functions.numbers import INFINITY, ParsedFields, split_line, usable_filter

FEATURES = "features"


def read_delimited(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``n_fields`` and ``fields``: every comma separates, empty pieces kept."""
    fields = split_line(line_col)
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields").cast("int"))


def select_features(lines: DataFrame, positions: Sequence[int], line_col: str = "line") -> DataFrame:
    """Add ``features``: selected values in order, null when one is missing or empty.

    NaN and infinities are kept here.  Other text in a line without such a gap
    fails the job, and so does a field of spaces only.
    """
    parsed = ParsedFields(split_line(line_col), positions)
    err = F.raise_error(F.concat(F.lit("non-numeric text in a selected field: "), F.substring(line_col, 1, 200)))
    feats = (
        F.when(parsed.usable, parsed.features())
        .when(parsed.any_absent, F.lit(None))
        .when(parsed.any_missing | parsed.any_malformed, err)
        .otherwise(parsed.features())
    )
    return lines.withColumn(FEATURES, feats.cast("array<double>"))


def usable_points(
    lines: DataFrame, positions: Sequence[int], line_col: str = "line", strict: bool = True
) -> DataFrame:
    """Keep usable lines and add their ``features`` array<double>.

    A line is usable when every selected position exists and holds a finite
    number.  With ``strict`` a complete line holding non-numeric text raises;
    otherwise such a line is dropped too.
    """
    parsed = ParsedFields(split_line(line_col), positions)
    return lines.where(usable_filter(parsed, F.col(line_col), strict)).withColumn(FEATURES, parsed.features())


def vector_status(features: Column, dim: int) -> Column:
    """'usable', 'null' (null or non-finite values) or 'wrong_length' for typed vectors."""
    finite = F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INFINITY)))
    return (
        F.when(features.isNull(), F.lit("null"))
        .when(F.size(features) != F.lit(dim), F.lit("wrong_length"))
        .when(finite, F.lit("usable"))
        .otherwise(F.lit("null"))
    )


def usable_vectors(df: DataFrame, dim: int, col: str = "features") -> DataFrame:
    """Rows whose vector is non-null, of length ``dim`` and all finite."""
    return df.where(vector_status(F.col(col), dim) == F.lit("usable")).withColumn(
        FEATURES, F.col(col).cast("array<double>")
    )


def wrong_length_vectors(df: DataFrame, dim: int, col: str = "features") -> DataFrame:
    """Rows set aside because their vector length differs from the model's."""
    return df.where(vector_status(F.col(col), dim) == F.lit("wrong_length"))


def line_class(lines: DataFrame, positions: Sequence[int], line_col: str = "line", width: int = 7) -> DataFrame:
    """Classify each line: empty, short, missing, nonfinite, malformed or usable.

    Tested in that order: the empty line, fewer than ``width`` fields, a
    selected field absent or empty, a selected value NaN or infinite,
    non-numeric text; ``wide`` flags lines with more than ``width`` fields.
    """
    fields = split_line(line_col)
    parsed = ParsedFields(fields, positions)
    n = F.size(fields)
    cls = (
        F.when(F.col(line_col) == F.lit(""), F.lit("empty"))
        .when(n < F.lit(width), F.lit("short"))
        .when(parsed.usable, F.lit("usable"))
        .when(parsed.any_missing, F.lit("missing"))
        .when(parsed.any_malformed, F.lit("malformed"))
        .otherwise(F.lit("nonfinite"))
    )
    return lines.withColumn("line_class", cls).withColumn("wide", n > F.lit(width))
