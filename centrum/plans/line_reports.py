"""Parsing and data-quality jobs over the raw city lines.

These read ``city_lines`` as delivered (one row per delivered line) and
report on the text itself: its fields, which lines are usable, repeated
lines, files delivered twice, and how many distinct points each feature
choice yields.  All are scans with hash aggregates; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.numbers import ParsedFields, split_line
from centrum.operators.features import line_class, read_delimited, select_features, usable_points
from centrum.sources import paths
from centrum.sources.tables import read_table

# Below this estimate a country's distinct count is recomputed exactly.
EXACT_BELOW = 100
# Relative standard deviation of the HyperLogLog++ sketch: 1%, so the 5%
# bound on every group is five standard deviations.
APPROX_RSD = 0.01


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_lines")


def read_delimited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its comma-separated fields (quotes not honoured, empties kept)."""
    return read_delimited(_lines(spark, tables_dir).select("line_id", "line")).select(
        "line_id", "line", "n_fields", "fields"
    )


def select_feature_vectors(spark: SparkSession, tables_dir: str, positions=(6, 5, 5)) -> DataFrame:
    """Each line's point for ``positions`` (null when a field is missing; NaN kept)."""
    return select_features(_lines(spark, tables_dir).select("line_id", "line"), list(positions)).select(
        "line_id", "features"
    )


def drop_incomplete_rows(spark: SparkSession, tables_dir: str, positions=(4, 5, 6)) -> DataFrame:
    """Only lines whose every selected field is a finite number, with their point."""
    return usable_points(_lines(spark, tables_dir).select("line_id", "line"), list(positions)).select(
        "line_id", "features"
    )


def line_parse_report(spark: SparkSession, tables_dir: str, positions=(5, 6)) -> DataFrame:
    """Per file: lines by class (empty, short, missing, nonfinite, usable) and wide lines."""
    cls = line_class(_lines(spark, tables_dir).select("file_name", "line"), list(positions))

    def n(c: str):
        return F.count_if(F.col("line_class") == F.lit(c)).cast("long").alias(f"n_{c}")

    return cls.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        n("empty"),
        n("short"),
        n("missing"),
        # Non-numeric text is not a class of its own; such lines are not usable.
        F.count_if(F.col("line_class").isin("nonfinite", "malformed")).cast("long").alias("n_nonfinite"),
        n("usable"),
        F.count_if("wide").cast("long").alias("n_wide"),
    )


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty lines occurring more than once: copies, first line_id, distinct files."""
    lines = _lines(spark, tables_dir).select("line_id", "file_name", "line").where(F.col("line") != F.lit(""))
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("line_id").alias("first_line_id"),
            F.count_distinct("file_name").alias("n_files"),
        )
        .where(F.col("n_copies") >= 2)
        .select("line", F.col("n_copies").cast("long"), "first_line_id", F.col("n_files").cast("long"))
    )


# Longest list of names or countries that is sent to every task; a longer one is joined by a shuffle.
MAX_BROADCAST_KEYS = 500_000


def _keys(rows: DataFrame) -> DataFrame:
    """``rows``, one short key each, marked for a broadcast join after checking their number."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_KEYS else rows


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, and whether every delivery holds the same lines.

    A delivery is the rows sharing ``file_name`` and ``arrived_at``.  Content
    equality is exact: each distinct ``(line_no, line)`` must occur in every
    delivery of the file, equally often.
    """
    rows = _lines(spark, tables_dir).select("file_name", "arrived_at", "line_no", "line")
    per_file = rows.groupBy("file_name").agg(
        F.count_distinct("arrived_at").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    ).where(F.col("n_deliveries") >= 2)
    # One row per redelivered file, used three times below: computed once.
    paths.shared_dir(spark)
    per_file = per_file.checkpoint(eager=True)
    redelivered = rows.join(_keys(per_file.select("file_name")), "file_name", "left_semi")
    mult = redelivered.groupBy("file_name", "arrived_at", "line_no", "line").agg(F.count(F.lit(1)).alias("m"))
    per_line = mult.groupBy("file_name", "line_no", "line").agg(
        F.count(F.lit(1)).alias("n_in"), F.min("m").alias("lo"), F.max("m").alias("hi")
    )
    checked = per_line.join(per_file.select("file_name", "n_deliveries"), "file_name").groupBy("file_name").agg(
        F.bool_and((F.col("n_in") == F.col("n_deliveries")) & (F.col("lo") == F.col("hi"))).alias("same_content")
    )
    return per_file.join(checked, "file_name").select(
        "file_name",
        F.col("n_deliveries").cast("long"),
        F.col("n_rows").cast("long"),
        "first_arrived_at",
        "last_arrived_at",
        "same_content",
    )


def _normalized(features):
    # -0.0 + 0.0 is 0.0, so numerically equal points compare and hash equal.
    return F.transform(features, lambda x: x + F.lit(0.0))


def distinct_feature_vectors(spark: SparkSession, tables_dir: str, choices=("4", "5", "5,6")) -> DataFrame:
    """For each feature choice, usable lines and distinct points among them, in one scan."""
    f = split_line("line")
    structs = []
    for choice in choices:
        positions = [int(p) for p in choice.split(",")]
        parsed = ParsedFields(f, positions)
        ok = parsed.usable
        structs.append(F.struct(F.lit(choice).alias("positions"), F.when(ok, _normalized(parsed.features())).alias("v")))
    per_line = _lines(spark, tables_dir).select(F.inline(F.array(*structs))).where(F.col("v").isNotNull())
    counts = per_line.groupBy("positions").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("v").alias("d"))
    every = spark.createDataFrame([(c,) for c in choices], "positions string")
    zero = F.lit(0).cast("long")
    return every.join(counts, "positions", "left").select("positions", F.coalesce("n", zero).alias("n_usable"), F.coalesce("d", zero).alias("n_distinct"))


def approx_distinct_points_per_country(spark: SparkSession, tables_dir: str, positions=(5, 6)) -> DataFrame:
    """Per country, an estimate of distinct usable points (HyperLogLog++).

    Countries whose estimate is below ``EXACT_BELOW`` are counted exactly in a
    second, small aggregation, so small counts are exact.
    """
    pts = usable_points(_lines(spark, tables_dir).select("line"), list(positions), strict=False).select(
        F.get(split_line("line"), 0).alias("country"), _normalized(F.col("features")).alias("v")
    )
    est = pts.groupBy("country").agg(F.approx_count_distinct(F.xxhash64("v"), APPROX_RSD).alias("est"))
    # One row per country: checkpointed so the sketch pass runs once for both uses.
    paths.shared_dir(spark)
    est = est.checkpoint(eager=True)
    small = est.where(F.col("est") < EXACT_BELOW).select("country")
    exact = pts.join(_keys(small), "country", "left_semi").groupBy("country").agg(
        F.count_distinct("v").alias("exact")
    )
    return est.join(exact, "country", "left").select(
        "country", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("approx_distinct")
    )
