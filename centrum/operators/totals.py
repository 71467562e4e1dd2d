"""Running totals of all deliveries per grid cell: enough to fit a model again without the old lines.

Totals add up, so a new delivery needs only its own lines and the totals kept
so far.  Fitting cells instead of lines moves every line to the mean of its
cell, which is at most a cell's diagonal away; the root of the mean squared
distance to the nearest centroid changes by no more than that, for any model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources import paths

#: Cells per degree along each axis.
FINENESS = 4
DELIVERY = ["file_name", "arrived_at"]
SCHEMA = "file_name string, arrived_at timestamp, cx long, cy long, n long, x double, y double"


def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The latest complete totals: one row per cell, and one without a cell per delivery that they contain."""
    last = paths.latest_numbered(spark, totals_dir, "v=")
    return spark.createDataFrame([], SCHEMA) if last is None else spark.read.schema(SCHEMA).parquet(f"{totals_dir}/v={last}")


def add_deliveries(spark: SparkSession, points: DataFrame, totals_dir: str) -> None:
    """Add ``points`` (file_name, arrived_at, features) to the totals kept in ``totals_dir``.

    Deliveries that the totals contain already are left out, so an interrupted
    job can simply run again.  Each call writes a new version; the one before
    stays until the new one is complete, and is what a repeated call starts from.
    """
    kept = read_totals(spark, totals_dir)
    known = kept.filter("cx IS NULL").select(*DELIVERY)
    x, y = (F.get("features", i) for i in range(2))
    new = points.join(known, DELIVERY, "left_anti").select(*DELIVERY, x.alias("x"), y.alias("y"))
    cells = new.select(F.floor(FINENESS * F.col("x")).alias("cx"), F.floor(FINENESS * F.col("y")).alias("cy"), F.lit(1).cast("long").alias("n"), "x", "y")
    cells = cells.unionByName(kept.filter("cx IS NOT NULL").select("cx", "cy", "n", "x", "y"))
    totals = cells.groupBy("cx", "cy").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y")])
    version = (paths.latest_numbered(spark, totals_dir, "v=") or 0) + 1
    ledger = known.unionByName(new.select(*DELIVERY).distinct())
    ledger.unionByName(totals, allowMissingColumns=True).write.mode("overwrite").parquet(f"{totals_dir}/v={version}")


def cell_points(totals: DataFrame) -> DataFrame:
    """One point per cell: the mean of its lines (``features``), weighing their number ``n``."""
    return totals.filter("cx IS NOT NULL").select(F.array(F.col("x") / F.col("n"), F.col("y") / F.col("n")).alias("features"), "n")
