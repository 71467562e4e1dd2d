"""Validation of user-uploaded lines: clean points pass on, the rest is quarantined.

Uploads are unvalidated, so a bad line never fails the job: every line gets
a status, ``usable`` lines go to the clean table with their point and all
others go to a quarantine table with their status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.numbers import ParsedFields, split_line
from centrum.operators.assign import assign_clusters
from centrum.plans.common import COORDINATES
from centrum.sources import paths
from centrum.sources.models import load_centroid_set
from centrum.sources.tables import read_table

STATUS_SCHEMA = "upload_line_id bigint, status string, features array<double>"


def upload_status(line: Column, positions: Sequence[int]) -> tuple[Column, Column]:
    """(status, features): 'malformed' when a selected field is non-numeric text,
    else 'usable' when all are finite numbers, else 'incomplete'."""
    parsed = ParsedFields(split_line(line), positions)
    status = (
        F.when(parsed.usable, F.lit("usable"))
        .when(parsed.any_malformed, F.lit("malformed"))
        .otherwise(F.lit("incomplete"))
    )
    return status, F.when(status == F.lit("usable"), parsed.features())


def classify_uploads(lines: DataFrame, positions: Sequence[int] = COORDINATES) -> DataFrame:
    status, features = upload_status(F.col("line"), positions)
    return lines.select("upload_line_id", status.alias("status"), features.alias("features"))


def quarantine_upload_lines(
    spark: SparkSession,
    tables_dir: str,
    clean_path: str | None = None,
    quarantine_path: str | None = None,
    positions: Sequence[int] = COORDINATES,
) -> DataFrame:
    """Write usable lines to the clean table and the rest, with status, to quarantine.

    Returns every line's ``upload_line_id, status, features`` as written.
    """
    run = paths.new_run_dir(spark, "quarantine_upload_lines")
    clean_path = clean_path or f"{run}/clean"
    quarantine_path = quarantine_path or f"{run}/quarantine"
    classified = classify_uploads(read_table(spark, tables_dir, "upload_lines").select("upload_line_id", "line"), positions)
    classified.where(F.col("status") == "usable").write.mode("overwrite").parquet(clean_path)
    classified.where(F.col("status") != "usable").write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(STATUS_SCHEMA).parquet(clean_path).unionByName(
        spark.read.schema(STATUS_SCHEMA).parquet(quarantine_path)
    )


def label_upload_lines_with_model(
    spark: SparkSession,
    tables_dir: str,
    model_set: str = "coordinates_k8_saved",
    quarantine_path: str | None = None,
    positions: Sequence[int] = COORDINATES,
) -> DataFrame:
    """Nearest centroid for usable uploaded lines; unusable ones go to quarantine with their status."""
    model = load_centroid_set(spark, tables_dir, model_set, dim=len(positions))
    classified = classify_uploads(read_table(spark, tables_dir, "upload_lines").select("upload_line_id", "line"), positions)
    quarantine_path = quarantine_path or f"{paths.new_run_dir(spark, 'label_upload_lines_with_model')}/quarantine"
    classified.where(F.col("status") != "usable").select("upload_line_id", "status").write.mode("overwrite").parquet(
        quarantine_path
    )
    usable = classified.where(F.col("status") == "usable")
    return assign_clusters(usable, model).select("upload_line_id", "cluster")
