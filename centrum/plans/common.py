"""Shared inputs of the jobs: usable city-line points and typed vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from centrum.operators.features import usable_points, usable_vectors
from centrum.sources.tables import read_table

COORDINATES = (5, 6)
VECTOR_DIM = 8


def city_points(
    spark: SparkSession, tables_dir: str, positions: Sequence[int] = COORDINATES, strict: bool = True
) -> DataFrame:
    """Usable city lines with their ``features`` for ``positions``."""
    return usable_points(read_table(spark, tables_dir, "city_lines"), positions, strict=strict)


def vector_points(spark: SparkSession, tables_dir: str, dim: int = VECTOR_DIM) -> DataFrame:
    """Usable rows of point_vectors (non-null, ``dim`` finite elements)."""
    return usable_vectors(read_table(spark, tables_dir, "point_vectors"), dim)
