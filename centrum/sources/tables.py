"""Access to the input tables, each stored as ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from centrum.sources import paths


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


#: Spark's setting for removing the shuffle files of a query at its end; otherwise they stay until the driver collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save_step(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read again; only this table stays on disk, not what was shuffled to make it."""
    conf = rows.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(CLEAN_UP, before)
    return rows.sparkSession.read.parquet(path)


def save_small(spark: SparkSession, table: pa.Table, path: str) -> None:
    """Write a table that the driver holds, such as a model, to the folder ``path`` without a Spark job."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    paths.write_bytes(spark, f"{path}/part-00000.parquet", sink.getvalue().to_pybytes())
    paths.write_bytes(spark, f"{path}/_SUCCESS", b"")
