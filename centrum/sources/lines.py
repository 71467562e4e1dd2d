"""Raw delimited text files as a DataFrame of lines.

``spark.read.text`` keeps every line byte for byte (no CSV quoting rules), so
the raw line can be written back with its label appended.  Directories,
globs and compressed files are read as Spark reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``: column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
