"""File-system helpers for outputs: run folders, overlap checks, versioned folders.

Paths go through Hadoop's ``FileSystem`` so they work the same on a local
disk, HDFS or an object store.  Scratch output goes under the shared folder
named by the session's ``spark.checkpoint.dir``, never a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualify(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file, in place of an earlier one of that name."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(data)
    finally:
        out.close()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jd = spark.sparkContext.getCheckpointDir()
        d = jd if jd else None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/centrum/{job}/{uuid.uuid4().hex}"


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path equals or lies inside the other."""
    qa, qb = qualify(spark, a) + "/", qualify(spark, b) + "/"
    return qa.startswith(qb) or qb.startswith(qa)


def latest_numbered(spark: SparkSession, folder: str, prefix: str, before: int | None = None) -> int | None:
    """Largest n among complete sub-folders ``<prefix><n>`` (with ``_SUCCESS``), optionally below ``before``."""
    if not exists(spark, folder):
        return None
    fs, p = _fs_and_path(spark, folder)
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit() and fs.exists(st.getPath().suffix("/_SUCCESS")):
            n = int(name[len(prefix):])
            if before is None or n < before:
                found.append(n)
    return max(found) if found else None


def replace_together(spark: SparkSession, new: dict[str, str], mark: str) -> None:
    """Give each finished folder in ``new`` its target's name; all of them, or none.

    What a target held before is kept beside it as ``<target>-replaced-<mark>``.
    """
    steps = []
    for folder, target in new.items():
        if exists(spark, target):
            steps.append((target, f"{target}-replaced-{mark}"))
        steps.append((folder, target))
    done = []
    try:
        for source, target in steps:
            _rename(spark, source, target)
            done.append((target, source))
    except Exception:
        for source, target in reversed(done):
            _rename(spark, source, target)
        raise


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _fs_and_path(spark, source)
    if not fs.rename(path, _fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")
