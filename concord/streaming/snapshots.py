"""Versioned snapshot folders written from ``foreachBatch``.

A micro-batch writes its result to ``<root>/v=<batch_id>`` (overwriting that
folder only), so a replayed batch rewrites the same version and changes
nothing.  Readers take the highest version.  Folder listing goes through the
Hadoop file system of the session, so it works on any shared store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions under ``root`` (folders ``v=N`` holding ``_SUCCESS``)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def newest_version(spark: SparkSession, root: str) -> int:
    """The newest committed version; -1 if there is none. Looks into no older folders."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return -1
    names = sorted((st.getPath().getName() for st in fs.listStatus(p)), reverse=True)
    found = (int(n[2:]) for n in names if n.startswith("v=") and path_exists(spark, f"{root}/{n}/_SUCCESS"))
    return next(found, -1)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version, or an empty frame of ``schema`` when none exists."""
    vs = versions(spark, root)
    if not vs:
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(root, vs[-1]))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
