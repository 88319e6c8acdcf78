"""Small file-system helpers over Hadoop's FileSystem, so paths may be on any
store the cluster mounts (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def make_folder(spark: SparkSession, path: str) -> None:
    """Make ``path`` and the folders above it, where missing."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (it left ``_SUCCESS``)."""
    return exists(spark, f"{path}/_SUCCESS")


def numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers N of committed folders ``<prefix>=N`` under ``path``."""
    out = []
    for name in subdirs(spark, path):
        if name.startswith(prefix + "=") and committed(spark, f"{path}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def move_files(spark: SparkSession, src_folder: str, dst_folder: str, suffix: str = ".parquet") -> int:
    """Move the data files (``*suffix``) of ``src_folder`` into ``dst_folder``
    under fresh names; returns how many were moved. Only file metadata is
    touched, so this is cheap on any store that renames atomically."""
    import uuid
    fs, src = _fs(spark, src_folder)
    jvm = spark.sparkContext._jvm
    dst = jvm.org.apache.hadoop.fs.Path(dst_folder)
    fs.mkdirs(dst)
    moved = 0
    for status in fs.listStatus(src):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            target = jvm.org.apache.hadoop.fs.Path(dst, f"part-{uuid.uuid4().hex}{suffix}")
            if not fs.rename(status.getPath(), target):
                raise OSError(f"could not move {status.getPath()} to {target}")
            moved += 1
    return moved


def write_batch(df, path: str, fmt: str = "parquet", options: dict | None = None) -> bool:
    """Write one micro-batch's output to ``path`` exactly once.

    A batch's output is deterministic (a replayed batch reads the same
    offsets), so when ``path`` already holds a committed write (``_SUCCESS``)
    the replay is skipped and the folder stays as it is. Otherwise the folder
    is written; any earlier content there can only be the uncommitted remains
    of a failed attempt at this same batch, which the write replaces.
    Returns whether it wrote.
    """
    spark = df.sparkSession
    if committed(spark, path):
        return False
    df.write.options(**(options or {})).mode("overwrite").format(fmt).save(path)
    return True
