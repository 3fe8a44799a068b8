"""Small file-system checks through Hadoop's FileSystem API.

These work on any storage Spark can write to (HDFS, object stores, local
disk), unlike Python's ``os`` module, which only sees the driver's disk.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def fingerprint(spark: SparkSession, files: list[str]) -> str:
    """A digest of the files' names, sizes and times, which changes when one of them does."""
    digest = hashlib.sha256()
    for name in sorted(files):
        fs, hpath = _fs_and_path(spark, name)
        status = fs.getFileStatus(hpath)
        digest.update(f"{name} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """The files that a Spark write left in ``folder``, in the order of their partitions."""
    fs, hpath = _fs_and_path(spark, folder)
    names = [f.getPath().toString() for f in fs.listStatus(hpath)]
    return sorted(n for n in names if n.rpartition("/")[2].startswith("part-"))


def join_files(spark: SparkSession, parts: list[str], target: str) -> None:
    """Write the bytes of ``parts``, one after the other, to the new file ``target``.

    They are copied as a stream in small pieces, so memory doesn't grow with
    the files. The file appears under its name only when it is complete.
    """
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs_and_path(spark, target)
    unfinished = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f"_{hpath.getName()}.joining")
    out = fs.create(unfinished, True)
    try:
        for part in parts:
            source, path = _fs_and_path(spark, part)
            stream = source.open(path)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    if not fs.rename(unfinished, hpath):
        raise OSError(f"could not name the joined file {target}")
