"""File-system helpers that go through Hadoop's FileSystem API, so they work on any store Spark
reads (local disk, HDFS, object stores), plus the session's shared work folder.

Only metadata passes through here (folder listings, markers); rows always move through Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by a Spark job is complete once its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{folder.rstrip('/')}/{SUCCESS}")


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of folders matching a Hadoop glob pattern."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found if s.isDirectory())


def file_sizes(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, bytes) of the data files directly inside ``folder``."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = str(s.getPath().getName())
        if s.isFile() and not name.startswith(("_", ".")):
            out.append((str(s.getPath().toString()), int(s.getLen())))
    return out


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created itself (never a path taken from user input)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_path(spark, src)
    jvm = _jvm(spark)
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = _jvm(spark)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs write intermediate tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``), which
    a cluster points at storage every executor reaches. When the session names none, a folder
    under the SQL warehouse directory (also shared storage on a cluster) is used and registered
    as the checkpoint directory.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_keyflow_work"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return str(d).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/keyflow/{name}-{uuid.uuid4().hex[:12]}"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the sizes and modification times of input files.

    Jobs that build a table from inputs key the built table on it, so a rebuilt input is never
    served from a stale table.
    """
    import hashlib

    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs_path(spark, path)
        if fs.exists(p):
            s = fs.getFileStatus(p)
            h.update(f"{path}|{s.getLen()}|{s.getModificationTime()}|".encode())
        else:
            h.update(f"{path}|missing|".encode())
    return h.hexdigest()[:16]
