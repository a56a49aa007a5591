"""Reading the landed tables and writing managed tables.

Managed tables are plain parquet folders with one sub-folder per version
(``v00000001``, ``v00000002`` ...). A version is visible only once Spark's
job commit has written its ``_SUCCESS`` marker, so a reader never sees a half
written overwrite: a failed or killed job leaves an uncommitted folder that
readers skip and the next write supersedes. This gives atomic overwrite,
replace-on-refresh and restart-safe upserts on any Hadoop-compatible store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from diamondlake.session import checkpoint_root

VERSION_PREFIX = "v"
VERSION_DIGITS = 8


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# --------------------------------------------------------------------------
# Hadoop FileSystem access (works for local, HDFS and object stores)
# --------------------------------------------------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, progress notes), replacing it."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def landed_stream(spark: SparkSession, base_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one landed table, once per file, with its declared schema.

    A table stored as a folder is streamed as that folder; a table stored as
    one file is picked out of the landing folder by a file-name glob, so new
    files of other tables never enter this stream.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base_dir.rstrip("/"))


# --------------------------------------------------------------------------
# Work folders
# --------------------------------------------------------------------------

def work_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for tables a job derives from the landed tables in ``source_dir``.

    It sits under ``spark.checkpoint.dir`` and is keyed by the source folder,
    so two landing zones never share bronze tables or stream progress, while
    re-running a job over the same landing zone finds its earlier state.
    """
    fs, path = _fs_path(spark, source_dir)
    key = hashlib.sha1(fs.makeQualified(path).toString().encode("utf-8")).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "diamondlake", key, *parts])


# --------------------------------------------------------------------------
# Versioned managed tables
# --------------------------------------------------------------------------

def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    out = []
    for name in list_children(spark, path):
        if name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            n = int(name[1:])
            committed = path_exists(spark, f"{path}/{name}/_SUCCESS")
            out.append((n, committed))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    committed = [n for n, ok in _versions(spark, path) if ok]
    return committed[-1] if committed else None


def version_path(path: str, n: int) -> str:
    return f"{path}/{VERSION_PREFIX}{n:0{VERSION_DIGITS}d}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """Latest committed version of a managed table, or None if there is none."""
    n = current_version(spark, path)
    if n is None:
        return None
    return spark.read.parquet(version_path(path, n))


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    cluster_by: list[str] | None = None) -> str:
    """Replace a managed table atomically by committing a new version.

    ``cluster_by`` range-partitions and sorts the rows by those columns
    before writing, so parquet min/max statistics let later filters on them
    skip whole files and row groups.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    n = (versions[-1][0] + 1) if versions else 1
    target = version_path(path, n)
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to an append-only table (one folder, Spark commit protocol)."""
    df.write.mode("append").partitionBy(*partition_by or ()).parquet(path)
