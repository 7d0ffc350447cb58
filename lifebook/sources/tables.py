"""Publishing tables under a name so that readers never see a half-written one.

Each write goes to a new run folder `<root>/<name>/run=<id>`; only when it is complete is a
small commit marker added under `<root>/<name>/_commits/`.  Readers resolve the newest
marker.  A run that stops part way leaves an unmarked folder that nobody reads, and a rerun
publishes the same contents again.  Nothing earlier is deleted: old run folders stay until
an operator's retention policy removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def new_run_id() -> str:
    """Sortable, unique run id: UTC time then a random suffix."""
    seconds, nanos = divmod(time.time_ns(), 1_000_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}{nanos:09d}-{uuid.uuid4().hex[:8]}"


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, final, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + uuid.uuid4().hex[:8])
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not commit {path}")


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
            run_id: str | None = None) -> str:
    """Write `df` as a new version of table `name` under `root` and commit it; returns its folder."""
    run_id = run_id or new_run_id()
    data = f"{root.rstrip('/')}/{name}/run={run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(data)
    _write_marker(df.sparkSession, f"{root.rstrip('/')}/{name}/{_COMMITS}/{run_id}", data)
    return data


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a single file, on whatever storage it names."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at `path`, on whatever storage it names."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def committed_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """Run ids committed for `name`, oldest first."""
    fs, commits, _ = _fs(spark, f"{root.rstrip('/')}/{name}/{_COMMITS}")
    if not fs.exists(commits):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(commits))
    return sorted(n for n in names if ".tmp-" not in n)


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed version of `name`, or None if there is none."""
    runs = committed_runs(spark, root, name)
    return f"{root.rstrip('/')}/{name}/run={runs[-1]}" if runs else None


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """The newest committed version of table `name` (with `schema` if given)."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed table {name!r} under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
