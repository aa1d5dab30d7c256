"""Shared folders and file-system helpers.

Every intermediate table this library writes (staged rows for key
assignment, warehouse stores built by the named jobs) lives under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  That folder is
read from the session; a local session without one gets a fresh temporary
folder, which is only acceptable because local mode runs on one machine.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder that staged tables and stores are written under."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach before running loads on a cluster"
            )
        root = tempfile.mkdtemp(prefix="validtime-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared root for one run's intermediate data."""
    return f"{shared_root(spark)}/validtime/{purpose}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a folder in one step of the file system."""
    fs, p = _hadoop_path(spark, old)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"{old} could not be renamed to {new}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that this library created earlier in the same run."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (no Spark job), replacing an older one."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(p))
    return sorted(n for n in names if not n.startswith((".", "_")))


def set_file_times(spark: SparkSession, path: str, millis: int) -> None:
    """Set the modification time of every file of a folder."""
    fs, p = _hadoop_path(spark, path)
    for status in fs.listStatus(p):
        fs.setTimes(status.getPath(), millis, -1)


def glob_for(spark: SparkSession, path: str) -> str:
    """A glob that a file stream can watch: a file path matches just that file."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


@contextmanager
def session_option(spark: SparkSession, key: str, value: str):
    """Set a session option for the jobs run inside the block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


_EXCLUDED_RULES = "spark.sql.adaptive.optimizer.excludedRules"
_EMPTY_RELATION_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@contextmanager
def keep_observed_metrics(spark: SparkSession):
    """Run the block's jobs so that ``DataFrame.observe`` metrics are always reported.

    Adaptive execution drops the observed metrics of a plan that it replaces
    by an empty result at run time; that one rule is excluded in the block.
    """
    current = spark.conf.get(_EXCLUDED_RULES, "") or ""
    rules = [r for r in current.split(",") if r.strip()]
    if _EMPTY_RELATION_RULE not in rules:
        rules.append(_EMPTY_RELATION_RULE)
    with session_option(spark, _EXCLUDED_RULES, ",".join(rules)):
        yield
