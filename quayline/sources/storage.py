"""Atomic, restartable table outputs on any Hadoop-compatible file system.

Jobs write each output table once per *input fingerprint*: the table goes to a fresh
staging folder, and is renamed into ``<root>/<name>/<fingerprint>`` only when Spark
has committed every file. A stopped run leaves at most an unused staging folder; a
rerun with the same inputs finds the committed version and writes nothing; new inputs
give a new fingerprint.

``<root>/<name>`` is also the fixed place of the table for readers who don't know its
inputs: publishing a version adds an empty file to the folder ``_published`` there, named
by its number and fingerprint, and the highest number is the current version. A file
appears at once or not at all, so readers go from one complete version to the next.
Nothing that an earlier run wrote is deleted.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "quayline.workspace"
SUCCESS = "_SUCCESS"
PUBLISHED = "_published"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def workspace(spark: SparkSession) -> str:
    """Shared folder for outputs and lineage cuts.

    Taken from ``quayline.workspace`` if set, else from the session's checkpoint folder
    (``spark.checkpoint.dir``). Only a local-mode session without either gets a private
    temporary folder, which is then also made its checkpoint folder.
    """
    conf = spark.conf.get(WORKSPACE_CONF, None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or quayline.workspace) to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="quayline-")
    sc.setCheckpointDir(folder)
    spark.conf.set(WORKSPACE_CONF, folder)
    return folder


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, paths, params=None) -> str:
    """Hash of the listed input files (name, size, modification time) and job parameters."""
    entries = []
    for path in sorted(paths):
        fs, p = _jvm_path(spark, path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append([st.getPath().toString(), st.getLen(), st.getModificationTime()])
    blob = json.dumps([sorted(entries), params], sort_keys=True, default=str)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


def committed_path(root: str, name: str, fingerprint: str) -> str:
    return f"{root.rstrip('/')}/{name}/{fingerprint}"


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{SUCCESS}")


def commit_table(
    spark: SparkSession,
    df: DataFrame | Callable[[], DataFrame],
    root: str,
    name: str,
    fingerprint: str,
    fmt: str = "parquet",
    partition_by=None,
    options=None,
) -> str:
    """Write ``df`` as table ``name`` for ``fingerprint`` unless that version is already committed.

    Returns the committed folder. The write goes to a staging folder unique to this call
    and is published with a single rename, so readers never see a partial table. ``df``
    may be a function building the DataFrame, so nothing is planned for a committed table.
    """
    final = committed_path(root, name, fingerprint)
    if is_committed(spark, final):
        return final
    if callable(df):
        df = df()
    staging = f"{root.rstrip('/')}/{name}/_staging-{fingerprint}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(staging)
    fs, src = _jvm_path(spark, staging)
    _, dst = _jvm_path(spark, final)
    if not fs.rename(src, dst) and not is_committed(spark, final):
        raise RuntimeError(f"could not publish {staging} as {final}")
    return final


def read_committed(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, options=None):
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def published_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of the versions published for table ``name``, the current one last."""
    fs, p = _jvm_path(spark, f"{root.rstrip('/')}/{name}/{PUBLISHED}")
    names = sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []
    return [committed_path(root, name, marker.split("-", 1)[1]) for marker in names]


def publish(spark: SparkSession, root: str, name: str, fingerprint: str) -> None:
    """Make a committed version the current one; nothing happens if it is already."""
    path = committed_path(root, name, fingerprint)
    if not is_committed(spark, path):
        raise ValueError(f"{path} is no complete table")
    earlier = published_versions(spark, root, name)
    if earlier and earlier[-1] == path:
        return
    fs, marker = _jvm_path(spark, f"{root.rstrip('/')}/{name}/{PUBLISHED}/{len(earlier) + 1:08d}-{fingerprint}")
    fs.create(marker, False).close()


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema=None, options=None) -> DataFrame:
    """The current version of table ``name``. It stays readable while later versions replace it."""
    versions = published_versions(spark, root, name)
    if not versions:
        raise ValueError(f"nothing is published as {name} under {root}")
    return read_committed(spark, versions[-1], fmt, schema, options)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared workspace and read back: computed once, and safe from lost executors."""
    path = f"{workspace(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
