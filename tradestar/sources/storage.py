"""Where stored tables live, and how a set of tables is published whole.

Stored results go under one shared root folder, taken from the session:
``spark.tradestar.storage.dir`` if set, else ``spark.checkpoint.dir`` (the shared folder a
cluster names for lineage cuts), else the SQL warehouse folder.  Nothing is written to a
machine-local temporary folder.

A *versioned set* is a folder of versions ``v<millis>-<random>``.  A writer fills a new
version and writes its ``_manifest`` last; a version without a committed manifest is
invisible to readers.  Readers take the newest committed version, so they see a set whole
or not at all, and a writer never touches a version it did not create.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

STORAGE_CONF = "spark.tradestar.storage.dir"
#: A task writes to this many folders of a partitioned table at once; only for more it sorts its rows.
OPEN_FOLDERS = 8
_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def storage_root(spark: SparkSession) -> str:
    """The shared folder under which this package stores tables."""
    for key in (STORAGE_CONF, "spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + "/tradestar"
    raise RuntimeError("no storage folder: set spark.tradestar.storage.dir or spark.checkpoint.dir")


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """The folder holding everything derived from one source folder."""
    norm = source_dir.rstrip("/")
    tag = hashlib.sha1(norm.encode()).hexdigest()[:10]
    base = os.path.basename(norm) or "root"
    return f"{storage_root(spark)}/{base}-{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging, never inputs)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def inputs_digest(spark: SparkSession, paths: list[str], format_version: int) -> str:
    """Digest of some input tables' state and of the format of what is made from them.

    A table's state is its size, number of files and modification time: one summary call
    per table, however many files it has.  A replaced file is noticed by its size or by the
    time of the table's own folder.  Raise a stored set's format version when its code
    gives another result.
    """
    state: list = [format_version]
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            state.append([path, summary.getLength(), summary.getFileCount(),
                          fs.getFileStatus(p).getModificationTime()])
    return hashlib.sha1(json.dumps(state).encode()).hexdigest()[:16]


def new_version(base: str) -> str:
    """Path of a fresh, uncommitted version folder under ``base``."""
    return f"{base.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_manifest(spark: SparkSession, folder: str, values: dict[str, str | int]) -> None:
    """Write one row of plain values as the manifest of ``folder``, without starting Python workers."""
    row = spark.range(0, 1, 1, 1).select(*[F.lit(value).alias(name) for name, value in values.items()])
    row.write.mode("errorifexists").json(folder + "/_manifest")


def commit_version(spark: SparkSession, version: str, fingerprint: str, payload: dict) -> None:
    """Write the manifest that makes ``version`` visible.  It is the last write."""
    write_manifest(spark, version, {"version": version.rsplit("/", 1)[-1], "fingerprint": fingerprint,
                                    "payload": json.dumps(payload, sort_keys=True)})


def latest_version(spark: SparkSession, base: str, fingerprint: str | None = None):
    """(path, payload) of the newest committed version, optionally with a fingerprint."""
    try:
        manifests = spark.read.schema(
            "version string, fingerprint string, payload string"
        ).json(f"{base.rstrip('/')}/v*/_manifest")
    except AnalysisException:
        return None
    if fingerprint is not None:
        manifests = manifests.filter(manifests.fingerprint == fingerprint)
    best = manifests.orderBy(manifests.version.desc()).limit(1).collect()
    if not best:
        return None
    return f"{base.rstrip('/')}/{best[0].version}", json.loads(best[0].payload)


def manifest(spark: SparkSession, version: str) -> dict:
    """The payload of a committed version's manifest."""
    return json.loads(spark.read.schema("payload string").json(version + "/_manifest").first().payload)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table into a folder that must not exist yet."""
    w = df.write.mode("errorifexists")
    if not partition_by:
        w.parquet(path)
        return
    conf = df.sparkSession.conf
    before = conf.get(_WRITERS_CONF)
    conf.set(_WRITERS_CONF, str(OPEN_FOLDERS))
    try:
        w.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(_WRITERS_CONF, before)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)
