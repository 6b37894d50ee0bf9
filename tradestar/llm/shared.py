"""Storage and word splitting that the corpus operators share."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but blanks and the control characters tab to carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    A local session that names neither gets a temporary folder; a cluster must name one.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return spark.sparkContext.getCheckpointDir()


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table of a source folder.

    Python workers on this machine import the package from where this process found it;
    other machines need it installed or shipped with ``--py-files``.
    """
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", home)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


@contextmanager
def _shuffles_removed_after_use(spark: SparkSession):
    """Let Spark delete a query's shuffle files once its result is stored."""
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Later steps read the files, so a lost executor costs only its running tasks and values
    made once (row ids, samples) stay the same.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with _shuffles_removed_after_use(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; NULL has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), lambda w: w != "")


def fixed_sample(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` distinct ids of a one-column table: those with the smallest hash.

    The sample has a fixed bound, so it may be broadcast, and it doesn't change between runs.
    """
    name = ids.columns[0]
    return ids.where(F.col(name).isNotNull()).distinct().orderBy(F.xxhash64(name), name).limit(rows)
