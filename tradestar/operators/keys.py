"""Surrogate keys and dimension-key lookups.

``surrogate_key`` numbers the distinct values of a natural key 1..N in ascending order
without gaps, on any number of tasks.  A single global window would pull every row into
one task; instead the rows are range-partitioned and sorted by the key, written once to
shared storage, and each file's first number is the count of rows in the files before it
(files cover disjoint, ordered key ranges).  The number of a row is that offset plus its
position inside the file, which Parquet exposes as ``_metadata.row_index``.  Only the
per-file counts (one row per file) are combined in one place and sent back to the tasks, so
the sorted rows do not move again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import storage_root

#: Rows of a lookup that every executor may hold: a few hundred MB.
LOOKUP_ROWS = 4_000_000


def surrogate_key(df: DataFrame, key: str, sk_name: str | None = None,
                  staging: str | None = None, distinct: bool = False) -> DataFrame:
    """Add ``sk_name`` numbering the rows 1..N by ascending ``key``.

    The key must be unique and non-NULL among the rows (pass ``distinct=True`` to number
    the distinct values of a key column instead).  ``staging`` is a new folder in shared
    storage that holds the sorted rows; the result reads from it.
    """
    spark = df.sparkSession
    sk_name = sk_name or (key[:-3] + "_sk" if key.endswith("_id") else key + "_sk")
    if distinct:
        df = df.select(key).distinct()
    staging = staging or f"{storage_root(spark)}/work/sk-{uuid.uuid4().hex}"
    cols = df.columns
    ranged = df.orderBy(key).withColumn("_range", F.spark_partition_id())
    ranged.write.mode("errorifexists").parquet(staging)

    stored = (spark.read.schema(ranged.schema).parquet(staging)
              .select(*cols, "_range", F.col("_metadata.file_name").alias("_file"),
                      F.col("_metadata.row_index").alias("_pos")))
    per_file = stored.groupBy("_range", "_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per written file: the running total before it is its first number - 1.
    order = Window.orderBy("_range", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(order), F.lit(0))
                              .alias("_offset"))
    return (stored.join(F.broadcast(offsets), "_file")
            .select(*[F.col(c) for c in cols],
                    (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(sk_name)))


def small_surrogate_key(df: DataFrame, key: str, sk_name: str) -> DataFrame:
    """Number rows 1..N by ``key`` with one window, for tables bounded by definition.

    Use only for reference lists whose size does not grow with the data (transport
    modes, countries); the window runs in a single task.
    """
    return df.withColumn(sk_name, F.row_number().over(Window.orderBy(key)).cast("bigint"))


def lookup(keys: DataFrame, table: DataFrame, most_rows: int = LOOKUP_ROWS) -> DataFrame:
    """``keys``, a few numbers per row of ``table``, for a join with many more rows.

    Up to ``most_rows`` of them go to all executors, so the other side of the join stays where
    it is.  A larger lookup is left to Spark, which moves both sides unless it finds it small.
    """
    return F.broadcast(keys) if table.count() <= most_rows else keys


def dimension_key_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                         sk: str, role: str | None = None) -> DataFrame:
    """Swap ``fact_key`` for the dimension's surrogate key, named ``role`` (or ``sk``).

    Rows whose key is NULL or missing from the dimension are dropped.  The dimension key
    must be unique, so no fact row is multiplied.  The surrogate key takes the place of
    the natural key among the columns.
    """
    out_name = role or sk
    lookup = dim.select(F.col(dim_key).alias("_lk"), F.col(sk).alias("_sk"))
    joined = fact.join(lookup, fact[fact_key] == lookup["_lk"], "inner")
    cols = [F.col("_sk").alias(out_name) if c == fact_key else F.col(c)
            for c in fact.columns]
    return joined.select(*cols)
