"""Writes into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import any_true


class BatchDoesNotFit(Exception):
    """A batch holds a value that the stored column type cannot hold."""


def append_rows(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Append ``batch`` to the stored table at ``path``, keeping its rows untouched.

    Columns are matched by name and cast to the stored types.  A batch holding a value
    that the stored type would change or lose (2.9 as an integer, 1.239 with two decimals)
    raises ``BatchDoesNotFit`` before anything is written.
    """
    stored = spark.read.parquet(path).schema
    missing = [f.name for f in stored if f.name not in batch.columns]
    if missing:
        raise BatchDoesNotFit(f"batch lacks columns {missing}")
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in stored}
    changed = any_true([~typed[f.name].try_cast(batch.schema[f.name].dataType).eqNullSafe(F.col(f.name))
                        for f in stored if f.dataType != batch.schema[f.name].dataType] + [F.lit(False)])
    if not batch.filter(changed).isEmpty():
        raise BatchDoesNotFit(f"batch has values that do not fit the table at {path}")
    batch.select(*[value.alias(name) for name, value in typed.items()]).write.mode("append").parquet(path)
