"""JDBC access to the source database and to a mart database.

Reads are split by ranges of a numeric key over ``num_partitions`` tasks; the bounds only
decide the split, never which rows are read (rows below and above the bounds, and NULL
keys, go to the first and last splits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, query: str, properties: dict,
                    partition_column: str | None = None, num_partitions: int = 1) -> DataFrame:
    """Rows of ``query`` in the source database, read in parallel when a key is given.

    With ``partition_column`` the query runs as a derived table split into key ranges
    between the key's smallest and largest value, one task per range.
    """
    table = f"({query}) q"
    reader = spark.read.format("jdbc").option("url", url).options(**properties)
    if partition_column is None or num_partitions <= 1:
        return reader.option("dbtable", table).load()
    bounds = (reader.option("dbtable", f"(SELECT MIN({partition_column}) AS lo, "
                                       f"MAX({partition_column}) AS hi FROM {table}) b")
              .load().collect()[0])
    if bounds[0] is None:
        return reader.option("dbtable", table).load()
    return (reader.option("dbtable", table).option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0])).option("upperBound", str(int(bounds[1]) + 1))
            .option("numPartitions", str(num_partitions)).load())


def jdbc_append_sink(df: DataFrame, url: str, table: str, properties: dict,
                     batch_size: int = 10000) -> None:
    """Append rows to a table of the mart database, in batches of ``batch_size``."""
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**properties).save())
