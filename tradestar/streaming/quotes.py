"""Streaming daily quotes: provider responses upserted by date and currency pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.fx import parsed_quotes, quote_order
from ..sources.specs import QUOTE_TYPE, SOURCE_SPECS
from . import batches
from .inputs import progress_folder, table_files
from .trades import _stream_root

QUOTES_SCHEMA = "quote_date date, from_code string, to_code string, rate decimal(18,8)"


def stream_fx_quotes(spark: SparkSession, source_dir: str, stream_folder=None,
                     file_glob: str = "*", files_per_batch: int = 1,
                     root: str | None = None) -> DataFrame:
    """Keep the daily quote table current while provider responses stream in.

    A streaming aggregation keeps, per (quote_date, from_code, to_code), the quote of the
    latest fetch (equal fetch time: the larger rate) in the state store, whatever order
    corrections and backfills arrive in.  Each micro-batch stores the whole table (it is
    bounded by days times currency pairs) as a new committed version.
    """
    if stream_folder is None:
        stream_folder, file_glob = table_files(spark, source_dir, "fx_responses")
    root = root or _stream_root(spark, source_dir, "fx_quotes", [])
    root = progress_folder(spark, root, stream_folder, file_glob)
    stream = (spark.readStream.schema(SOURCE_SPECS["fx_responses"].schema)
              .option("pathGlobFilter", file_glob).option("maxFilesPerTrigger", files_per_batch)
              .parquet(stream_folder))
    best = (parsed_quotes(stream).groupBy("quote_date", "from_code", "to_code")
            .agg(F.max_by("rate", quote_order()).alias("rate")))
    table = root + "/quotes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(spark, table, batch_id,
                            batch.select("quote_date", "from_code", "to_code",
                                         F.col("rate").cast(QUOTE_TYPE).alias("rate")))

    query = (best.writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", root + "/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return batches.latest_snapshot(spark, table, QUOTES_SCHEMA)
