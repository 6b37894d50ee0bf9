"""Exact deduplication with an extendible-hash index on shared files.

Every document becomes an index entry under the 64-bit hash of its text.  A directory maps
hash prefixes to buckets: it starts with one bucket, and whenever a bucket holds more text
than it may, the bucket is split by one more bit, doubling the directory when needed.  A
bucket is therefore a range of hash values.  Owner tasks read whole buckets in hash order,
chain texts whose hashes collide and compare their bytes.

Copies are collapsed within each batch before the shuffle, so a text that a third of all
documents share reaches its owner once per batch instead of once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradestar.llm.shared import stored

#: The directory has at most 2**18 entries, whatever the size of the corpus.
MAX_DEPTH = 18
BUCKET_CHARS = 16_000_000


def split_directory(load: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each directory entry.

    ``load[p]`` is the number of characters under the hash prefix ``p``; its length is the
    largest directory size, a power of two.  A bucket is named by its first prefix.
    """
    finest = len(load)
    sums = np.concatenate([[0], np.cumsum(load)])
    size, buckets = 1, [(0, 1)]  # (slot, slots at its depth): the range slot/slots .. (slot+1)/slots
    final = []
    while buckets:
        slot, slots = buckets.pop()
        low, high = slot * finest // slots, (slot + 1) * finest // slots
        if sums[high] - sums[low] > capacity and slots < finest:
            size = max(size, 2 * slots)
            buckets += [(2 * slot, 2 * slots), (2 * slot + 1, 2 * slots)]
        else:
            final.append((slot, slots))
    directory = np.zeros(size, dtype=np.int64)
    for slot, slots in final:
        low, high = slot * size // slots, (slot + 1) * size // slots
        directory[low:high] = slot * finest // slots
    return directory


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows and keep the text only on one row, the largest id, of equal texts in a batch."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        texts, ids = batch.column("text").to_pylist(), batch.column("id").to_pylist()
        first: dict[str, int] = {}
        copies = [0] * len(texts)
        for i in sorted(range(len(texts)), key=lambda i: (ids[i] is not None, ids[i] or 0, i), reverse=True):
            copies[first.setdefault(texts[i] or "", i)] += 1
        slots = np.fromiter((first[t or ""] for t in texts), np.int64, len(texts))
        rows = np.arange(len(texts), dtype=np.int64)
        kept = pc.if_else(pa.array(slots == rows), batch.column("text"), pa.scalar(None, pa.string()))
        columns = dict(zip(batch.schema.names, batch.columns)) | {
            "text": kept, "row": pa.array(rows + row), "slot": pa.array(slots + row), "copies": pa.array(copies, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)
        row += len(texts)


def _entries(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The stored index entries, one per document, with their other columns in ``doc``."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rest = [docs[c] for c in docs.columns if c != text_col] or [F.lit(0).alias("none")]
    df = docs.select(F.struct(*rest).alias("doc"), docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"),
                     F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    schema = StructType(df.schema.fields + [StructField(c, LongType()) for c in ("row", "slot", "copies")])
    return stored(df.mapInArrow(_collapse_batches, schema), "hash-index")


def _owned(entries: DataFrame, bucket_chars: int) -> DataFrame:
    """The entries that carry a text, dealt to owner tasks by bucket, in order of hash and falling id."""
    slots = entries.where("row = slot").withColumn("prefix", F.shiftrightunsigned("key", 64 - MAX_DEPTH))
    loads = slots.groupBy("prefix").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).alias("n")).collect()
    load = np.zeros(1 << MAX_DEPTH, dtype=np.int64)
    for prefix, n in loads:
        load[prefix] = n
    directory = split_directory(load, bucket_chars)
    depth = len(directory).bit_length() - 1
    places = entries.sparkSession.createDataFrame([(i, int(b)) for i, b in enumerate(directory)], "place long, bucket long")
    place = F.shiftright("prefix", MAX_DEPTH - depth)
    return (slots.withColumn("place", place).join(F.broadcast(places), "place").drop("place", "prefix")
            .repartition("bucket").sortWithinPartitions("bucket", "key", F.desc_nulls_last("id"), F.desc("row")))


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Each batch with, for each entry, the row of the first entry of the same text.

    Only the distinct texts of the current hash are held: the chain that collisions form.
    """
    key, chain = None, {}
    for batch in batches:
        firsts = []
        for k, text, row in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), batch.column("row").to_pylist()):
            if k != key:
                key, chain = k, {}
            firsts.append(chain.setdefault(text or "", row))
        yield batch, firsts


def _link_owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, firsts in _chained(batches):
        yield pa.RecordBatch.from_pydict({"slot": batch.column("row"), "keep_row": pa.array(firsts, pa.int64()), "copies": batch.column("copies"), "id": batch.column("id")})


def _keep_owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, firsts in _chained(batches):
        yield batch.select(["doc", "text"]).filter(pc.equal(batch.column("row"), pa.array(firsts, pa.int64())))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their bytes are; NULL counts as empty.  The largest id of a group
    stays, NULL ids come last, and of rows that share the largest id exactly one is kept.
    """
    entries = _entries(docs.select(id_col, text_col), id_col, text_col)
    links = stored(_owned(entries, bucket_chars).select("key", "text", "row", "copies", "id")
                   .mapInArrow(_link_owned, "slot long, keep_row long, copies long, id long"), "hash-links")
    groups = links.groupBy("keep_row").agg(F.sum("copies").alias("group_size"), F.max("id").alias("keep_id"))
    # The links hold a popular text once per batch, so they meet the groups before the documents do.
    links = links.select("slot", "keep_row").join(groups, "keep_row")
    return (entries.select("id", "row", "slot", "text_sha256").join(links, "slot")
            .select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """The documents that :func:`duplicate_groups` keeps, with all their columns."""
    entries = _entries(docs, id_col, text_col)
    kept = _owned(entries, bucket_chars).select("key", "text", "row", "doc")
    kept = kept.mapInArrow(_keep_owned, StructType([entries.schema["doc"], entries.schema["text"]]))
    return kept.select(*(F.col("text") if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns)).toDF(*docs.columns)
