"""Token sequences written in training order to shards of a fixed stride.

Documents are encoded and packed, each followed by a separator, into sequences of one length.
A keyed Feistel permutation gives every sequence its slot in the training order.  Shards hold
ranges of slots, so training reads them from front to back, and a slot's number alone tells
where to resume.

Every attempt of a task writes files of its own, and the manifest names those of the attempt
that counted.  A task that runs again therefore never damages what was written before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestar.llm.shared import shared_folder, stored
from tradestar.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
ROUNDS = 6
#: The shards are written in so many turns; only one turn's sequences are on the way between tasks at a time.
TURNS = 2


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The place of each number in a keyed permutation of 0 .. total - 1.

    The Feistel network permutes the next larger range of an even number of bits; numbers
    that leave 0 .. total - 1 walk on along their cycle until they are back in it.
    """
    half = max((max(total - 1, 1).bit_length() + 1) // 2, 1)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)
    found, out = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(out):
        value = found[out]
        left, right = value >> shift, value & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        found[out] = left << shift | right
        out = out[found[out] >= total]
    return found.astype(np.int64)


def _packed_sequences(spec: str, separator: int, kind: np.dtype, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec)
        tokens, ids, sizes = [], [], []

        def cut(last: bool) -> pa.RecordBatch:
            """Hand out all full sequences, at the end also the rest, and hold what is left."""
            nonlocal tokens, ids, sizes
            stream, ends = np.concatenate([np.empty(0, kind), *tokens]), np.cumsum(sizes, dtype=np.int64)
            many = -(-len(stream) // length) if last else len(stream) // length
            starts = np.arange(many) * length
            first, final = np.searchsorted(ends, starts, side="right"), np.searchsorted(ends, np.minimum(starts + length, len(stream)) - 1, side="right")
            full = np.append(stream[:many * length], np.full(max(many * length - len(stream), 0), separator, kind))
            batch = pa.RecordBatch.from_arrays([
                pa.array([full[a:a + length].tobytes() for a in starts], pa.binary()), pa.array(np.minimum(len(stream) - starts, length), pa.int64()),
                pa.array([ids[a:b + 1] for a, b in zip(first, final)], pa.list_(pa.int64()))], ["tokens", "n_tokens", "doc_ids"])
            rest = int(np.searchsorted(ends, many * length, side="right"))
            tokens = [stream[many * length:]]
            ids, sizes = ids[rest:], [int(x) for x in np.diff(np.r_[many * length, ends[rest:]])]
            return batch

        for batch in batches:
            for at in range(0, batch.num_rows, 2500):
                part = batch.slice(at, 2500)
                for doc, text in zip(part.column("id").to_pylist(), part.column("text")):
                    tokens.append(np.append(encode(text.as_py()).astype(kind), kind.type(separator)))
                    ids.append(doc)
                    sizes.append(len(tokens[-1]))
                yield cut(False)
        if sizes:
            yield cut(True)

    return pack


def _written(folder: str, shard_sequences: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        shard, out, name = None, None, ""
        try:
            for batch in batches:
                names = []
                for slot, tokens in zip(batch.column("slot").to_pylist(), batch.column("tokens")):
                    if slot // shard_sequences != shard:
                        if out:
                            out.close()
                        shard = slot // shard_sequences
                        name = f"shard-{shard:08d}-{uuid.uuid4().hex}.bin"
                        out = store.open_output_stream(f"{path}/{name}")
                    out.write(tokens.as_buffer())
                    names.append(f"{folder}/{name}")
                stride = len(batch.column("tokens")[0].as_buffer()) if names else 0
                place = np.asarray(batch.column("slot")) % shard_sequences * stride
                yield pa.RecordBatch.from_arrays([batch.column("slot"), pa.array(names, pa.string()), pa.array(place), batch.column("n_tokens"), batch.column("doc_ids")],
                                                 ["slot", "file", "byte_offset", "n_tokens", "doc_ids"])
        finally:
            if out:
                out.close()

    return write


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as a URI of the file system that Spark itself would write it to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def materialise(docs: DataFrame, spec: str, key: int, id_col: str = "doc_id", text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
                shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all documents as shards; returns the manifest, one row per sequence.

    Its columns are ``slot``, ``file``, ``byte_offset``, ``n_tokens`` and ``doc_ids``.  Tokens
    are little-endian, of 16 bits if the vocabulary allows.  The last sequence that a task
    packs is filled up with separators, which ``n_tokens`` leaves out.  NULL and empty texts
    leave a separator only.
    """
    data = json.loads(spec)
    separator = data["added_tokens"][0]["id"]
    kind = np.dtype("<u2" if max(separator, *data["model"]["vocab"].values()) < 1 << 16 else "<u4")
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    packed = texts.mapInArrow(_packed_sequences(spec, separator, kind, sequence_tokens), "tokens binary, n_tokens long, doc_ids array<long>")
    rows = stored(packed.withColumn("row", F.monotonically_increasing_id()), "sequences")
    part = F.shiftright("row", 33)
    counts = sorted(tuple(r) for r in rows.groupBy(part.alias("part")).count().collect())  # one for each task
    total, before = 0, {}
    for p, n in counts:
        before[p], total = total, total + n

    def numbered(turn: int):
        """The sequences of every ``TURNS``-th shard, with their slots."""
        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row = np.asarray(batch.column("row"))
                numbers = np.array([before[p] for p in (row >> 33).tolist()], dtype=np.int64) + (row & ((1 << 33) - 1))
                slot = slots(numbers, total, key)
                shard = slot // shard_sequences
                yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(shard), *(batch.column(c) for c in ("tokens", "n_tokens", "doc_ids"))],
                                                 ["slot", "shard", "tokens", "n_tokens", "doc_ids"]).filter(pa.array(shard % TURNS == turn))

        return number

    folder = qualified(docs.sparkSession, f"{shared_folder(docs.sparkSession)}/shards-{uuid.uuid4().hex}")

    def written(turn: int) -> DataFrame:
        placed = rows.mapInArrow(numbered(turn), "slot long, shard long, tokens binary, n_tokens long, doc_ids array<long>")
        ordered = placed.repartition("shard").sortWithinPartitions("slot")
        return stored(ordered.mapInArrow(_written(folder, shard_sequences), "slot long, file string, byte_offset long, n_tokens long, doc_ids array<long>"), "shard-manifest")

    return reduce(DataFrame.unionByName, [written(turn) for turn in range(TURNS)])


def read_shard(file: str, byte_offset: int, sequence_tokens: int = SEQUENCE_TOKENS, kind: str = "<u2") -> Iterator[np.ndarray]:
    """The sequences of a shard, in training order, from a byte offset of the manifest on."""
    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_file(path) as source:
        source.seek(byte_offset)
        while part := source.read(sequence_tokens * np.dtype(kind).itemsize):
            yield np.frombuffer(part, dtype=kind)
