"""Removal of passages that occur more than once in a corpus, found by fixed-block anchors.

The corpus is indexed by non-overlapping blocks of words, so short that every passage of the
least length holds a whole one.  Every rolling window of a block's length probes the index.
A hit is an anchor; around it, the windows of the full length are compared in the same way,
and the union of those that recur is the maximal exact repeat.

Windows travel as packed arrays of hashes, one row for each bucket and block of documents, and
each window once a block however often it occurs there.  An owner task sees all windows of its
buckets and names those that recur to the blocks that hold them.  So a passage with many copies
costs one entry per block, never one per copy or pair of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.llm.ngrams import word_hashes
from tradestar.llm.shared import stored, words

LEAST_WORDS = 35
#: Words of the corpus for each bucket of windows; the number of buckets grows with it.
BUCKET_WORDS = 1 << 20
#: Buckets that a task takes on average, one after the other.
_TASK_BUCKETS = 4
#: Bits of a row number that count documents within a block of documents.
_BLOCK_BITS = 12
_BATCH_WORDS = 4_000_000
_BUCKET_SEED = np.uint64(0xD6E8FEB86659FD93)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, made from runs of 1, 2, 4 ... words."""
    many = max(len(hashes) - size + 1, 0)
    total, done, width, runs = np.full(many, np.uint64(size)), 0, 1, hashes
    while done < size:
        if size & width:
            total = _mixed(total, runs[done:done + many])
            done += width
        if done < size:
            runs, width = _mixed(runs[:-width], runs[width:]), 2 * width
    return total


def _packed(hashes: np.ndarray) -> bytes:
    """Rising hashes as differences, by byte planes: the high planes hold few values and compress well."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _split_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose lists hold a bounded number of words, or one document."""
    for batch in batches:
        ends = np.cumsum(np.asarray(batch.column(column).value_lengths().fill_null(0)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + _BATCH_WORDS, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _starts(lists: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The joined lists, and for each place in them where ``size`` words may start: its place in its own list, and whether they all lie in that list."""
    own, lengths = np.asarray(lists.flatten()).view(np.uint64), np.asarray(lists.value_lengths())
    document = np.repeat(np.arange(len(lengths)), lengths)[:max(len(own) - size + 1, 0)]
    at = np.arange(len(document)) - (np.cumsum(lengths) - lengths)[document]
    return own, at, at + size <= lengths[document]


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each hash is one of the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(hashes), dtype=bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def distinct_windows(block: int, words: np.ndarray, size: int, chosen: np.ndarray, indexed: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The chosen windows of a block by bucket, each once, with marks: 1 if it occurs again in the block, 2 if it is indexed.

    The bucket comes from other hashes of the same words, so that windows are taken as equal
    only if two independent hashes agree; the second one gets longer as the corpus grows.
    """
    hashes = window_hashes(words, size)[chosen]
    bucket = window_hashes(words ^ _BUCKET_SEED, size)[chosen] % np.uint64(buckets)
    order = np.lexsort((hashes, bucket))
    hashes, bucket = hashes[order], bucket[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (bucket[1:] != bucket[:-1])][:len(hashes)])
    again = np.diff(np.r_[first, len(hashes)]) > 1
    marks = again.astype(np.uint8)
    if len(first):
        marks |= np.logical_or.reduceat(indexed[chosen][order], first).astype(np.uint8) << 1
    hashes, bucket = hashes[first], bucket[first]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)]).tolist()
    spans = list(zip(cuts, [*cuts[1:], len(bucket)]))
    return pa.RecordBatch.from_arrays([
        pa.array(bucket[cuts].astype(np.int64)), pa.array(np.full(len(cuts), block, dtype=np.int64)),
        pa.array([_packed(hashes[a:b]) for a, b in spans], pa.binary()), pa.array([marks[a:b].tobytes() for a, b in spans], pa.binary())],
        ["bucket", "block", "hashes", "marks"])


def recurring(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each window occurs at least twice, at least once of them as an indexed block."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    counts = np.diff(np.r_[first, len(ranked)])
    either = np.bitwise_or.reduceat(marks[order], first)
    found = np.empty(len(hashes), dtype=bool)
    found[order] = np.repeat(((counts > 1) | (either & 1 > 0)) & (either & 2 > 0), counts)
    return found


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The recurring windows of whole buckets, for each block that holds some."""
    def settle(held: list[tuple[int, np.ndarray, bytes]]) -> pa.RecordBatch:
        found = recurring(np.concatenate([h for _, h, _ in held]), np.frombuffer(b"".join(m for _, _, m in held), dtype=np.uint8))
        parts = np.split(found, np.cumsum([len(h) for _, h, _ in held])[:-1])
        kept = [(block, _packed(h[f])) for (block, h, _), f in zip(held, parts) if f.any()]
        return pa.RecordBatch.from_arrays([pa.array([b for b, _ in kept], pa.int64()), pa.array([h for _, h in kept], pa.binary())], ["block", "known"])

    now, held = None, []
    for batch in batches:
        for bucket, block, hashes, marks in zip(*(batch.column(c).to_pylist() for c in ("bucket", "block", "hashes", "marks"))):
            if bucket != now and held:
                yield settle(held)
                held = []
            now = bucket
            held.append((block, _unpacked(hashes), marks))
    if held:
        yield settle(held)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Documents in slices of one block, with the block's recurring windows, whose rows come first and have no row number."""
    now, parts, known = None, [], np.empty(0, dtype=np.uint64)
    for batch in _split_batches(batches, "hashes"):
        block = batch.column("block").to_numpy()
        cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]).tolist()
        for start, stop in zip(cuts, [*cuts[1:], len(block)]):
            if block[start] != now:
                now, parts, known = block[start], [], np.empty(0, dtype=np.uint64)
            part = batch.slice(start, stop - start)
            named = part.column("row").null_count
            parts += [_unpacked(p) for p in part.column("known").slice(0, named).to_pylist()]
            if named < len(part):
                if parts:
                    known, parts = np.sort(np.concatenate(parts)), []
                yield int(now), part.slice(named), known


def _recurring_windows(dealt: DataFrame, tasks: int, name: str) -> DataFrame:
    """(block, known): the windows of each block that recur."""
    return stored(dealt.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(_own, "block long, known binary"), name)


def _beside(texts: DataFrame, known: DataFrame | None, tasks: int) -> DataFrame:
    """The documents with their word hashes, those of a block together and after its recurring windows."""
    rows = texts.select(F.shiftright("row", _BLOCK_BITS).alias("block"), "row", "id", "text", F.lit(None).cast("binary").alias("known"))
    if known is not None:
        rows = rows.unionByName(known, allowMissingColumns=True).repartition(tasks, "block").sortWithinPartitions("block", "row")
    return rows.withColumn("hashes", word_hashes(words(F.col("text"))))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_removed``, ``text`` (what is left) and ``text_sha256``.

    Every word goes that lies in a run of ``least_words`` words which also starts at another
    place, be it in the same document; all copies go.  Windows are judged on the input.  NULL
    and blank texts have no words.
    """
    step = (least_words + 1) // 2  # every window of least_words words holds a whole block of so many
    texts = stored(docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"), F.monotonically_increasing_id().alias("row")), "repeat-texts")
    # Words are about six characters; the estimate only sets the number of buckets and tasks.
    buckets = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * bucket_words)
    tasks = 1 + buckets // _TASK_BUCKETS

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part, _ in _blocks(batches):
            own, at, whole = _starts(part.column("hashes"), step)
            yield distinct_windows(block, own, step, whole, at % step == 0, buckets)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part, known in _blocks(batches):
            if len(known):
                own, _, whole = _starts(part.column("hashes"), step)
                before = np.r_[0, np.cumsum(whole & _among(window_hashes(own, step), known))]
                _, at, chosen = _starts(part.column("hashes"), least_words)
                # A window counts if one of the anchors lies in it.
                chosen &= before[least_words - step + 1:][:len(at)] > before[:len(at)]
                yield distinct_windows(block, own, least_words, chosen, np.ones(len(at), dtype=bool), buckets)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part, known in _blocks(batches):
            own, _, whole = _starts(part.column("hashes"), least_words)
            edges = np.zeros(len(own) + 1, dtype=np.int64)
            if len(known):
                found = np.flatnonzero(whole & _among(window_hashes(own, least_words), known))
                edges[found] += 1
                edges[found + least_words] -= 1
            stays = np.cumsum(edges)[:-1] == 0
            n, gone, left, start = [], [], [], 0
            for text in part.column("text").to_pylist():
                found = (text or "").encode().split()
                own_stays = stays[start:start + len(found)]
                start += len(found)
                n.append(len(found))
                gone.append(len(found) - int(own_stays.sum()))
                left.append(b" ".join(found if not gone[-1] else compress(found, own_stays.tolist())))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.binary()).cast(pa.string()),
                                              pa.array([hashlib.sha256(t).hexdigest() for t in left], pa.string())],
                                             ["id", "n_words", "n_removed", "text", "text_sha256"])

    dealt, numbers = "bucket long, block long, hashes binary, marks binary", ["block", "row", "known", "hashes"]
    found = _recurring_windows(_beside(texts, None, tasks).select(numbers).mapInArrow(anchors, dealt), tasks, "anchors")
    repeats = _recurring_windows(_beside(texts, found, tasks).select(numbers).mapInArrow(around, dealt), tasks, "repeats")
    kind = texts.schema["id"].dataType.simpleString()
    left = _beside(texts, repeats, tasks).mapInArrow(remove, f"id {kind}, n_words long, n_removed long, text string, text_sha256 string")
    return left.withColumnRenamed("id", id_col)
