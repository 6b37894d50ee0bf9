"""Documents packed into as few token sequences as possible.

What matters for packing is only how many pieces there are of each length, a table that no
corpus makes longer than a sequence.  The plan is made from it: starting with the longest
pieces, an index of the sums of one, two or three lengths gives the combination that fills
the gap beside a piece exactly, and it is used as often as its lengths are available.  The
shortest pieces and those that no combination completes are then packed best fit.  Tasks then place their pieces by length and
number, so the pieces themselves never meet in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.llm.shared import stored
from tradestar.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
END_ID = 2

#: How often a sequence is made, and how many pieces of each length it holds.
Pattern = tuple[int, Counter]


class Complements:
    """Finds one, two or three available lengths that fill a gap exactly."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self._pairs: dict[int, list[int]] = {}

    def _free(self, lengths: tuple[int, ...], taken: Counter) -> bool:
        return all(self.counts[n] - taken[n] >= lengths.count(n) for n in lengths)

    def _pair(self, total: int, taken: Counter, longest: int) -> tuple[int, int] | None:
        """The pair of this sum with the longest member.  Lengths only run out, so a pair that did is forgotten."""
        if total not in self._pairs:
            longer = np.arange((total + 1) // 2, total)
            self._pairs[total] = longer[(self.counts[longer] > 0) & (self.counts[total - longer] > 0)].tolist()
        alive = self._pairs[total]
        while alive and not self._free((alive[-1], total - alive[-1]), Counter()):
            alive.pop()
        return next(((a, total - a) for a in reversed(alive) if a <= longest and self._free((a, total - a), taken)), None)

    def find(self, gap: int, taken: Counter) -> tuple[int, ...] | None:
        """A combination for the gap, given what the sequence holds already; few long pieces come first."""
        if self._free((gap,), taken):
            return (gap,)
        if pair := self._pair(gap, taken, gap):
            return pair
        for first in range(gap - 2, (gap - 1) // 3, -1):
            if self._free((first,), taken) and (pair := self._pair(gap - first, taken + Counter([first]), first)):
                return (first, *pair)
        return None


def _best_fit(counts: np.ndarray, size: int) -> list[Pattern]:
    """The rest, longest first, each piece into the fullest sequence that has room for it."""
    by_gap: dict[int, list[Pattern]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            gap = min((g for g in by_gap if g >= length), default=size)
            many, held = by_gap[gap].pop() if gap in by_gap else (left, Counter())
            if gap in by_gap and not by_gap[gap]:
                del by_gap[gap]
            each = min(gap // length, left)
            used = min(many, left // each)
            if used < many and held:
                by_gap.setdefault(gap, []).append((many - used, held))
            by_gap.setdefault(gap - each * length, []).append((used, held + Counter({length: each})))
            left -= used * each
    return [pattern for group in by_gap.values() for pattern in group]


def _exact_then_best_fit(counts: np.ndarray, shortest: int) -> list[Pattern]:
    """Exact combinations of pieces that aren't shorter than ``shortest``, then all others best fit."""
    rest, counts, size = counts.copy(), counts.copy(), len(counts) - 1
    counts[:shortest] = 0
    rest -= counts
    found: list[Pattern] = []
    index = Complements(counts)
    for length in range(size, 0, -1):
        while counts[length]:
            held = Counter([length])
            fill = index.find(size - length, held) if length < size else ()
            if fill is None:
                rest[length], counts[length] = counts[length], 0
                continue
            held.update(fill)
            many = min(int(counts[n]) // each for n, each in held.items())
            found.append((many, held))
            for n, each in held.items():
                counts[n] -= many * each
    return found + _best_fit(rest, size)


def plan(counts: np.ndarray) -> list[Pattern]:
    """Sequences for ``counts[n]`` pieces of each length n; the last length is that of a sequence.

    Short pieces are worth more in gaps that no combination fills exactly, but how short
    depends on the corpus: of several bounds, the one that gives the fewest sequences counts.
    """
    size = len(counts) - 1
    plans = [_exact_then_best_fit(counts, size * part // 32) for part in (0, 2, 4, 6, 8, 9, 10, 11)]
    return min(plans, key=lambda found: sum(many for many, _ in found))


class Places:
    """Where the plan puts the pieces of each length, numbered from 0."""

    def __init__(self, patterns: list[Pattern], size: int):
        self.size = size
        runs, numbered, sequence = [], Counter(), 0
        for many, held in patterns:
            offset = 0
            for length, each in sorted(held.items(), reverse=True):
                runs.append((length, numbered[length], each, sequence, offset))
                numbered[length] += many * each
                offset += length * each
            sequence += many
        self.runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The place of each piece, counted in tokens from the start of the first sequence."""
        first = np.searchsorted(self.runs[:, 0], np.arange(self.size + 2))
        at = np.empty(len(length), dtype=np.int64)
        for own in np.unique(length):
            chosen = length == own
            at[chosen] = first[own] + np.searchsorted(self.runs[first[own]:first[own + 1], 1], number[chosen], side="right") - 1
        _, start, each, sequence, offset = self.runs[at].T
        return (sequence + (number - start) // each) * self.size + offset + (number - start) % each * length


def _pieces(spec: str, end_id: int, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(spec), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, ids = [], []
                for row, text in enumerate(part.column("text")):
                    whole = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                    stops = range(len(whole) % size or size, len(whole) + 1, size)
                    for piece, stop in enumerate(stops):
                        start = max(stop - size, 0)
                        rows.append((row, piece, start, stop - start, seen[stop - start]))
                        seen[stop - start] += 1
                        ids.append(whole[start:stop].tobytes())
                row, piece, start, length, number = np.array(rows, dtype=np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(number), pa.array(ids, pa.binary())],
                                                 ["id", "piece", "start", "length", "number", "ids"])

    return cut


def pack(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every document's tokens, ended by ``end_id``, as pieces with their places in the sequences.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian, 32 bits), ``sequence_id`` and ``offset``.  Only documents
    longer than a sequence are cut; their first piece takes what is left over, the others fill
    a sequence each.  NULL and empty texts are one ``end_id``.  Rows with the same id are
    documents of their own.  The pieces of a sequence leave no gap, but it may end early.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    cut = texts.mapInArrow(_pieces(spec, end_id, sequence_tokens), f"id {kind}, piece int, start long, length long, number long, ids binary")
    pieces = stored(cut.withColumn("part", F.spark_partition_id()), "pieces")

    counted = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(sequence_tokens + 1, dtype=np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("n")).collect():  # one row for each length
        counts[length] = n
    places = Places(plan(counts), sequence_tokens)

    @F.arrow_udf("long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        return pa.array(places.find(np.asarray(length), np.asarray(number)))

    # Tasks number their own pieces of a length; those of earlier tasks come before.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("number") + F.col("before")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", F.floor(F.col("place") / sequence_tokens).alias("sequence_id"),
                         (F.col("place") % sequence_tokens).alias("offset"))
