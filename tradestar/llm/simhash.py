"""SimHash near-duplicates, found with a Gray-order hierarchical index of fingerprints.

Distinct fingerprints are placed under top nodes, each of which stands for one masked bit
pattern that all of its members share.  With one block of bits more than the largest
distance, two linked fingerprints agree on a whole block and so meet under a top node.
Under a top node the members are sorted by Gray rank, which puts fingerprints with few
differing bits side by side, and grouped level by level; every group factors out the bits
its members share.  A search goes down from the top, adds up the differences to the
factored patterns, and leaves a whole group aside once they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.llm.components import connected
from tradestar.llm.shared import stored

HASH_SEED = 42
FAN_OUT = 8
#: Fingerprints that one top node may hold before it is divided by the bits it has left.
NODE_ROWS = 200_000
_BLOCK = 1 << 16
_FRONTIER = 1 << 21


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of the text's word shingles, lower-cased in A-Z; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ones, total = np.zeros(64, dtype=np.int64), len(words) - size + 1
    for at in range(0, total, _BLOCK):
        part = words[at:at + _BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) per document; the 64 bits are held in a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text")).mapInArrow(compute, "id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each bit pattern in the Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """The levels of groups over fingerprints sorted by (top node, Gray rank)."""

    def __init__(self, prints: np.ndarray, nodes: np.ndarray):
        self.prints = prints
        self.levels: list[tuple] = []  # from the leaves up: first child, past-last child, pattern, own mask
        ands, ors, nodes = prints, prints, nodes
        shared = np.full(len(prints), ~np.uint64(0))
        while True:
            first = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
            within = np.arange(len(nodes)) - np.repeat(first, np.diff(np.r_[first, len(nodes)]))
            starts = np.flatnonzero(within % FAN_OUT == 0)
            up_and, up_or = np.bitwise_and.reduceat(ands, starts), np.bitwise_or.reduceat(ors, starts)
            up_shared = ~(up_and ^ up_or)
            parent = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(nodes)]))
            self.levels.append((starts, np.r_[starts[1:], len(nodes)], ands, shared & ~up_shared[parent]))
            ands, ors, shared, nodes = up_and, up_or, up_shared, nodes[starts]
            if len(starts) == len(first):
                break
        self.top_pattern, self.top_mask, self.top_nodes = ands, shared, nodes

    def search(self, queries: np.ndarray, tops: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, member) positions with at most ``distance`` differing bits under the query's top node."""
        q, g = queries, tops
        apart = np.bitwise_count((self.prints[q] ^ self.top_pattern[g]) & self.top_mask[g]).astype(np.int64)
        for first, last, pattern, mask in reversed(self.levels):
            many = last[g] - first[g]
            child = np.repeat(first[g] - np.cumsum(many) + many, many) + np.arange(many.sum())
            q, apart = np.repeat(q, many), np.repeat(apart, many)
            apart = apart + np.bitwise_count((self.prints[q] ^ pattern[child]) & mask[child])
            near = apart <= distance
            q, g, apart = q[near], child[near], apart[near]
        return q, g


def local_stars(prints: np.ndarray, nodes: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one it is connected to under its node."""
    index = GrayIndex(prints, nodes)
    top_of = np.searchsorted(index.top_nodes, nodes)
    sizes = np.bincount(top_of)[top_of]
    root = np.arange(len(prints))
    blocks = np.cumsum(sizes) // _FRONTIER
    for at in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(blocks)) + 1):
        q, g = index.search(at, top_of[at], distance)
        q, g = q[g < q], g[g < q]
        while len(q):
            a, b = root[q], root[g]
            apart = a != b
            q, g, a, b = q[apart], g[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def _whole_nodes(batches: Iterator[pa.RecordBatch], rows: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(node, fingerprint) arrays that hold each top node whole; the input is sorted by node."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((batch.column("node").to_numpy(), batch.column("fingerprint").to_numpy()))
        if sum(len(n) for n, _ in held) >= rows:
            node, value = map(np.concatenate, zip(*held))
            cut = np.searchsorted(node, node[-1])
            held = [(node[cut:], value[cut:])]
            if cut:
                yield node[:cut], value[:cut]
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _masks(bits: list[int], parts: int) -> list[int]:
    """The bits divided into so many blocks, each as a mask in a signed long."""
    blocks = (bits[len(bits) * i // parts:len(bits) * (i + 1) // parts] for i in range(parts))
    return [int(np.array(sum(1 << b for b in block), dtype=np.uint64).view(np.int64)) for block in blocks]


def _node(block: int, mask: int):
    return F.xxhash64(F.lit(block), F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))


def near_links(prints: DataFrame, distance: int, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    They form stars, at most one link per fingerprint and top node, never all pairs of a
    group.  A top node with more than ``node_rows`` members is divided: its members are
    placed once more by blocks of the bits outside its pattern, of which linked ones again
    share at least one.
    """
    parts, bits = distance + 1, list(range(64))
    blocks = _masks(bits, parts)
    tops = prints.select("fingerprint", F.posexplode(F.array(*(_node(i, m) for i, m in enumerate(blocks)))).alias("block", "node"))
    # At most parts * rows / node_rows nodes are that large: 16 bytes for every 50,000 fingerprints.
    large = tops.groupBy("node").count().where(F.col("count") > node_rows).select("node", F.lit(True).alias("large"))
    tops = tops.join(large, "node", "left")
    inner = F.lit(None)
    for i, block in enumerate(blocks):
        rest = _masks([b for b in bits if not block >> b & 1], parts)
        inner = F.when(F.col("block") == i, F.array(*(F.xxhash64("node", _node(j, m)) for j, m in enumerate(rest)))).otherwise(inner)
    placed = tops.select("fingerprint", F.explode(F.when(F.col("large"), inner).otherwise(F.array("node"))).alias("node"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, value in _whole_nodes(batches):
            value = value.view(np.uint64)
            order = np.lexsort((gray_rank(value), node))
            node, value = node[order], value[order]
            same = node[1:] == node[:-1]
            shared = np.r_[same, False] | np.r_[False, same]
            node, value = node[shared], value[shared]
            if len(node):
                root = local_stars(value, node, distance)
                moved = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(value[moved].view(np.int64)), pa.array(value[root[moved]].view(np.int64))], ["a", "b"])

    return placed.repartition("node").sortWithinPartitions("node").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 3,
                    node_rows: int = NODE_ROWS) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest id that links reach, the document's own included.
    Texts without words have fingerprint zero and are linked like any other.  A NULL id is
    never a component id unless the whole component has none.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "fingerprint-groups")
    roots = connected(near_links(groups, distance, node_rows))
    rooted = groups.join(roots, groups.fingerprint == roots.node, "left").select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = rooted.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group that :func:`near_duplicates` finds: the one with the smallest id.

    Of rows that share this id, the one with the smallest hash of the text stays.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "near-duplicate-rows")
    own = rows.select("row", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"))
    found = near_duplicates(own, "row", "text", shingle_words, distance)
    ranked = found.join(own.select("row", F.struct("id", F.xxhash64("text"), "row").alias("rank")), "row")
    return rows.join(ranked.groupBy("component_id").agg(F.min("rank").alias("rank")).select("rank.row"), "row", "left_semi").select("doc.*")
