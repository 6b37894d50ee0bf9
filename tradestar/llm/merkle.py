"""A manifest that proves a dataset's content row by row: hash trees with a proof for each leaf.

Trees are built by time-forward processing.  A node's label is its level and number, and a
priority queue ordered by label brings the digests of the children to each parent.  A second
sweep in reversed order hands every node the part of the proof that lies above it, until the
leaves have theirs.  Both sweeps run inside blocks of neighbouring nodes, many at a time; what
leaves a block is written to storage and is the next, much smaller, forest to climb.
"""

from __future__ import annotations

import heapq
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tradestar.llm.shared import stored

#: Children of a node.
FAN_OUT = 8
#: Levels that a block of nodes spans: it holds FAN_OUT ** LEVELS nodes at most.
LEVELS = 4

PROOF = "array<struct<before string, after string>>"


def digest(*fields: Column) -> Column:
    """The SHA-256 of a row's fields: each as its number of UTF-8 bytes, ``:`` and its text, or ``-`` if NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs from the true one if the leaf was changed."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all digests of a proof, from the leaf's neighbours up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def forward(digests: list[str], levels: int | None) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest above neighbouring nodes, and the digests that each parent got from its children.

    ``levels`` is the number of levels to climb; without it, the sweep ends at a single node.
    """
    received: dict[tuple[int, int], list[str]] = {}
    if len(digests) == 1 and not levels:
        return digests[0], received
    queue = [((1, n // FAN_OUT), n, d) for n, d in enumerate(digests)]  # sorted, and so a heap
    while True:
        label = queue[0][0]
        children = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        received[label] = children
        own = sha256("".join(children).encode()).hexdigest()
        level, number = label
        if not queue and (level == levels if levels else number == 0):
            return own, received
        heapq.heappush(queue, ((level + 1, number // FAN_OUT), number, own))


def backward(received: dict[tuple[int, int], list[str]]) -> dict[int, tuple[tuple[str, str], ...]]:
    """The proof of every leaf: the digests before and after it or its ancestor, level by level."""
    proofs: dict[tuple[int, int], tuple[tuple[str, str], ...]] = {}
    for level, number in sorted(received, reverse=True):
        children, above = received[level, number], proofs.pop((level, number), ())
        for place, _ in enumerate(children):
            proofs[level - 1, number * FAN_OUT + place] = (("".join(children[:place]), "".join(children[place + 1:])), *above)
    return {number: proof for (_, number), proof in proofs.items()}


def _block_levels(nodes: pa.Table) -> int | None:
    return LEVELS if nodes.column("size")[0].as_py() > FAN_OUT ** LEVELS else None


def _top(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    top, _ = forward(nodes.column("digest").to_pylist(), _block_levels(nodes))
    size = -(-nodes.column("size")[0].as_py() // FAN_OUT ** LEVELS)
    return pa.table({"tree": nodes.column("tree")[:1], "place": nodes.column("block")[:1], "size": [size], "digest": [top]})


def _handed_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """A block's nodes with their whole proofs: their own part, followed by that of the block's top."""
    nodes = nodes.sort_by("place")
    _, received = forward(nodes.column("digest").to_pylist(), _block_levels(nodes))
    found, top = backward(received), above.to_pylist()[0]
    higher = tuple((level["before"], level["after"]) for level in top["proof"])
    proofs = [found.get(n, ()) + higher for n in range(nodes.num_rows)]
    pairs = [pair for proof in proofs for pair in proof]
    both = pa.StructArray.from_arrays([pa.array([b for b, _ in pairs], pa.string()), pa.array([a for _, a in pairs], pa.string())], ["before", "after"])
    offsets = pa.array([0, *accumulate(map(len, proofs))], pa.int32())
    return pa.table({"tree": nodes.column("tree"), "place": nodes.column("place"), "row": nodes.column("row"), "proof": pa.ListArray.from_arrays(offsets, both),
                     "subroot": pa.array([top["subroot"]] * nodes.num_rows, pa.string()), "root": pa.array([top["root"]] * nodes.num_rows, pa.string())})


def _in_blocks(nodes: DataFrame) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT ** LEVELS)).groupBy("tree", "block")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, place, size, digest, row) of a forest, then the tops of their blocks, and so on up to the roots."""
    stages = [nodes]
    while True:
        tops = _in_blocks(stages[-1].drop("row")).applyInArrow(_top, "tree string, place long, size long, digest string")
        stages.append(stored(tops.withColumn("row", F.lit(None).cast("string")), "merkle-tops"))
        if stages[-1].where("size > 1").isEmpty():
            return stages


def _descend(stages: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Brings the proofs of the roots (tree, place, proof, subroot, root) down to the first stage: the same columns and ``row``."""
    for nodes in reversed(stages[:-1]):
        row = nodes.schema["row"].dataType.simpleString()
        roots = _in_blocks(nodes).cogroup(roots.select("tree", "place", "proof", "subroot", "root").groupBy("tree", "place")).applyInArrow(
            _handed_down, f"tree string, place long, row {row}, proof {PROOF}, subroot string, root string")
    return roots


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, a row's number from 0 within its tree, and ``size``, the tree's number of rows.

    Rows are sorted in ranges over all tasks, so one large tree is spread over many of them.
    """
    keys = ["tree", *order]
    rows = stored(rows, "merkle-rows")  # or finding the ranges would make the digests a second time
    ranked = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("number", F.monotonically_increasing_id()), "merkle-nodes")
    ranked = ranked.withColumn("part", F.shiftright("number", 33))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranked.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    starts = starts.select("tree", "part", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("shift"), F.sum("n").over(whole).alias("size"))
    return ranked.join(starts, ["tree", "part"]).withColumn("place", F.col("number") - F.col("shift")).drop("number", "part", "shift")


def prove(rows: DataFrame, digest_col: str, tree_col: str, order_col: str) -> DataFrame:
    """One tree for each value of ``tree_col`` and one over all of them: every row with its proof.

    Returns ``row`` (the row as a struct), ``subroot`` (of the row's tree), ``root`` (of all) and
    ``proof`` (for each level from the leaf to the root, the digests before and after).  Leaves
    ascend by ``order_col``, equal ones by digest; NULL comes first, also among the trees.  A tree
    of one row has that row's digest as its root.  Repeated rows are leaves of their own.
    """
    # The mark before each value keeps NULL apart from an empty value, and before it.
    tree = F.coalesce(F.concat(F.lit("="), rows[tree_col].cast("string")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), rows[order_col].alias("key"), rows[digest_col].alias("digest"), F.struct("*").alias("row")), ["key", "digest"])
    trees = _climb(leaves)
    subroots = _numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "digest").alias("row")), ["key"])
    over_all = _climb(subroots)
    root = over_all[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    own = _descend(over_all, root).select("row.tree", F.lit(0).cast("long").alias("place"), "proof", F.col("row.digest").alias("subroot"), "root")
    return _descend(trees, own).select("row", "subroot", "root", "proof")
