"""Hashed word n-grams as SQL expressions.

All arrays are bound to lambda variables (see :func:`~tradestar.llm.shared.bind`), so that
each is made once per document and the work grows with the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.llm.shared import bind


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def joined_hashes(hashes: Column, gap: int) -> Column:
    """A hash for each pair of elements ``gap`` apart: of word hashes, 1 apart, it makes bigrams."""
    def join(own: Column) -> Column:
        many = F.greatest(F.size(own) - gap, F.lit(0))
        return F.zip_with(F.slice(own, F.lit(1), many), F.slice(own, F.lit(gap + 1), many), lambda a, b: F.xxhash64(a, b))

    return bind(hashes, join)


def total_weight(hashes: Column, weights: Column, buckets: int) -> Column:
    """The sum of the weights of the buckets that the hashes fall into."""
    return F.aggregate(hashes, F.lit(0.0), lambda total, h: total + F.get(weights, F.pmod(h, F.lit(buckets)).cast("int")))


def weight_array(weights: DataFrame) -> Column:
    """A table (bucket, weight) of buckets 0, 1, 2 ... as one array, in a scalar subquery."""
    pairs = F.array_sort(F.collect_list(F.struct("bucket", "weight")))
    return weights.agg(F.transform(pairs, lambda pair: pair["weight"])).scalar()
