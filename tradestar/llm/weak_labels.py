"""Quality classifier trained without hand-made labels.

Simple heuristics vote on every document: good, bad, or no opinion.  Expectation-maximisation
over the counts of all vote patterns estimates how the heuristics vote on good documents and on
each kind of fault, and so how likely a document with a given pattern is good.  These posteriors
label the training rows of a logistic regression over hashed words, word endings and repetitions,
which then scores every document on its whole text, those included on which the heuristics have
no opinion.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.llm.ngrams import joined_hashes, total_weight, weight_array, word_hashes
from tradestar.llm.shared import bind, fixed_sample, stored, words

BUCKETS = 1 << 14
#: Documents that the linear scorer is trained on, at most.  Votes are counted over all.
TRAINING_ROWS = 4_000
LEAST_PROBABILITY = 0.5
_WEIGHTS = "weights of the scorer"
_VOTES = ("symbols", "shouting", "separators", "repeated_lines", "repeated_words")
#: What is believed of a heuristic before any document is seen: the shares of its votes (bad,
#: none, good) on good documents, on those with its own kind of fault, and on those with
#: another kind.  It counts as much as the corpus does.
_ON_GOOD, _ON_OWN_FAULT, _ON_OTHER_FAULT = (0.0005, 0.05, 0.9495), (0.9, 0.05, 0.05), (0.02, 0.05, 0.93)


def _vote(measure: Column, good: float, bad: float) -> Column:
    """1 up to ``good``, -1 from ``bad`` on, and 0, no opinion, between them."""
    return F.when(measure <= good, 1).when(measure >= bad, -1).otherwise(0)


def _runs(found: Column) -> Column:
    """Hashes of all runs of three words; single words and pairs also recur in any good text that is long."""
    return joined_hashes(joined_hashes(word_hashes(found), 1), 1)


def votes(text: Column) -> Column:
    """The heuristics' votes on a text as an array, in the order of ``_VOTES``."""
    count = lambda t, characters: F.regexp_count(t, F.lit(characters))
    repeated = lambda parts: bind(parts, lambda own: 1 - F.size(F.array_distinct(own)) / F.greatest(F.size(own), F.lit(1)))

    def of(t: Column) -> Column:
        blanks = F.greatest(count(t, "[ \n\t]"), F.lit(1))
        lines = F.filter(F.split(t, "\n"), lambda line: F.length(line) > 0)
        return bind(blanks, lambda n: F.array(_vote(count(t, "[#*$%&<>]") / n, 0.05, 0.3), _vote(count(t, "!") / n, 0.05, 0.3),
                                              _vote(count(t, "[|]") / n, 0.02, 0.1), _vote(repeated(lines), 0.05, 0.5), _vote(repeated(_runs(words(t))), 0.2, 0.5)))

    return bind(F.coalesce(text, F.lit("")), of)


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a document of each vote pattern is good.

    Expectation-maximisation over one class of good documents and one for each heuristic's kind
    of fault, with vote rates of their own.  With a single class for all bad documents, the
    good votes of the heuristics that know other faults would outweigh the one bad vote.
    """
    kinds = patterns.shape[1]
    seen = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    prior = np.tile(np.array(_ON_OTHER_FAULT), (kinds + 1, kinds, 1))
    prior[0], prior[np.arange(1, kinds + 1), np.arange(kinds)] = _ON_GOOD, _ON_OWN_FAULT
    rates, shares = prior, np.r_[0.9, np.full(kinds, 0.1 / kinds)]
    for _ in range(rounds):
        scores = np.log(shares) + np.einsum("plv,clv->pc", seen, np.log(rates))
        posterior = np.exp(scores - scores.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        weight = counts[:, None] * posterior
        rates = np.einsum("pc,plv->clv", weight, seen) + counts.sum() * prior
        rates /= rates.sum(axis=2, keepdims=True)
        shares = (weight.sum(axis=0) + 1) / (counts.sum() + kinds + 1)
    return posterior[:, 0]


def features(text: Column) -> Column:
    """Hashes of the words and of their last two characters, and a mark for each run of words seen before.

    Any words can be repeated, so without the marks only those of training texts would count.
    """
    def of(found: Column) -> Column:
        marks = bind(_runs(found), lambda runs: F.array_repeat(F.xxhash64(F.lit("repeated"), F.lit(3)), F.size(runs) - F.size(F.array_distinct(runs))))
        return F.concat(F.transform(found, lambda w: F.xxhash64(w)), F.transform(found, lambda w: F.xxhash64(F.right(w, F.lit(2)), F.lit(2))), marks)

    return bind(words(text), of)


def fit_scorer(row: np.ndarray, bucket: np.ndarray, value: np.ndarray, labels: np.ndarray, buckets: int, steps: int = 150, rate: float = 20.0,
               decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic regression on the share that each bucket has of a row's features, the last one being the constant.

    Both classes count the same in total, however rare one is.
    """
    total = labels.sum(), (1 - labels).sum()
    balance = labels / max(total[0], 1e-9) + (1 - labels) / max(total[1], 1e-9)
    weights, speed = np.zeros(buckets + 1), np.full(buckets + 1, 1e-12)
    for _ in range(steps):
        score = np.bincount(row, weights[bucket] * value, len(labels)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) * balance
        gradient = np.append(np.bincount(bucket, error[row] * value, buckets), error.sum()) + decay * weights
        speed += gradient ** 2
        weights -= rate / 20 * gradient / np.sqrt(speed)
    return weights


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS, training_rows: int = TRAINING_ROWS,
          least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """``docs`` with a struct column ``quality``: ``votes``, ``weak_label``, ``probability``, ``kept``.

    ``weak_label`` is the posterior of the document's votes and ``probability`` the scorer's.
    Texts without words, NULL included, have probability 0 and aren't kept.
    """
    voted = stored(docs.select(docs[id_col].alias("id"), votes(docs[text_col]).alias("votes")), "votes")
    counted = voted.groupBy("votes").count().collect()  # at most 3 ** 5 patterns
    if not counted:
        empty = "struct<votes:array<int>,weak_label:double,probability:double,kept:boolean>"
        return docs.withColumn("quality", F.lit(None).cast(empty))
    patterns = np.array([r["votes"] for r in counted])
    labels = pattern_posteriors(patterns, np.array([r["count"] for r in counted], dtype=float))
    label_of = {tuple(p): float(x) for p, x in zip(patterns.tolist(), labels)}
    sample = fixed_sample(docs.select(docs[id_col].alias("id")), training_rows)
    chosen = stored(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(sample), "id")
                    .withColumn("row", F.monotonically_increasing_id()), "training-texts")
    # Whole texts as counts per bucket, of which there are few, however long a text is.
    counts = chosen.select("row", F.explode(features(F.col("text"))).alias("hash")).groupBy("row", F.pmod("hash", F.lit(buckets)).alias("bucket")).count().toArrow()
    voters = chosen.select("row", votes(F.col("text")).alias("votes")).toArrow()
    place = {r: n for n, r in enumerate(voters.column("row").to_pylist())}
    row = np.array([place[r] for r in counts.column("row").to_pylist()], dtype=np.int64)
    n = np.asarray(counts.column("count"), dtype=float)
    share = n / np.bincount(row, n, len(place))[row] if len(row) else n
    known = np.array([label_of[tuple(v)] for v in voters.column("votes").to_pylist()])
    weights = fit_scorer(row, np.asarray(counts.column("bucket"), dtype=np.int64), share, known, buckets) if len(row) else np.zeros(buckets + 1)
    table = docs.sparkSession.createDataFrame(list(enumerate(weights[:-1].tolist())), "bucket long, weight double")
    held = docs.select(F.struct("*").alias("doc"), docs[text_col].alias("text"), weight_array(table).alias(_WEIGHTS))
    posterior = F.create_map(*(x for p, w in label_of.items() for x in (F.lit("".join("-0+"[v + 1] for v in p)), F.lit(w))))
    signs = lambda v: F.array_join(F.transform(v, lambda x: F.when(x < 0, "-").when(x > 0, "+").otherwise("0")), "")

    def verdict(hashes: Column) -> Column:
        total = total_weight(hashes, F.col(_WEIGHTS), buckets) / F.size(hashes) + float(weights[-1])
        return F.when(F.size(hashes) > 0, 1 / (1 + F.exp(-total))).otherwise(0.0)

    result = bind(votes(F.col("text")), lambda v: F.struct(v.alias("votes"), F.element_at(posterior, signs(v)).alias("weak_label")))
    scored = held.select("doc", result.alias("q"), bind(features(F.col("text")), verdict).alias("p"))
    quality = F.struct("q.votes", "q.weak_label", F.col("p").alias("probability"), (F.col("p") >= least_probability).alias("kept"))
    return scored.select("doc.*", quality.alias("quality"))
