"""Mixing documents so that domains get target shares of the tokens.

A multinomial classifier, trained on a labelled table, gives each document a posterior over
domains.  The expected tokens of a domain are the sum over documents of rate x words x
posterior.  Projected-gradient least squares fits nonnegative document rates, starting from
1, until these sums match the targets.  One pass adds up the gradient, a vector with one
number per domain; every document then takes the same step along its posterior and is held
at zero or above.  A document's rate therefore follows from its posterior and the short
list of steps, so that no rates need to be stored between passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.llm.shared import WORD_BREAKS, bind, fixed_sample, stored

BUCKETS = 1 << 14
#: Labelled documents that the classifier is trained on, at most.
LABELLED_ROWS = 20_000
MOST_STEPS = 40
#: Largest difference to a target that is accepted, as a share of all tokens.
TOLERANCE = 1e-6


def _bucketed_words(texts: DataFrame) -> DataFrame:
    """``texts`` with a row for each word, its hash bucket in place of the text."""
    found = texts.withColumn("text", F.explode(F.split("text", WORD_BREAKS))).where("text <> ''")
    return found.withColumn("bucket", F.pmod(F.xxhash64("text"), F.lit(BUCKETS))).drop("text")


def _word_weights(labelled: DataFrame, domains: list[str], id_col: str, text_col: str, domain_col: str, rows: int) -> DataFrame:
    """For each bucket of word hashes, its log probability in every domain, as w0, w1 ..."""
    known = labelled.select(labelled[id_col].alias("id"), labelled[text_col].alias("text"), labelled[domain_col].alias("domain")).where(F.col("domain").isin(domains))
    known = known.join(F.broadcast(fixed_sample(known.select("id"), rows)), "id")
    counts = _bucketed_words(known.select("domain", "text")).groupBy("bucket").agg(*(F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains)))
    counts = labelled.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left").fillna(0)
    totals = counts.agg(*(F.sum(f"n{k}").alias(f"t{k}") for k in range(len(domains))))
    share = lambda k: (F.col(f"n{k}") + 1) / (totals.select(f"t{k}").scalar() + BUCKETS)
    return counts.select("bucket", *(F.log(share(k)).alias(f"w{k}") for k in range(len(domains))))


def posteriors(texts: DataFrame, weights: DataFrame, domains: int) -> DataFrame:
    """(row, n_words, posterior) for each row of ``texts`` (row, text) that has words.

    The weights are a table of ``BUCKETS`` rows, which is always small enough to broadcast.
    """
    scored = _bucketed_words(texts).join(F.broadcast(weights), "bucket").groupBy("row").agg(
        F.count("*").alias("n_words"), F.array(*(F.sum(f"w{k}") for k in range(domains))).alias("scores"))
    odds = bind(F.array_max("scores"), lambda top: F.transform("scores", lambda x: F.exp(x - top)))
    share = bind(odds, lambda o: bind(F.aggregate(o, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(o, lambda x: x / total)))
    return scored.select("row", "n_words", share.alias("posterior"))


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate that the steps so far give a document with the column ``posterior``."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))
    along = lambda step: F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - along(step)))


def fit_steps(members: DataFrame, targets: list[float]) -> list[np.ndarray]:
    """The projected-gradient steps that bring the domains' shares of tokens to the targets.

    The gradient is scaled by the inverse of the domains' second moments, which makes most
    fits end after a few steps.  Targets that no rates can reach, such as one for a domain
    without documents, are approached as far as possible within ``MOST_STEPS``.
    """
    size = len(targets)
    share = F.sum("n_words")
    moments = members.agg(share, *(F.sum(F.col("n_words") * F.col("posterior")[i] * F.col("posterior")[j]) for i in range(size) for j in range(size))).first()
    total = float(moments[0] or 0)
    if not total:
        return []
    scale = np.linalg.pinv(np.array(moments[1:], dtype=float).reshape(size, size) / total, rcond=1e-9)
    wanted, steps = np.array(targets) / sum(targets), []
    while len(steps) < MOST_STEPS:
        sums = members.withColumn("rate", _rate(steps)).agg(*(F.sum(F.col("rate") * F.col("n_words") * F.col("posterior")[k]) for k in range(size))).first()
        gradient = np.array(sums, dtype=float) / total - wanted
        if np.abs(gradient).max() <= TOLERANCE:
            break
        steps.append(scale @ gradient)
    return steps


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text", domain_col: str = "lang",
        rows: int = LABELLED_ROWS) -> DataFrame:
    """(doc, n_words, posterior, rate, copies) per document.

    ``targets`` names the domains and their shares of the words; the total stays as it is.
    ``copies`` is the rate rounded up or down by a hash of the document's id and text, so that the copies
    of many documents add up to their rates, however the table is split.  Repeated rows are rounded
    alike.  Documents without words keep the rate 1.
    """
    domains = sorted(targets)
    numbered = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "mixing-rows")
    weights = _word_weights(labelled, domains, id_col, text_col, domain_col, rows)
    found = stored(posteriors(numbered.select("row", F.col("doc")[text_col].alias("text")), weights, len(domains)), "posteriors")
    steps = fit_steps(found, [targets[d] for d in domains])
    rated = numbered.join(found.withColumn("rate", _rate(steps)), "row", "left")
    chance = F.pmod(F.xxhash64(F.col("doc")[id_col], F.col("doc")[text_col]), F.lit(1 << 30)) / float(1 << 30)
    nowhere = F.array(*[F.lit(0.0)] * len(domains))
    return rated.select("doc", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("posterior", nowhere).alias("posterior"),
                        F.coalesce("rate", F.lit(1.0)).alias("rate"), F.floor(F.coalesce("rate", F.lit(1.0)) + chance).alias("copies"))


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], **options) -> DataFrame:
    """``docs`` with every document repeated, or left out, according to its copies."""
    rows = mix(docs, labelled, targets, **options).where("copies > 0")
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
