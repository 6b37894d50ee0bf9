"""Quality rules: text measures, and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed one- and two-word grams are estimated, one from trusted
documents and one from the whole corpus.  A document's score is its mean log-likelihood
ratio per gram, which doesn't depend on its length, and every document is held to the same
threshold.  Words that trusted text hardly has, such as words run together with symbols,
pull the score down.

Everything is a DataFrame expression; the only table that is broadcast is the bounded
sample of trusted ids, and the weights are one array of ``buckets`` numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.llm.ngrams import joined_hashes, total_weight, weight_array, word_hashes
from tradestar.llm.shared import bind, fixed_sample, words

BUCKETS = 1 << 16
#: Trusted documents that the target multinomial is estimated from, at most.
TRUSTED_ROWS = 20_000
#: The least mean log-likelihood ratio of a document that stays, in nats per gram.
LEAST_RATIO = -0.11
#: Grams added to what each bucket has in trusted text and to what it would have at the
#: corpus's rates, so that words a small corpus has a few times hardly count.
PRIOR_GRAMS = 20
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
_HELD = "gram weights of the corpus"


def _covered_words(windows: Column) -> Column:
    """The words in windows whose hash occurs at least twice; ``windows`` holds the hash at each start."""
    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated(pairs: Column) -> Column:
        same = lambda pair, i: F.coalesce(F.get(pairs, i)["h"] == pair["h"], F.lit(False))
        return F.filter(pairs, lambda pair, i: same(pair, i - 1) | same(pair, i + 1))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    starts = F.sort_array(F.transform(bind(pairs, repeated), lambda pair: pair["at"]))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(bind(starts, covered))


def _measures(text: Column, weights: Column, buckets: int) -> Column:
    """All measures of a text in one struct."""
    def of_hashes(one: Column) -> Column:
        return bind(joined_hashes(one, 1), lambda two: F.struct(
            (total_weight(one, weights, buckets) + total_weight(two, weights, buckets)).alias("ratio"),
            bind(joined_hashes(joined_hashes(two, 2), 4), _covered_words).cast("long").alias("n_repeat_words")))

    def of_words(found: Column) -> Column:
        letters = bind(F.array_join(found, ""), lambda all_: F.struct(
            F.length(all_).cast("long").alias("word_chars"),
            (F.length(all_) - F.length(F.regexp_replace(all_, SYMBOLS, ""))).cast("long").alias("n_symbols")))
        return F.struct(F.size(found).cast("long").alias("n_words"), letters.alias("letters"), bind(word_hashes(found), of_hashes).alias("grams"))

    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = bind(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))
    return F.struct(bind(words(text), of_words).alias("words"), repeated_lines.alias("n_dup_lines"))


def gram_weights(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, buckets: int = BUCKETS, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """(bucket, weight): the log-likelihood ratio of each bucket, trusted against corpus.

    The corpus counts cover all documents.  Of ``trusted``, a table of ids, the
    ``trusted_rows`` ids with the smallest hash are used.
    """
    ids = fixed_sample(trusted.select(F.col(id_col).alias("id")), trusted_rows)
    marked = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(ids.withColumn("trusted", F.lit(1))), "id", "left")
    grams = bind(word_hashes(words(F.col("text"))), lambda one: F.concat(one, joined_hashes(one, 1)))
    counts = (marked.select("trusted", F.explode(grams).alias("gram")).groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket"))
              .agg(F.count("trusted").alias("target"), F.count("*").alias("raw")))
    counts = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left").fillna(0)
    totals = counts.agg(F.sum("target").alias("t"), F.sum("raw").alias("r"))
    expected = F.col("raw") * F.coalesce(totals.select(F.col("t") / F.nullif("r", F.lit(0))).scalar(), F.lit(0.0))
    return counts.select("bucket", F.log((F.col("target") + PRIOR_GRAMS) / (expected + PRIOR_GRAMS)).alias("weight"))


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_ratio: float = LEAST_RATIO,
          buckets: int = BUCKETS, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """``docs`` with a struct column ``quality`` of its measures, ``base_failed``, ``ratio`` and ``kept``.

    ``trusted`` holds the ids of trusted documents.  NULL and blank texts have no words and
    fail the base rules: at least 20 words, at most 30 % of them in repeated 8-word windows.
    Without trusted documents all ratios are zero, so the base rules decide.
    """
    weights = gram_weights(docs, trusted, id_col, text_col, buckets, trusted_rows)
    array = weight_array(weights)

    def verdict(m: Column) -> Column:
        n = m["words"]["n_words"]
        repeated = m["words"]["grams"]["n_repeat_words"]
        failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n)
        ratio = F.when(n > 0, m["words"]["grams"]["ratio"] / (2 * n - 1)).otherwise(F.lit(0.0))
        return F.struct(n.alias("n_words"), m["words"]["letters"]["word_chars"].alias("word_chars"), m["words"]["letters"]["n_symbols"].alias("n_symbols"),
                        m["n_dup_lines"].alias("n_dup_lines"), repeated.alias("n_repeat_words"), failed.alias("base_failed"),
                        (~failed & (ratio >= least_ratio)).alias("kept"), ratio.alias("ratio"))

    # A subquery can't stand inside a lambda, so the array passes through a column first.
    held = docs.select("*", array.alias(_HELD))
    return held.select(*(docs[c] for c in docs.columns), bind(_measures(docs[text_col], F.col(_HELD), buckets), verdict).alias("quality"))
