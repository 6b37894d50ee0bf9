"""Phrases whose words occur together far more often than apart, mined by SON partitioning.

The corpus is divided into a few shards.  A phrase that reaches the support in the whole corpus
reaches a proportional part of it in at least one shard.  So every shard is mined completely at
that lower support, and only phrases that are frequent in some shard are counted exactly, over
the whole corpus and by their words.  Candidates whose hash lacks the support in the whole
corpus are dropped before.

Tasks turn their documents into blocks of word numbers.  For mining, the phrases of a block
travel as hashes, each once with its count, to the task that owns their range of hashes in all
shards.  Back to the blocks go the hashes of the locally frequent ones.  A very common phrase
thus costs one entry for each block, however often it occurs.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.llm.repeats import window_hashes
from tradestar.llm.shared import stored

SUPPORT = 10
MOST_WORDS = 3
SHARDS = 4
TOP = 2000
#: A phrase is left out if a longer one accounts for this percentage of its occurrences.
CONTAINED_PERCENT = 50
#: Phrases for each range of hashes; the number of ranges grows with the corpus.
RANGE_PHRASES = 1 << 21
#: Ranges of hashes that one task owns.
TASK_RANGES = 8
#: Bytes of text that are split at once.
SLICE_BYTES = 16_000_000
#: Phrases of a block that are written out as words at once.
SLICE_PHRASES = 200_000

#: Marks and line ends that no phrase crosses become full stops, tabs become blanks, A-Z lower case.
_MARKS = b".,;:!?\n\x0b\x0c\r"
_PREPARED = bytes.maketrans(string.ascii_uppercase.encode() + _MARKS + b"\t", string.ascii_lowercase.encode() + b"." * len(_MARKS) + b" ")


def _packed(data: bytes) -> bytes:
    """Compressed bytes, after their length.  Spark holds several blocks in memory at once, so they stay packed outside the functions below."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _planes(values: np.ndarray) -> bytes:
    """32-bit values by byte planes: small values leave planes of zeros, which compress well."""
    return _packed(values.view(np.uint8).reshape(-1, 4).T.tobytes())


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_unpacked(planes), dtype=np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _steps(rising: np.ndarray) -> bytes:
    """Rising 32-bit values as their differences."""
    return _planes(np.diff(rising, prepend=np.uint32(0)))


def _rising(steps: bytes) -> np.ndarray:
    return np.cumsum(_values(steps), dtype=np.uint32)


class _Numbers(defaultdict):
    """Numbers words from 1 in the order they turn up; 0 is the border between pieces."""

    def __init__(self) -> None:
        super().__init__(self.__len__, {b".": 0})

    def of(self, text: str) -> Iterator[np.ndarray]:
        """The numbers of a text's words, part by part, with a border at the end."""
        whole = text.encode().translate(_PREPARED).replace(b".", b" . ") + b" ."
        start = 0
        while start < len(whole):
            stop = whole.find(b" ", start + SLICE_BYTES)
            stop = len(whole) if stop < 0 else stop
            found = whole[start:stop].split()
            yield np.fromiter(map(self.__getitem__, found), dtype=np.int32, count=len(found))
            start = stop


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents in one language: their distinct words, and all words by number."""
    def block(held: dict[str, tuple[_Numbers, list[np.ndarray]]]) -> pa.RecordBatch:
        numbers = [np.concatenate(parts) for _, parts in held.values()]
        return pa.RecordBatch.from_arrays([
            pa.array(list(held), pa.string()), pa.array([int(np.count_nonzero(n)) for n in numbers], pa.int64()),
            pa.array([_packed(b" ".join(words)) for words, _ in held.values()], pa.binary()), pa.array([_planes(n) for n in numbers], pa.binary())],
            ["lang", "n_words", "words", "numbers"])

    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            if lang not in held:
                held[lang] = _Numbers(), []
            words, parts = held[lang]
            parts.extend(words.of(text))
            size += len(text)
            if size >= SLICE_BYTES:
                yield block(held)
                held, size = {}, 0
    if held:
        yield block(held)


class _Block:
    """The phrases of a block and the keys they are mined by: a range of hashes and 32 bits within it."""

    def __init__(self, lang: str, words: bytes, numbers: bytes, ranges: int):
        self.words = _unpacked(words).split(b" ")
        self.numbers = _values(numbers).view(np.int32)
        seed = xxhash.xxh32_intdigest(lang.encode())
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.words], dtype=np.uint64)[self.numbers]
        self.borders = np.r_[0, np.cumsum(self.numbers == 0)]
        self.ranges = np.uint64(ranges)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases of a number of words start, and their keys."""
        at = np.flatnonzero(self.borders[size:] == self.borders[:-size])
        hashes = window_hashes(self.hashes, size)[at]
        return at, (hashes >> np.uint64(32)) % self.ranges << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)

    def counted(self, at: np.ndarray, size: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """The distinct phrases at these places, by their words, and how often each is among them.

        In a large corpus nearly all phrases of a block are candidates, so they come in slices.
        """
        same = self.numbers[at].astype(np.int64)
        for more in range(1, size):
            same = np.unique(same * len(self.words) + self.numbers[at + more], return_inverse=True)[1]
        _, first, counts = np.unique(same, return_index=True, return_counts=True)
        for start in range(0, len(first), SLICE_PHRASES):
            some = at[first[start:start + SLICE_PHRASES]]
            columns = [self.numbers[some + n].tolist() for n in range(size)]
            yield [b" ".join([self.words[n] for n in phrase]) for phrase in zip(*columns)], counts[start:start + SLICE_PHRASES]


def _sent(most_words: int, ranges: int, most_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every distinct phrase of a block, with its count, to the owner of its range."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, words, numbers in zip(*(batch.column(c) for c in ("block", "lang", "words", "numbers"))):
                own = _Block(lang.as_py(), words.as_py(), numbers.as_py(), ranges)
                keys, counts = np.unique(np.concatenate([own.phrases(size)[1] for size in range(1, most_words + 1)]), return_counts=True)
                counts = np.minimum(counts, most_count).astype(np.min_scalar_type(most_count))
                owner, low = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
                cuts = [0, *(np.flatnonzero(owner[1:] != owner[:-1]) + 1).tolist(), len(keys)]
                spans = [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(owner[a]) for a, _ in spans], pa.int64()), pa.array([block.as_py()] * len(spans), pa.int64()),
                    pa.array([_steps(low[a:b]) for a, b in spans], pa.binary()), pa.array([_packed(counts[a:b].tobytes()) for a, b in spans], pa.binary())],
                    ["range", "block", "phrases", "counts"])

    return send


def _mined(shards: int, support: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Mines whole ranges, shard by shard, and tells each block which of its phrases are frequent in some shard."""
    kind, local_support = np.min_scalar_type(support), -(-support // shards)

    def counted(held: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct phrases of some blocks, with the sums of their counts."""
        phrases, counts = map(np.concatenate, zip((np.empty(0, np.uint32), np.empty(0, kind)), *held))
        order = np.argsort(phrases)
        phrases = phrases[order]
        first = np.flatnonzero(np.r_[True, phrases[1:] != phrases[:-1]][:len(phrases)])
        return phrases[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else np.empty(0, np.int64)

    def settle(owner: int, held: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        frequent, everywhere = [], counted((phrases, counts) for _, phrases, counts in held)
        for shard in range(shards):
            phrases, counts = counted((phrases, counts) for block, phrases, counts in held if block % shards == shard)
            frequent.append(phrases[counts >= local_support])
        # Phrases that share a hash only add to its count, so what lacks the support here lacks it for certain.
        union = np.intersect1d(np.concatenate(frequent), everywhere[0][everywhere[1] >= support])
        found = [(block, phrases[np.isin(phrases, union, assume_unique=True)]) for block, phrases, _ in held]
        found = [(block, _steps(phrases)) for block, phrases in found if len(phrases)]
        return pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.int64()), pa.array([owner] * len(found), pa.int64()), pa.array([p for _, p in found], pa.binary())],
                                          ["block", "range", "phrases"])

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for owner, block, phrases, counts in zip(*(batch.column(c).to_pylist() for c in ("range", "block", "phrases", "counts"))):
                if owner != now and held:
                    yield settle(now, held)
                    held = []
                now = owner
                held.append((block, _rising(phrases), np.frombuffer(_unpacked(counts), dtype=kind)))
        if held:
            yield settle(now, held)

    return mine


def _occurrences(most_words: int, ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The exact count of every candidate in each block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, numbers, frequent in zip(*(batch.column(c) for c in ("lang", "words", "numbers", "frequent"))):
                lang = lang.as_py()
                own = _Block(lang, words.as_py(), numbers.as_py(), ranges)
                wanted = np.concatenate([np.uint64(f["range"]) << np.uint64(32) | _rising(f["phrases"]) for f in sorted(frequent.as_py(), key=itemgetter("range"))])
                for size in range(1, most_words + 1):
                    at, keys = own.phrases(size)
                    near = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                    for phrases, counts in own.counted(at[wanted[near] == keys], size):
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array([size] * len(phrases), pa.int32()),
                                                          pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "n_words", "phrase", "n"])

    return count


def frequent_phrases(blocks: DataFrame, most_words: int = MOST_WORDS, support: int = SUPPORT, shards: int = SHARDS, range_phrases: int = RANGE_PHRASES) -> DataFrame:
    """(lang, n_words, phrase, n): every phrase with at least ``support`` occurrences in its language, counted exactly."""
    ranges = 1 + most_words * (blocks.agg(F.sum("n_words")).first()[0] or 0) // range_phrases
    sent = blocks.select("block", "lang", "words", "numbers").mapInArrow(_sent(most_words, ranges, support), "range long, block long, phrases binary, counts binary")
    tasks = max(ranges // TASK_RANGES, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    owned = sent.repartition(tasks, "range").sortWithinPartitions("range")
    # Once stored, Spark deletes the phrases that were sent here, before the candidates need room.
    local = stored(owned.mapInArrow(_mined(shards, support), "block long, range long, phrases binary"), "frequent-phrases")
    asked = blocks.join(local.groupBy("block").agg(F.collect_list(F.struct("range", "phrases")).alias("frequent")), "block")
    counts = asked.select("lang", "words", "numbers", "frequent").mapInArrow(_occurrences(most_words, ranges), "lang string, n_words int, phrase string, n long")
    return counts.groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= support)


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", most_words: int = MOST_WORDS, support: int = SUPPORT, shards: int = SHARDS,
                 top: int = TOP, contained_percent: int = CONTAINED_PERCENT, range_phrases: int = RANGE_PHRASES) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest score (the
    first of equal ones), ``n`` all words of the language; ``score`` is a million times
    a * a / (l * r), rounded down.  Phrases have 2 to ``most_words`` words and don't cross marks
    or line ends.  One that mostly occurs inside a longer one is left out.  NULL as language
    counts as ``und``; NULL, empty and blank texts have no words; repeated rows count each time.
    """
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].cast("string").alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, "lang string, n_words long, words binary, numbers binary").withColumn("block", F.monotonically_increasing_id()), "phrase-blocks")
    phrases = stored(frequent_phrases(blocks, most_words, support, shards, range_phrases), "phrases")
    candidates = phrases.where("n_words > 1").withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)")).join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumns({"over": F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], "under": exact["l"] * exact["r"]})
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))

    # All phrases inside a longer candidate, by where they start and how many words they have.
    inside = F.expr("""explode(flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1),
                       start -> array_join(slice(split(phrase, ' '), start, size), ' ')))))""")
    longer = candidates.where("n_words > 2").select("lang", inside.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(blocks.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
