"""Byte-level BPE encoding and decoding of whole documents.

Tasks encode their batches with a pair occurrence index: it maps each mergeable pair of
symbols to all its positions in the batch's distinct words.  The active ranks are applied in
ascending order, each at all its positions at once, and the lists of the pairs that a merge
creates next to it are updated.  A pair that a merge creates always has a later rank, so the
result is that of merging word by word.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split that the byte-level pre-tokenizer applies.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: Texts of Latin letters, ASCII and common punctuation, which the faster pattern below splits alike.
LATIN_TEXT = re.compile(f"[\0-\x7f{LATIN}\u2010-\u2027\u20ac]*")
LATIN_WORDS = re.compile(f" ?[{LATIN}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\t-\r {LATIN}0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: Bytes that the words remembered by a task may take; beyond them only those of the last block stay.
REMEMBERED_BYTES = 64_000_000
#: Bytes that a remembered word takes beside its text and ids.
WORD_BYTES = 180
#: Characters that are indexed together, which bounds a task's memory.
BLOCK_CHARS = 4_000_000
#: Documents that are encoded, decoded and digested together.
SLICE_ROWS = 1000
NO_RANK = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Codec:
    """A tokenizer file's vocabulary, with the pair occurrence index that encodes by it."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        vocab, letters = data["model"]["vocab"], _byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocab.items()}
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in special.items()}
        self.special = {token: np.uint32(i).tobytes() for token, i in special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.left, self.right = (np.array([vocab[m[side]] for m in merges], dtype=np.int64) for side in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        keys = self.left << 32 | self.right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]
        self.byte_ids = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.known, self.size = dict(self.special), 0

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian 32-bit integers."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        symbol = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        none = len(symbol)  # stands for "no neighbour"
        after, before = np.arange(1, none + 2), np.arange(-1, none)
        after[ends - 1], before[ends - lengths] = none, none
        rank = np.full(none + 1, NO_RANK)
        inner = np.flatnonzero(after[:none] < none)
        rank[inner] = self.ranks(symbol[inner], symbol[inner + 1])
        fresh = np.zeros(none + 1, dtype=bool)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Add positions to the lists of the pairs that start there."""
            at = at[rank[at] < NO_RANK]
            if len(at):
                at = at[np.argsort(rank[at], kind="stable")]
                own = rank[at]
                cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
                for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                    r = int(own[low])
                    if r not in index:
                        index[r] = []
                        heapq.heappush(active, r)
                    index[r].append(at[low:high])

        enter(inner)
        while active:
            r = heapq.heappop(active)
            lists = index.pop(r)
            at = np.concatenate(lists) if len(lists) > 1 else lists[0]
            at = at[rank[at] == r]
            if self.left[r] == self.right[r] and len(at) > 1:
                at = self._apart(np.sort(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone], rank[gone] = self.merged[r], -1, NO_RANK
            after[at] = after[gone]
            before[after[at]] = at
            fresh[at] = True
            ahead = before[at]
            at = np.concatenate([at, ahead[~fresh[ahead] & (ahead < none)]])
            fresh[at] = False
            nearby = after[at]
            rank[at] = np.where(nearby < none, self.ranks(symbol[at], symbol[np.minimum(nearby, none - 1)]), NO_RANK)
            enter(at)
        alive = symbol >= 0
        stops = (4 * np.cumsum(alive)[ends - 1]).tolist()
        ids = symbol[alive].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of positions that follow each other, as in a run of one symbol, every second one."""
        first = np.flatnonzero(np.r_[True, after[at[:-1]] != at[1:]])
        run = np.repeat(first, np.diff(np.r_[first, len(at)]))
        return at[(np.arange(len(at)) - run) % 2 == 0]

    def _learn(self, used: set[str]) -> None:
        """Remember the token ids of the words of a block, merging those not known yet."""
        new = list(used.difference(self.known))
        ids = self.merge([w.encode() for w in new])
        self.size += sum(map(len, new)) + sum(map(len, ids)) + WORD_BYTES * len(new)
        if self.size > REMEMBERED_BYTES:
            self.known = self.special | {w: self.known[w] for w in used if w in self.known}
            self.size = sum(len(w) + len(i) + WORD_BYTES for w, i in [*self.known.items(), *zip(new, ids)])
        self.known.update(zip(new, ids))

    def _words(self, text: str) -> list[str]:
        split = LATIN_WORDS.findall if LATIN_TEXT.fullmatch(text) else WORDS.findall
        if not self.special_split or not any(s in text for s in self.special):
            return split(text)
        return [w for part in self.special_split.split(text) for w in ([part] if part in self.special else split(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian 32-bit integers."""
        ids, start, held = [], 0, 0
        for end, text in enumerate(texts, 1):
            held += len(text)
            if held >= BLOCK_CHARS or end == len(texts):
                ids += self._encode_block(texts[start:end])
                start, held = end, 0
        return ids

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        split = [self._words(text) for text in texts]
        self._learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, found)) for found in split]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=1)
def codec(spec: str) -> Codec:
    """One codec for each worker process, kept from task to task."""
    return Codec(spec)


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_ids(text: Column, spec: str) -> Column:
    """The token ids of a text as a binary of little-endian 32-bit integers; NULL counts as empty.

    Strings of special tokens in the text become those tokens; none is added.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(codec(spec).encode(batch.to_pylist()), pa.binary())

    return encode(F.coalesce(text, F.lit("")))


def decoded(ids: Column, spec: str) -> Column:
    """The text of a binary of token ids, special tokens included; NULL stays NULL."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if i is None else codec(spec).decode(i) for i in batch.to_pylist()], pa.string())

    return decode(ids)


def round_trip_digests(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every text; NULL counts as empty.

    Encoding, decoding and digests happen in one Python pass over small slices, so a task
    never holds the ids of more than a few hundred documents, or of one long one.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec)
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, SLICE_ROWS):
                for ids in own.encode([t or "" for t in batch.column("text").slice(at, SLICE_ROWS).to_pylist()]):
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            counts, encoded, back = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(back, pa.string())],
                                             ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
