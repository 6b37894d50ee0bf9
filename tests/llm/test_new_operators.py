"""Packing, manifests and collocations on made-up rows, against brute force and the tokenizers library."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradestar.llm import bpe, collocations, merkle, packing
from tradestar.llm.tokens import encoder

SCHEMA = "doc_id long, lang string, text string, ids string, place string, root string, words string"


def table(spark, rows):
    """Documents (doc_id, lang, text) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: NULL, empty, blank and very long texts, special tokens, repeated rows, no language."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", " \n\t ", "one", "x<|endoftext|>y", "same. " * 4000, " " * 300_000 + "end", "Ünï " * 50]
    texts += ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(draw.randrange(1, 900))) for _ in range(60)]
    return [(n, draw.choice(["en", "de", "", None]), t) for n, t in enumerate([*texts, *texts[-3:]])] + [(3, "en", "one")]


def test_library_encoder_gives_the_same_ids(rows):
    spec = bpe.tokenizer_spec()
    texts = [t or "" for _, _, t in rows]
    assert [encoder(spec)(t).astype("<u4").tobytes() for t in texts] == bpe.codec(spec).encode(texts)


def test_packed_pieces_fill_sequences_without_gaps(spark, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for _, _, t in rows)
    pieces = packing.pack(table(spark, rows), bpe.tokenizer_spec(), sequence_tokens=256).collect()
    ends, sequences, docs = Counter(), {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id] and len(p.ids) == 4 * p.length
        ends[p.sequence_id] += p.length
        sequences.setdefault(p.doc_id, []).append(p)
    assert max(ends.values()) <= 256
    for doc_id, own in sequences.items():
        if doc_id != 3:  # the id that two rows share
            own.sort(key=lambda p: p.piece)
            assert [p.start for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
            docs[doc_id] = b"".join(p.ids for p in own)
    assert Counter(docs.values()) == expected - Counter([bytes(p.ids) for p in sequences[3]])
    assert len(ends) <= 1.01 * -(-sum(ends.values()) // 256) + 1
    assert packing.pack(table(spark, rows).limit(0), bpe.tokenizer_spec()).count() == 0


def test_plan_uses_every_piece_once_and_finds_exact_fills():
    draw = np.random.default_rng(3)
    for size in (4, 30, 200):
        for _ in range(15):
            counts = np.r_[0, draw.integers(0, 9, size)] * draw.integers(0, 2, size + 1)
            used = np.zeros_like(counts)
            for many, held in packing.plan(counts):
                assert sum(n * each for n, each in held.items()) <= size
                for n, each in held.items():
                    used[n] += many * each
            assert (used == counts).all()
    exact = np.zeros(101, dtype=np.int64)
    exact[[60, 25, 15, 70, 30]] = 1000
    assert sum(many for many, _ in packing.plan(exact)) == 2000


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][n:n + 8]) for n in range(0, len(levels[-1]), 8)])
    return levels


def test_proofs_lead_to_the_root_and_notice_changes(spark, rows):
    many = [(n, "big", str(n)) for n in range(1000, 6000)]  # more than one block
    docs = table(spark, rows + many)
    leaves = docs.select("*", merkle.digest(docs.doc_id, docs.lang, docs.text).alias("leaf"))
    proven = merkle.prove(leaves, "leaf", "lang", "doc_id")
    leaf, proof = F.col("row.leaf"), F.col("proof")
    got = proven.select("row.*", "subroot", F.col("proof").alias("path"), proven.root.alias("top"), merkle.folded(leaf, proof).alias("same"),
                        merkle.folded(F.sha2(leaf, 256), proof).alias("other")).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for row in sorted(rows + many, key=lambda r: (r[0], _hash(*map(field, r)))):
        trees.setdefault(row[1], []).append(_hash(*map(field, row)))
    roots = {lang: _levels(own)[-1][0] for lang, own in trees.items()}
    top = _levels([roots[lang] for lang in sorted(roots, key=lambda v: (v is not None, v or ""))])[-1][0]
    assert len(got) == len(rows + many)
    assert all(r.subroot == roots[r.lang] and r.top == r.same == top != r.other for r in got)
    assert {len(r.path) for r in got if r.lang == "big"} == {len(_levels(trees["big"])) - 1 + 1}
    assert merkle.prove(leaves.limit(0), "leaf", "lang", "doc_id").count() == 0


@pytest.mark.parametrize("shards", [1, 4, 20])
def test_collocations_match_brute_force(spark, rows, shards):
    found, total = Counter(), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found.update((lang, tuple(words[n:n + size])) for size in (1, 2, 3) for n in range(len(words) - size + 1))
    frequent = {k: a for k, a in found.items() if len(k[1]) > 1 and a >= 5}
    expected = {}
    for (lang, phrase), a in frequent.items():
        if not any(100 * b >= 50 * a for (other, longer), b in frequent.items() if other == lang and len(longer) > len(phrase) and phrase in (longer[:2], longer[1:])):
            score, cut = min((10**6 * a * a // (found[lang, phrase[:k]] * found[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
            expected.setdefault(lang, []).append((-score, -a, " ".join(phrase), found[lang, phrase[:cut]], found[lang, phrase[cut:]]))
    expected = {(lang, n, p, -a, left, right, total[lang], -s) for lang, own in expected.items() for n, (s, a, p, left, right) in enumerate(sorted(own)[:50], 1)}
    got = collocations.collocations(table(spark, rows).repartition(5), support=5, shards=shards, top=50, range_phrases=3000)
    assert {tuple(r) for r in got.collect()} == expected
    assert collocations.collocations(table(spark, rows).limit(0)).count() == 0


def test_phrases_sent_for_mining_are_not_kept_while_candidates_are_counted(spark, rows):
    texts = table(spark, rows).selectExpr("coalesce(lang, 'und') lang", "text")
    blocks = texts.mapInArrow(collocations._blocks, "lang string, n_words long, words binary, numbers binary").withColumn("block", F.monotonically_increasing_id())
    plan = collocations.frequent_phrases(blocks)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2  # the blocks and their exact counts


def test_frequent_phrases_of_a_block_come_in_slices(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_PHRASES", 100)
    text = " ".join(f"w{n}" for n in range(1000))
    (block,) = collocations._blocks(iter([pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})]))
    lang, _, words, numbers = (block.column(c)[0].as_py() for c in range(4))
    steps = collocations._steps(np.sort(collocations._Block(lang, words, numbers, 1).phrases(2)[1]).astype(np.uint32))
    asked = pa.RecordBatch.from_pydict({"lang": [lang], "words": [words], "numbers": [numbers], "frequent": [[{"range": 0, "phrases": steps}]]})
    found = list(collocations._occurrences(2, 1)(iter([asked])))
    assert max(batch.num_rows for batch in found) == 100
    assert sum(batch.num_rows for batch in found) == 999
    assert len(words) + len(numbers) < len(text)
