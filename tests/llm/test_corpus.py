"""The corpus operators on small made-up rows, against brute force, round trips and known labels."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradestar.llm import bpe, exact_dedup, jobs, mixing, pseudonyms, quality_rules, repeats, simhash, training_order, url_rules, weak_labels

SCHEMA = "doc_id long, text string, slot string, quality string"


def documents(spark, texts):
    """Documents 1, 2 ... with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "q") for i, t in enumerate(texts, 1)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: NULL, empty, blank, one word, repeats inside and across, and a very long one."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(draw.choices(words, k=60))
    own = lambda n: " ".join(draw.choices(words, k=n))
    return [None, "", " \n\t ", "one", own(34), f"{own(50)} {passage}\n{own(9)}", f"{passage} {own(80)}", f"{passage} x {passage}", "same " * 90,
            own(60_000), "copy " + passage, "copy " + passage]


def test_exact_groups(spark, odd_texts):
    docs = documents(spark, odd_texts)
    rows = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, bucket_chars=1000).collect()}
    groups = {}
    for i, text in enumerate(odd_texts, 1):
        groups.setdefault(text or "", []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(ids), len(ids), i == max(ids))
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_passages_match_brute_force(spark, odd_texts):
    split = [(t or "").split() for t in odd_texts]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeats.without_repeats(documents(spark, odd_texts), bucket_words=5000).collect()}
    for doc_id, words in enumerate(split, 1):
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        left = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].text) == (len(words), len(gone), left)
    assert repeats.without_repeats(documents(spark, odd_texts).limit(0)).count() == 0


@pytest.mark.parametrize("copies", [2, 5000])
def test_copies_of_a_passage_travel_once_a_block(copies):
    words = np.tile(np.arange(40, dtype=np.uint64), copies)
    starts = np.arange(len(words) - 34) % 40 < 6
    sent = repeats.distinct_windows(7, words, 35, starts, starts, buckets=1)
    assert sent.num_rows == 1 and len(sent.column("hashes")[0].as_py()) == 6 * 8
    assert sent.column("marks")[0].as_py() == bytes([3] * 6)  # each occurs again, and is indexed


def test_near_duplicates_match_brute_force(spark, odd_texts):
    prints = [simhash.fingerprint(t) for t in odd_texts]
    root = list(range(1, len(prints) + 1))
    for _ in prints:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    docs = documents(spark, odd_texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()} == {
        i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, root), 1)}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(root))


def test_quality_measures(spark, odd_texts):
    docs = documents(spark, odd_texts).drop("quality")
    rows = {r.doc_id: r.quality for r in quality_rules.judge(docs, docs.select("doc_id")).collect()}
    assert [rows[i].n_words for i in range(1, 5)] == [0, 0, 0, 1] and all(rows[i].base_failed for i in range(1, 5))
    assert rows[9].n_repeat_words == 90 and rows[9].base_failed
    assert rows[8].n_repeat_words == 120 and rows[10].n_repeat_words == 0


def test_bpe_matches_the_tokenizers_library(spark, odd_texts):
    import os

    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t or "" for t in odd_texts] + ["l'été  à\u00a0Zürich — 12,5 €\r\n\t<|endoftext|>aaaaaaa", "\U0001f600 x\u0000y"]
    codec = bpe.codec(bpe.tokenizer_spec())
    for text, ids in zip(texts, codec.encode(texts)):
        wanted = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, dtype="<u4").tolist() == wanted
        assert codec.decode(ids) == known.decode(wanted, skip_special_tokens=False)


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the card number is a public test number.
    texts = ["pay 4111 1111 1111 1111 or 4111111111111111 on 2020-02-29", "4111111111111112 2021-02-30 1.2.3.999", "call +1 (017) 555-7713, a.b@mail.example.com",
             "from 10.1.2.3 again 2020-02-29", None, "", "nothing here"]
    docs = documents(spark, texts)
    out = [r.text for r in pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()]
    assert [out[i] for i in (1, 4, 5, 6)] == [texts[i] for i in (1, 4, 5, 6)]
    _, a, b, c, d, _, e, _, day = out[0].split(" ")
    assert a + b + c + d == e != "4111111111111111" and day == out[3].split(" ")[-1] != "2020-02-29"
    assert "555-7713" not in out[2] and "a.b@" not in out[2] and "10.1.2.3" not in out[3]
    every = spark.range(17 * 4297).select(pseudonyms.permuted(F.col("id"), 17, 4297, "k", "date").alias("x"))
    assert tuple(every.agg(F.countDistinct("x"), F.min("x"), F.max("x")).first()) == (73049, 0, 73048)


def test_every_format_gets_a_pseudonym_of_its_own_format(spark):
    # Made-up personal data; the card number is a public test number.
    values = ["+15551234567", "555 123 4567", "+33 1 23 45 67 89", "01 23 45 67 89", "+34 612 345 678", "612 345 678", "+49 (0)30 12345678", "030 12345678",
              "0171/1234567", "31.12.1985", "12/31/1985", "31/12/1985", "05/06/1985", "3782 822463 10005", "123-45-6789"]
    docs = documents(spark, [t for v in values for t in (f"a {v}, b", v)])
    out = [r.text for r in pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()]
    for value, whole, alone in zip(values, out[::2], out[1::2]):
        assert whole == f"a {alone}, b" and alone != value
        assert re.sub(r"\d", "0", alone) == re.sub(r"\d", "0", value)
        kind = next(k for k, p in pseudonyms.PATTERNS.items() if re.fullmatch(p, value))
        assert re.fullmatch(pseudonyms.PATTERNS[kind], alone)


def test_dates_and_identity_numbers_are_permuted(spark):
    days = [date(1900, 1, 1) + timedelta(i) for i in range(0, 73049, 97)]
    values = [d.strftime("%d.%m.%Y") for d in days] + [f"{a}-{g:02}-6789" for a in (665, 667, 899) for g in range(1, 100)]
    wrong = ["31.02.1985", "000-45-6789", "666-45-6789", "3782 822463 10006", "1 612 345 678"]  # made up to fail their checks
    out = [r.text for r in pseudonyms.pseudonymised(documents(spark, values + wrong), "k").orderBy("doc_id").collect()]
    assert out[len(values):] == wrong and len(set(out)) == len(out)
    assert all(datetime.strptime(t, "%d.%m.%Y") for t in out[:len(days)])
    assert all(re.fullmatch(pseudonyms.PATTERNS["identity"], t) for t in out[len(days):len(values)])


def test_no_two_dates_share_a_pseudonym(spark):
    days = [date(1900, 1, 1) + timedelta(i) for i in range(0, 73049, 37)]
    late = [d for d in days if d.day > 12] + [date(1985, 12, 31), date(2000, 2, 29)]
    for usual, other in (("%m/%d/%Y", "%d/%m/%Y"), ("%d.%m.%Y", "%m.%d.%Y")):
        values = [d.strftime(usual) for d in days] + [d.strftime(other) for d in late]
        out = [r.text for r in pseudonyms.pseudonymised(documents(spark, values), "k").orderBy("doc_id").collect()]
        assert len(set(out)) == len(set(values))
        assert all(datetime.strptime(t, usual) for t in out[:len(days)]) and all(datetime.strptime(t, other).day > 12 for t in out[len(days):])
    texts = ["2024/03/05", "on 2024.03.05.", "https://example.org/2024/03/05/a"]  # a web address isn't personal
    out = [r.text for r in pseudonyms.pseudonymised(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert re.fullmatch(r"\d{4}/\d\d/\d\d", out[0]) and out[0] != texts[0] and out[1] == f"on {out[0].replace('/', '.')}." and out[2] == texts[2]


def fault(text):
    """The kind of fault that a text labelled as bad has."""
    words, blanks = text.split(), max(sum(map(text.count, " \n\t")), 1)
    if len(words) > 9 and len(set(zip(words, words[1:], words[2:]))) < len(words) / 2:
        return "shouting" if "!!" in text else "repeated words"
    marks = {"symbols": sum(map(text.count, "#*$%&<>")), "separators": text.count("|"), "shouting": text.count("!")}
    kind = max(marks, key=marks.get)
    return kind if marks[kind] > 0.1 * blanks else "other"


def test_classifier_finds_labelled_faults(spark):
    """The labels aren't used in training, so all of them are held out."""
    labelled = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet").join(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet"), "doc_id")
    rows = labelled.join(jobs.weak_quality(spark, data_dir("sf0.01")), "doc_id").select("text", "quality", "kept").collect()
    right = {}
    for r in rows:
        right.setdefault("good" if r["quality"] == 1 else fault(r["text"]), []).append(r["kept"] == (r["quality"] == 1))
    shares = {kind: sum(found) / len(found) for kind, found in right.items()}
    assert shares["good"] > 0.98 and all(shares[kind] > 0.9 for kind in ("symbols", "shouting", "separators", "repeated words")), shares
    assert sum(r["quality"] == 0 and not r["kept"] for r in rows) > 0.9 * sum(r["quality"] == 0 for r in rows)
    assert weak_labels.score(documents(spark, ["a"]).limit(0).drop("quality")).count() == 0


def test_mixing_meets_its_targets(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    mixed = mixing.mix(docs, docs, jobs.LANGUAGE_TARGETS)
    sums = mixed.agg(F.sum("n_words"), *(F.sum(F.col("rate") * F.col("n_words") * F.col("posterior")[k]) for k in range(4)), F.min("rate")).first()
    assert np.allclose(np.array(sums[1:5]) / sums[0], [jobs.LANGUAGE_TARGETS[d] for d in sorted(jobs.LANGUAGE_TARGETS)], atol=1e-5) and sums[5] >= 0
    assert mixing.mix(docs.limit(0), docs, jobs.LANGUAGE_TARGETS).count() == 0


def test_longest_url_rule_wins(spark):
    urls = ["http://A.Example.org/es/x?q", "https://example.org/en/12", "x://b.com/fr/1#f", "x://b.com/de", "x://b.com/de/", "x://notexample.org/es/", "no scheme", None, ""]
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r.judged) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[i][2:] for i in range(9)] == [("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), (None, "allow"), ("com/de/", "block"),
                                              ("org/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert got[0][:2] == ("a.example.org", "/es/x") and got[7][:2] == ("", "")


def test_training_order(spark, odd_texts):
    for total in (1, 2, 3, 1000, 4097):
        assert sorted(training_order.slots(np.arange(total), total, 7)) == list(range(total))
    spec = bpe.tokenizer_spec()
    rows = training_order.materialise(documents(spark, odd_texts), spec, 7, sequence_tokens=64, shard_sequences=100).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows))) and [r.byte_offset for r in rows] == [r.slot % 100 * 128 for r in rows]
    stored = [next(training_order.read_shard(r.file, r.byte_offset, 64)) for r in rows]
    tokens = Counter(t for r, s in zip(rows, stored) for t in s[:r.n_tokens].tolist())
    ids = bpe.codec(spec).encode([t or "" for t in odd_texts])
    assert tokens == Counter(np.frombuffer(b"".join(ids), dtype="<u4").tolist()) + Counter({50256: len(odd_texts)})
    assert len(list(training_order.read_shard(rows[0].file, 0, 64))) == min(100, len(rows))


def test_quality_measures_match_brute_force(spark, odd_texts):
    made_up = ["# a | b\n# a | b\n \n \nlast <line>", " ".join("abcdefghij" * 3), "é \u00a0x \x0b y\x0cz", "\n".join(["one two three four five six seven eight nine"] * 4)]
    texts = odd_texts + made_up
    docs = documents(spark, texts).drop("quality")
    got = {r.doc_id: r.quality for r in quality_rules.judge(docs, docs.select("doc_id")).collect()}
    for doc_id, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {j for i, window in enumerate(windows) if often[window] > 1 for j in range(i, i + 8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                    len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        own = got[doc_id]
        assert (own.n_words, own.word_chars, own.n_symbols, own.n_dup_lines, own.n_repeat_words, own.base_failed) == expected, doc_id
        assert not (own.kept and own.base_failed)
