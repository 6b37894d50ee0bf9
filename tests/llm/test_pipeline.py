"""The corpus pipeline on made-up documents, with a column named like one of its own."""

from __future__ import annotations

import random

import corpus_pipeline
from tradestar.llm import mixing, simhash


def _documents(spark, parts):
    """Made-up documents: good ones, exact and near copies, junk, NULL, and repeated rows."""
    draw = random.Random(11)
    words = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "ne") for b in ("rat", "sen", "tok", "vil", "dun", "pes")]
    text = lambda n: " ".join(draw.choices(words, k=n)) + "."
    rows = [(n, text(150), "en" if n % 3 else "de") for n in range(60)]
    rows += [(100 + n, rows[n][1], rows[n][2]) for n in range(5)] + [(200 + n, rows[n][1] + " end", rows[n][2]) for n in range(5, 9)]
    rows += [(300, None, "en"), (301, "", None), (302, "spam " * 300, "en"), (303, text(30_000), "en"), (303, text(200), "en")]
    draw.shuffle(rows)
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, quality string").repartition(parts)


def test_stages_keep_columns_and_one_of_each_group(spark, tmp_path):
    docs = _documents(spark, 3)
    source = str(tmp_path)
    docs.write.parquet(f"{source}/documents.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{source}/labels.parquet")
    good = corpus_pipeline.good_documents(spark, docs, source)
    assert good.columns == docs.columns
    kept = {r.doc_id for r in good.collect()}
    assert {300, 301, 302}.isdisjoint(kept) and len(kept) > 50
    final = corpus_pipeline.run(spark, source)
    assert final.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {r.doc_id for r in final.collect()} <= kept


def test_results_do_not_depend_on_how_the_table_is_split(spark):
    def copies(parts):
        docs = _documents(spark, parts)
        return sorted((r.doc_id, r.n_words, r.copies) for r in mixing.mix(docs, docs, {"de": 0.5, "en": 0.5}).select("doc.doc_id", "n_words", "copies").collect())

    def left(parts):
        return sorted((r.doc_id, r.text or "") for r in simhash.drop_near_duplicates(_documents(spark, parts)).collect())

    assert copies(1) == copies(7)
    assert left(1) == left(7)
    assert {n for n, _ in left(2)} >= set(range(60))  # of copies, the smallest id stays
