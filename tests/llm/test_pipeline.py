"""The stages of the document pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, texts_of


def test_unlabelled_documents_with_letters_stay(spark):
    docs = documents(spark)
    kept = texts_of(corpus_pipeline.keep_known_languages(spark, docs, ""))
    assert kept == {i: t for i, t in texts_of(docs).items() if any(map(str.isalpha, t or ""))}


def test_rows_that_share_or_lack_an_id_are_documents_of_their_own(spark):
    a, b, c = ("one two three four five six", "seven eight nine ten eleven", "twelve thirteen fourteen")
    rows = [(5, a), (5, b), (9, a), (7, c), (7, c), (None, a), (None, "no id")]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string")
    keyed = corpus_pipeline.keep_known_languages(spark, docs, "")
    for start in (docs, corpus_pipeline.materialize(keyed)):
        for stage, first in ((corpus_pipeline.drop_exact_copies, (9, a)), (corpus_pipeline.drop_near_copies, (5, a))):
            kept = [(r.doc_id, r.text) for r in stage(spark, start, "").collect()]
            assert sorted(kept, key=str) == sorted([first, (5, b), (7, c), (None, "no id")], key=str)


def test_all_stages_pack_the_documents_that_stay(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    pieces = sorted(corpus_pipeline.run(spark, sf0001).collect(), key=lambda p: (p.sequence_id, p.offset))
    ends, tokens = {}, {}
    for p in pieces:
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
        tokens.setdefault(p.doc_id, [p.doc_tokens, 0])[1] += p.length
    assert max(ends.values()) <= 1024 and all(whole == packed for whole, packed in tokens.values())
    left = [docs[i].encode().lower() for i in tokens]
    assert len(left) == len(set(left)) and len(docs) / 2 < len(left) < len(docs)
