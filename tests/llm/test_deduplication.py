"""Exact and near duplicates against brute force over all pairs."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from casestar.llm.exact_dedup import exact_duplicates, merge_digests, text_digests
from tests.llm.rows import ascii_lower, documents, texts_of, words


def test_exact_duplicates_match_brute_force(spark):
    docs = documents(spark).repartition(5)
    texts = texts_of(docs)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[ascii_lower(text)].append(doc_id)
    for largest, pick in ((True, max), (False, min)):
        rows = exact_duplicates(docs, largest).collect()
        assert len(rows) == len(texts)
        for r in rows:
            same = groups[ascii_lower(texts[r.doc_id])]
            digest = hashlib.sha256(ascii_lower(texts[r.doc_id]).encode()).hexdigest()
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (pick(same), len(same), r.doc_id == pick(same), digest)


def test_a_missing_id_leaves_long_ids_whole(spark):
    long, least, most = 2**62 + 1, -(2**63), 2**63 - 1
    rows = [(None, "a"), (long, "a"), (long + 2, "b"), (None, "c"), (None, "c"), (least, "d"), (None, "d"), (most, "e"), (None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for largest in (True, False):
        got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, largest).collect()), key=str)
        want = [(long, long, 2, True), (None, long, 2, False), (long + 2, long + 2, 1, True), (None, None, 2, True), (None, None, 2, True)]
        want += [(least, least, 2, True), (None, least, 2, False), (most, most, 2, True), (None, most, 2, False)]
        assert got == sorted(want, key=str)


def test_digest_runs_merge_alike_for_any_number_of_ranges(spark):
    digests = text_digests(documents(spark).repartition(7)).cache()
    one, many = ({tuple(r) for r in merge_digests(digests, True, n).collect()} for n in (1000, 3))
    assert one == many


def _shingles(text):
    found = words(ascii_lower(text))
    width = min(5, len(found))
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set()
