"""Aligned tokens against comparing all byte ranges of both sides."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
import tokenizers

from casestar.llm import token_alignment
from tests.llm.rows import documents, texts_of


def _ranges(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, pieces[: i + 1])) for i in range(len(pieces))]
    return list(zip([0, *ends], ends))


def _plain(texts, folder):
    """Per text: ids of both sides, their groups as text, and the linked id pairs."""
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    symbols, found = token_alignment.load_encoding(f"{folder}/byte_bpe_50k.json"), {}
    for doc_id, text in texts.items():
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = [symbols.decode_single_token_bytes(i) for i in a]
        names = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found[doc_id] = ([], [], "", Counter())
            continue
        a_ranges, b_ranges = _ranges(a_bytes), _ranges(b_bytes)
        cuts = sorted({end for _, end in a_ranges} & {end for _, end in b_ranges})
        groups = []
        for start, end in zip([0, *cuts], cuts):
            inside = lambda ids, ranges: ",".join(str(i) for i, (s, e) in zip(ids, ranges) if start <= s and e <= end)
            groups.append(inside(a, a_ranges) + "|" + inside(b, b_ranges))
        links = Counter((i, j) for i, (s, e) in zip(a, a_ranges) for j, (t, u) in zip(b, b_ranges) if s < u and t < e)
        found[doc_id] = (a, b, ";".join(groups), links)
    return found


def _expected(texts, folder):
    plain = _plain(texts, folder)
    total = sum((links for *_, links in plain.values()), Counter())
    best = Counter()
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    return {
        doc_id: (
            len(a), len(b), groups.count(";") + 1 if groups else 0, links.total(),
            sum(n for p, n in links.items() if total[p] == best[p[1]]), sum(n * total[p] for p, n in links.items()),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for doc_id, (a, b, groups, links) in plain.items()
    }


def _scored(docs, folder):
    aligned = token_alignment.materialize(token_alignment.align_texts(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    scores = {r.row: (r.n_best, r.count_sum) for r in token_alignment.score_links(aligned, token_alignment.count_pairs(aligned)).collect()}
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, *scores.get(r.row, (0, 0)), r.groups_sha256) for r in aligned.collect()}


def test_alignment_equals_comparing_all_ranges(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    docs = documents(spark).where("length(text) < 3000 OR text IS NULL")
    added = ["▁x", "日本語 <|endoftext|> <s> </s>\x00", "  two\n\n\n lines  ", "é ﬁ ½", "<0x41>", " "]
    docs = docs.unionByName(spark.createDataFrame([(900 + i, t) for i, t in enumerate(added)], "doc_id long, text string"), allowMissingColumns=True)
    want = _expected(texts_of(docs), folder)
    assert _scored(docs, folder) == want
    # With room for few frequent pairs, the others are joined and give the same.
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 20)
    assert _scored(docs, folder) == want
    assert _scored(docs.limit(0), folder) == {}


def test_long_texts_keep_their_bytes(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(1, " " * 1_000_000 + "x"), (2, "word " * 200_000)]
    found = _scored(spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert found[2][0] > 200_000 and found[1][0] > 1000
