"""Token encoders against the tokenizers library, and packing against its own rules."""

from __future__ import annotations

import os
import random

import numpy as np
import tokenizers

from casestar.llm import bpe_stream, packing
from tests.llm.rows import documents, texts_of


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_transducer_encodes_and_decodes_like_the_library():
    draw = random.Random(9)
    mine, theirs = bpe_stream.load_tokenizer(_path("word_bpe_49k.json")), tokenizers.Tokenizer.from_file(_path("word_bpe_49k.json"))
    texts = ["a" * n for n in range(150)] + ["ab" * 900, "ΑΣ ΟΔΟΣ İ ½² 日本", "x<|endoftext|>y", "it's I'LL", "", "é \x1c\x85", "word " * 30_000]
    texts += ["".join(draw.choice("aeinorsth!?. é") for _ in range(draw.randint(1, 300))) for _ in range(1500)]
    for text in texts:
        want = theirs.encode(text, add_special_tokens=False).ids
        got = [i for ids in mine.encode(text) for i in ids]
        assert got == want, text[:50]
        assert "".join(mine.decode([got[:3], got[3:]])) == theirs.decode(want, skip_special_tokens=False)


def test_newest_characters_are_encoded_like_the_library():
    mine, theirs = bpe_stream.load_tokenizer(_path("word_bpe_49k.json")), tokenizers.Tokenizer.from_file(_path("word_bpe_49k.json"))
    for start in range(0x80, 0x40000, 64):
        text = " ".join(f"a{chr(c)}a é{chr(c)}" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        assert [i for ids in mine.encode(text) for i in ids] == theirs.encode(text, add_special_tokens=False).ids, hex(start)


def test_transducer_emits_before_a_long_word_ends():
    encoder = bpe_stream.load_tokenizer(_path("word_bpe_49k.json")).words
    read = 0

    def symbols():
        nonlocal read
        for read in range(100_000):
            yield "banana"[read % 6]

    next(encoder.stream(symbols()))
    assert read < 10 * encoder.lookahead


def test_hilbert_keys_of_neighbours_are_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_hold_every_token_once(spark):
    docs = documents(spark)
    texts, library = texts_of(docs), tokenizers.Tokenizer.from_file(_path("byte_bpe_50k.json"))
    pieces = sorted(packing.pack(docs, _path("byte_bpe_50k.json"), 256).collect(), key=lambda p: (p.sequence_id, p.offset))
    ends, found = {}, {}
    for p in pieces:
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
        found.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.ids, "<u4").tolist()
    assert max(ends.values()) == 256
    for doc_id, text in texts.items():
        ids = [i for _, part in sorted(found[doc_id].items()) for i in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.pack(docs.limit(0), _path("byte_bpe_50k.json")).count() == 0


def test_long_white_space_is_encoded_like_the_library():
    path = _path("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for text in (" " * 2_000_000, "\n" * 2_000_000, "a" + " \t" * 8_000 + "b<|endoftext|>", "x" + " " * 9_999 + "y", " " * 10_000 + "é"):
        assert packing.encode_text(path, text) == library.encode(text, add_special_tokens=False).ids
