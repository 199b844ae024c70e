"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

The encoder reads symbols from left to right.  For every prefix it keeps one number: the
last token of that prefix's encoding.  A token ends a prefix's encoding if it stands
correctly behind the last token of what precedes it, which only the merge list decides.
No token spans more symbols than the longest one, so the encodings of the last so many
prefixes hold everything the future can depend on; the tokens on which they agree are
stable and leave the transducer.  What it holds thus doesn't grow with the input.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.batches import values
from casestar.llm.packing import byte_symbols
from casestar.session import read_table

WORD_END = "</w>"
# Words remembered by an encoder; the memory is emptied when full.
REMEMBERED_WORDS = 400_000
_PIECE_CHARS = 1 << 16
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


def _has_newer_characters(text: str) -> bool:
    """Whether a character is missing from Python's own tables; libraries differ in which of those are letters."""
    return any(unicodedata.category(c) == "Cn" for c in set(text))


class WordEncoder:
    """Encodes words by a merge list whose words end in a marked symbol.

    Symbols are bytes, written as the characters U+0000 to U+00FF.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        """``vocabulary`` and ``merges`` use the characters of byte-level vocabularies."""
        symbols = byte_symbols()

        def plain(token: str) -> str:
            body = token.removesuffix(WORD_END) if len(token) > len(WORD_END) else token
            return "".join(chr(symbols[c]) for c in body) + token[len(body) :]

        ids = {plain(token): i for token, i in vocabulary.items() if all(c in symbols for c in token)}
        self._rank = {}
        # The merge that makes each token: its rank (-1 for a single symbol), left and right part.
        size = max(ids.values()) + 1
        self._made, self._left, self._right = [-1] * size, [-1] * size, [-1] * size
        for rank, (left, right) in enumerate(merges):
            pair = (ids[plain(left)], ids[plain(right)])
            self._rank[pair] = rank
            token = ids[plain(left + right)]
            if self._made[token] < 0:
                self._made[token], self._left[token], self._right[token] = rank, *pair
        single = lambda token: len(token.removesuffix(WORD_END)) == 1
        reachable = {
            t: i for t, i in ids.items() if single(t) or (self._made[i] >= 0 and self._fit(self._left[i], self._right[i], self._made[i]))
        }
        self._inner = {t: i for t, i in reachable.items() if not t.endswith(WORD_END)}
        self._final = {t.removesuffix(WORD_END): i for t, i in reachable.items() if t.endswith(WORD_END)}
        self.lookahead = max(map(len, chain(self._inner, self._final)))
        self._fits: dict[int, bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def _fit(self, left: int, right: int, until: int | None = None) -> bool:
        """Whether no merge crosses the border of two neighbouring tokens (before rank ``until``).

        Goes back through the merges that made them, latest first: a crossing merge would
        have come before the one that took its left or right part away.
        """
        rank, made = self._rank.get, self._made
        end = len(self._rank) if until is None else until
        while rank((left, right), end) >= end:
            if made[left] > made[right]:
                end, left = made[left], self._right[left]
            elif made[right] >= 0:
                # Of equal merges the left one goes first, here the crossing one.
                end, right = made[right] + 1, self._left[right]
            else:
                return True
        return False

    def stream(self, symbols: Iterable[str]) -> Iterator[int]:
        """Token ids of one word given symbol by symbol, each as soon as it is stable."""
        held, last, before = "", [], None
        ahead = None
        for symbol in symbols:
            if ahead is not None:
                held += ahead
                last.append(self._last(held, last, before, self._inner))
                if len(last) >= 4 * self.lookahead:
                    size = self._stable(last)
                    if size:
                        done = self._path(last[:size])
                        yield from (token for token, _ in done)
                        before, held, last = done[-1][0], held[size:], last[size:]
            ahead = symbol
        if ahead is not None:
            held += ahead
            last.append(self._last(held, last, before, self._final))
            yield from (token for token, _ in self._path(last))

    def _last(self, held: str, last: list[tuple[int, int]], before: int | None, tokens: dict[str, int]) -> tuple[int, int]:
        """The last token of the encoding of ``held``, and its length."""
        end, fits = len(held), self._fits
        # Only one token fits, so the order of trial is free; short ones are the most frequent.
        for start in range(end - 1, max(-1, end - self.lookahead - 1), -1):
            token = tokens.get(held[start:])
            if token is not None:
                previous = last[start - 1][0] if start else before
                if previous is None:
                    return token, end - start
                border = previous << 32 | token
                fit = fits.get(border)
                if fit is None:
                    if len(fits) >= 4 * REMEMBERED_WORDS:
                        fits.clear()
                    fit = fits[border] = self._fit(previous, token)
                if fit:
                    return token, end - start
        raise ValueError(f"the merge list has no encoding for {held!r}")

    @staticmethod
    def _path(last: list[tuple[int, int]]) -> list[tuple[int, int]]:
        found, at = [], len(last)
        while at:
            found.append(last[at - 1])
            at -= last[at - 1][1]
        return found[::-1]

    def _stable(self, last: list[tuple[int, int]]) -> int:
        """The furthest border that the encodings of all prefixes within the lookahead share."""
        shared = None
        for end in range(len(last) - self.lookahead, len(last) + 1):
            borders, at = set(), end
            while at:
                borders.add(at)
                at -= last[at - 1][1]
            shared = borders if shared is None else shared & borders
        return max(shared, default=0)

    def encode(self, word: str) -> tuple[int, ...]:
        found = self._words.get(word)
        if found is None:
            found = tuple(self.stream(word if word.isascii() else word.encode("utf-8", "surrogatepass").decode("latin-1")))
            if len(word) <= 64:
                if len(self._words) >= REMEMBERED_WORDS:
                    self._words.clear()
                self._words[word] = found
        return found


class Tokenizer:
    """A saved tokenizer with word ends: lower-cased text, white space dropped."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        model = saved["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self.words = WordEncoder(model["vocab"], merges)
        self.texts = {i: token for token, i in {**model["vocab"], **self.special}.items()}
        self._path = path
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def encode(self, text: str) -> Iterator[list[int]]:
        """Token ids of a text of any length, in blocks."""
        for part in self._cut.split(text):
            if part in self.special:
                yield [self.special[part]]
                continue
            start = 0
            while start < len(part):
                end = part.find(" ", start + _PIECE_CHARS)
                end = len(part) if end < 0 else end
                piece = part[start:end]
                start = end
                if piece.isascii():
                    found = _ASCII_WORDS.findall(piece.lower())
                elif _has_newer_characters(piece):
                    found = self._words_by_library(piece)
                else:
                    # One character at a time, so a final sigma is lower-cased like any other.
                    found = _WORDS.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
                yield list(chain.from_iterable(map(self.words.encode, found)))

    def _words_by_library(self, text: str) -> list[str]:
        """The words of ``text`` as the tokenizers library cuts them, for characters only it can judge."""
        library = _load_library(self._path)
        text = library.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)]

    def decode(self, blocks: Iterable[list[int]]) -> Iterator[str]:
        """The text of a stream of ids: token strings parted by blanks, as this vocabulary has no decoder of its own."""
        machine, gap = codecs.getincrementaldecoder("utf-8")("replace"), b""
        pieces = self._bytes()
        for ids in blocks:
            if ids:
                yield machine.decode(gap + b" ".join([pieces[i] for i in ids]))
                gap = b" "
        yield machine.decode(b"", True)

    @cache
    def _bytes(self) -> dict[int, bytes]:
        return {i: token.encode() for i, token in self.texts.items()}


@cache
def _load_library(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, built once per Python process."""
    return Tokenizer(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the number of tokens and digests of the ids and of the decoded text.

    Whole texts are streamed through the encoder and the decoder; a null text is empty and
    has no tokens.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        written = {i: str(i) for i in tokenizer.texts}
        for batch in batches:
            rows = []
            for text in values(batch.column(1)):
                ids_hash, text_hash, count = hashlib.sha256(), hashlib.sha256(), 0

                def counted() -> Iterator[list[int]]:
                    nonlocal count
                    for ids in tokenizer.encode(text or ""):
                        if ids:
                            ids_hash.update((" " * (count > 0) + " ".join([written[i] for i in ids])).encode())
                            count += len(ids)
                            yield ids

                for piece in tokenizer.decode(counted()):
                    text_hash.update(piece.encode())
                rows.append((count, ids_hash.hexdigest(), text_hash.hexdigest()))
            counts, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document.

    ``tokenizer_dir`` holds the vocabulary ``word_bpe_49k.json`` on every machine; by default
    it is the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_and_decode(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
