"""Pack documents into fixed-length token sequences along a space-filling curve.

A document's token counts are projected to a few random directions; the Hilbert curve
through that space puts similar documents next to each other.  Documents are range-sorted
by their place on the curve and laid end to end, so a sequence holds related texts and
only the last sequence of each sorted partition needs padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.batches import materialize, values
from casestar.session import read_table

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
VOCABULARY = "byte_bpe_50k.json"
DIMENSIONS = 4
BITS = 15
# Runs of white space from this length on are too long for the faster encoder's pattern matcher.
_LONG_BLANK = 10_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizers file, for the faster encoder with the same ids."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): i for token, i in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _load_library(path: str, special: bool) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def encode_text(path: str, text: str, special: bool = True) -> list[int]:
    """Token ids of any text by the vocabulary at ``path``; without ``special``, the texts of special tokens are plain text."""
    if len(text) >= _LONG_BLANK and re.search(rf"\s{{{_LONG_BLANK}}}", text):
        return _load_library(path, special).encode(text, add_special_tokens=False).ids
    encoding = load_encoding(path)
    return encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)


def hilbert_keys(places: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of unsigned coordinates under 2**bits."""
    axes = [a.astype(np.uint64) for a in places.T]
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        low = np.uint64((1 << level) - 1)
        for i, axis in enumerate(axes):
            flip = (axis >> np.uint64(level) & one).astype(bool)
            swap = np.where(flip, np.uint64(0), (axes[0] ^ axis) & low)
            if i:
                axes[i] = axis ^ swap
            axes[0] = np.where(flip, axes[0] ^ low, axes[0] ^ swap)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> np.uint64(level) & one, np.uint64((1 << level) - 1), np.uint64(0))
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << one) | ((axis ^ turn) >> np.uint64(level) & one)
    return key


def _id_type(tokenizer_path: str) -> str:
    return "<u2" if load_encoding(tokenizer_path).n_vocab <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian, the separator last) and ``place``, the projected vector.

    An id takes two bytes if the vocabulary allows it, else four.
    """
    kind = _id_type(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        directions = np.random.default_rng(3).standard_normal((encoding.n_vocab, DIMENSIONS), np.float32)
        for batch in batches:
            for start in range(0, len(batch), 256):
                block = batch.slice(start, 256)
                ids = [np.array([*encode_text(tokenizer_path, t or ""), SEPARATOR_ID], kind) for t in block.column(1).to_pylist()]
                places = [(np.bincount(x, minlength=0) @ directions[: x.max() + 1] / len(x)).tolist() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(places, pa.list_(pa.float32()))],
                    ["doc_id", "ids", "place"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary, place array<float>")


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents of ``docs`` (doc_id, text), placed in sequences of at most ``length`` tokens.

    Per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence; ids are unsigned 32-bit, little-endian.  A null or empty text is one separator.
    Rows that repeat a document are packed each on their own.
    """
    tokens, kind = materialize(tokenize(docs, tokenizer_path)), _id_type(tokenizer_path)
    spread = tokens.agg(*(f(F.col("place")[i]) for i in range(DIMENSIONS) for f in (F.avg, F.stddev_pop))).first()
    middle = np.array([x or 0.0 for x in spread[::2]])
    width = np.array([x or 1.0 for x in spread[1::2]])

    @F.pandas_udf("long")
    def curve(place: pd.Series) -> pd.Series:
        scaled = (np.stack(place) - middle) / width
        cells = ((np.tanh(scaled) + 1) / 2 * ((1 << BITS) - 1)).astype(np.uint64)
        return pd.Series(hilbert_keys(cells).astype(np.int64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = (TaskContext.get().partitionId() << 40) * length
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = []
                for doc_id, ids in zip(*(c.to_pylist() for c in batch.slice(part, 256).columns)):
                    ids = np.frombuffer(ids, kind).astype("<u4")
                    count, start = len(ids), 0
                    while start < count:
                        size = min(count - start, length - at % length)
                        rows.append((doc_id, start, size, ids[start : start + size].tobytes(), count, at // length, at % length))
                        start += size
                        at += size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names
                )

    placed = tokens.select("doc_id", "ids", curve("place").alias("key"))
    ordered = placed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").select("doc_id", "ids")
    return ordered.mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids.

    ``tokenizer_dir`` holds the vocabulary ``byte_bpe_50k.json`` on every machine; by default
    it is the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(read_table(spark, tables_dir, "documents"), os.path.join(folder, VOCABULARY))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
