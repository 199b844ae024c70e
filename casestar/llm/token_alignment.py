"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both token sequences tile a text's bytes, so every token is an interval.  All tokens of both
sides are sorted by their start, and the running maximum of their ends is kept: where a start
reaches it, no interval spans that place, and a new group begins.  Within a group each token
overlaps the tokens that start before it ends.  Many texts are laid end to end and aligned at
once, as the border between two texts is such a place as well.

Pairs of overlapping tokens are counted over the whole corpus.  A limited number of the most
frequent pairs is sent to all tasks, which settles nearly every link where it is; the other
pairs are joined by a shuffle, so no frequent pair ever meets in one task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.batches import materialize, values
from casestar.llm.packing import VOCABULARY, encode_text, load_encoding
from casestar.session import read_table

PIECES = "piece_bpe_32k.model"
# Pairs sent to all tasks at most, some 20 bytes each.
BROADCAST_PAIRS = 1 << 18
# About so many characters are aligned at a time.
_BLOCK_CHARS = 1 << 20


@dataclass(frozen=True)
class Alignment:
    """Tokens of both sides, sorted by start: ``ids``, ``second`` (whether of the second side) and ``group``.

    ``links`` holds two rows, the places of the tokens of the first and of the second side that overlap.
    """

    ids: np.ndarray
    second: np.ndarray
    group: np.ndarray
    links: np.ndarray


def align(ids: tuple[np.ndarray, np.ndarray], lengths: tuple[np.ndarray, np.ndarray]) -> Alignment:
    """Align two token sequences that cover the same bytes; ``lengths`` are their tokens' bytes, none of them 0."""
    ends = np.concatenate([np.cumsum(n, dtype=np.int64) for n in lengths])
    starts = ends - np.concatenate(lengths)
    second = np.repeat([False, True], [len(n) for n in lengths])
    order = np.lexsort((second, starts))
    starts, ends, second = starts[order], ends[order], second[order]
    reached = np.maximum.accumulate(ends)
    group = np.concatenate(([0], np.cumsum(starts[1:] >= reached[:-1])))[: len(starts)]
    at = np.arange(len(starts))
    overlapped = np.searchsorted(starts, ends) - at - 1
    one = np.repeat(at, overlapped)
    other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(overlapped) - overlapped, overlapped)
    return Alignment(np.concatenate(ids)[order], second, group, np.where(second[one], [other, one], [one, other]))


class _Pieces:
    """A sentencepiece vocabulary."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@cache
def _load(byte_level_path: str, piece_path: str) -> tuple[list[bytes], _Pieces, tuple[np.ndarray, np.ndarray]]:
    """Bytes per token of the first side, the second side, and both sides' lengths."""
    encoding, pieces = load_encoding(byte_level_path), _Pieces(piece_path)
    tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    return tokens, pieces, tuple(np.array([len(t) for t in side], np.int64) for side in (tokens, pieces.bytes))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The batch in parts of about _BLOCK_CHARS, each with its texts (column 2); a null text is empty."""
    start, texts, size = 0, [], 0
    for text in values(batch.column(2)):
        texts.append(text or "")
        size += len(texts[-1])
        if size >= _BLOCK_CHARS:
            yield batch.slice(start, len(texts)), texts
            start, texts, size = start + len(texts), [], 0
    if texts:
        yield batch.slice(start, len(texts)), texts


def _written_groups(found: Alignment, cuts: np.ndarray, words: np.ndarray) -> Iterator[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2``, for the texts whose tokens end at ``cuts``."""
    place = found.group * 2 + found.second
    order = np.argsort(place, kind="stable")
    place = place[order]
    last = np.append(place[1:], -2)
    same_group = place // 2 == last // 2
    parts = np.empty(2 * len(place), object)
    parts[0::2] = words[found.ids[order]]
    parts[1::2] = np.where(place == last, ",", np.where(same_group, "|", ";"))
    for start, end in zip(np.append(0, cuts[:-1]), cuts):
        yield "".join(parts[2 * start : max(2 * end - 1, 0)].tolist())


def align_texts(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its numbers of tokens, groups and links, and its pairs of linked ids.

    Both tokenizers read the text behind one blank, special tokens as plain text.  Returns
    ``row`` (a key of its own), doc_id, n_a, n_b, n_groups, n_links, groups_sha256 (of the
    groups as text, '' without tokens) and ``pairs``, an array of (a, b, times).

    A text that is null or empty, or that a tokenizer changes, has no tokens.  Rows that
    repeat a document each get their own result; other columns are ignored.
    """
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, pieces, widths = _load(byte_level_path, piece_path)
        words = np.array([str(i) for i in range(max(map(len, widths)))], object)
        for batch in batches:
            for block, texts in _blocks(batch):
                sides = ([encode_text(byte_level_path, " " + t, special=False) for t in texts], pieces.encode(texts))
                for i, (text, a, b) in enumerate(zip(texts, *sides)):
                    whole = (" " + text).encode()
                    if not text or any(b"".join([side[t] for t in ids]) != whole for side, ids in ((tokens, a), (pieces.bytes, b))):
                        sides[0][i] = sides[1][i] = []
                counts = np.array([[len(ids) for ids in side] for side in sides])
                ids = tuple(np.array([t for ids in side for t in ids], np.int64) for side in sides)
                found = align(ids, tuple(width[i] for width, i in zip(widths, ids)))
                cuts = np.cumsum(counts.sum(axis=0))
                doc = np.repeat(np.arange(len(texts)), counts.sum(axis=0))
                first = np.append(True, found.group[1:] != found.group[:-1])[: len(doc)]
                a, b = found.ids[found.links]
                size = [len(width) for width in widths]
                keys, times = np.unique((doc[found.links[0]] * size[0] + a) * size[1] + b, return_counts=True)
                offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * size[0] * size[1])
                columns = (keys // size[1] % size[0], keys % size[1], times)
                pairs = pa.StructArray.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, pair)], fields=list(pair))
                digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in _written_groups(found, cuts, words)]
                numbers = (*counts, np.bincount(doc[first], minlength=len(texts)), np.bincount(doc[found.links[0]], minlength=len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), block.column(1), *(pa.array(n, pa.int64()) for n in numbers), pa.array(digests, pa.string()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
                    names,
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        read,
        ", ".join(f"{n} long" for n in names[:6]) + ", groups_sha256 string, pairs array<struct<a int, b int, times long>>",
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each pair: a, b, n, and ``best``, whether no pair of the same b has more."""
    counts = materialize(aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("times").alias("n")))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return materialize(counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")))


def _frequent_from(counts: DataFrame) -> int:
    """The power of two from which on a count is one of the BROADCAST_PAIRS highest."""
    by_size = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("size")).count().orderBy(F.desc("size")).collect()
    held, least = 0, by_size[0]["size"] + 1 if by_size else 0
    for r in by_size:
        held += r["count"]
        if held > BROADCAST_PAIRS:
            break
        least = r["size"]
    return 1 << least


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per row of ``aligned`` with links: ``n_best``, those whose pair is its b's best, and ``count_sum`` over all links."""
    least = _frequent_from(counts)
    links = aligned.select("row", F.inline("pairs"))
    known = links.join(F.broadcast(counts.where(F.col("n") >= least)), ["a", "b"], "left")

    def summed(found: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
        return found.groupBy("row").agg(best.alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    scored = summed(known.where("n IS NOT NULL"))
    if least > 1:
        others = known.where("n IS NULL").select("row", "a", "b", "times").join(counts.where(F.col("n") < least), ["a", "b"])
        scored = scored.unionByName(summed(others)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return scored


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    ``tokenizer_dir`` holds the vocabularies ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` on
    every machine; by default it is the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = materialize(align_texts(read_table(spark, tables_dir, "documents"), os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES)))
    scores = score_links(aligned, count_pairs(aligned))

    def or_none(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return aligned.drop("pairs").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", or_none("n_best"), or_none("count_sum"), "groups_sha256"
    )
