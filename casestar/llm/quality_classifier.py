"""Document quality by a vote of the nearest labelled documents in a latent-semantic space.

Texts become hashed counts of byte trigrams, weighted by rarity; a singular value
decomposition of the labelled sample gives the latent directions.  Every document is
compared with all labelled vectors, block by block, and its nearest neighbours vote with
the similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.batches import values
from casestar.session import read_table, reliable_checkpoint

FEATURES = 2048
DIRECTIONS = 48
NEIGHBOURS = 15
# Labelled documents that vote, drawn at random; they and their vectors are sent to every task.
MAX_REFERENCES = 4_000
_BLOCK_ROWS = 256
_BLOCK_BYTES = 1 << 22


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of the whole text's byte trigrams, hashed to ``FEATURES`` places."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    total = np.zeros(FEATURES, np.int64)
    for start in range(0, max(0, len(data) - 2), _BLOCK_BYTES):
        b = data[start : start + _BLOCK_BYTES + 2].astype(np.uint32)
        code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        total += np.bincount((code * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Neighbours:
    """The latent space and the labelled vectors in it."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def locate(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts).astype(np.float32) * self.rarity) @ self.directions)

    def scores(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of label 1 among the nearest neighbours, weighted by similarity; 0 without text."""
        alike = self.locate(counts) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0) ** 8
        return (weight * self.labels[near]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)


def learn_neighbours(labels: DataFrame, docs: DataFrame, max_references: int = MAX_REFERENCES) -> Neighbours | None:
    """Fit the space on at most ``max_references`` rows of ``labels`` (doc_id, quality); None without any.

    The labels are drawn before their texts are looked up in ``docs``, so only those few texts move.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double"))
    share = 1.1 * max_references / max(1, known.count())
    chosen = reliable_checkpoint((known if share >= 1 else known.sample(share, seed=5)).limit(max_references))
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trigram_counts(t).astype(np.int32).tobytes() for t in values(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["counts", "quality"])

    rows = sample.mapInArrow(count, "counts binary, quality double").toPandas()
    if rows.empty:
        return None
    counts = np.frombuffer(b"".join(rows["counts"]), np.int32).reshape(-1, FEATURES)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(np.log1p(counts).astype(np.float32) * rarity)
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    space = Neighbours(rarity, np.ascontiguousarray(vectors[:, ::-1][:, :DIRECTIONS]), np.empty(0), rows["quality"].to_numpy(np.float32))
    return Neighbours(space.rarity, space.directions, space.locate(counts), space.labels)


def score_quality(docs: DataFrame, model: Neighbours | None) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``, from its whole text alone.

    A null or empty text, or a missing model, scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = shared.value
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                if space is None:
                    found = np.zeros(len(block))
                else:
                    found = space.scores(np.stack([trigram_counts(t) for t in block.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(np.clip(found, 0, 1).astype(np.float64))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def held_out() -> Column:
    """A third of the documents, chosen by id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = learn_neighbours(labels.where(~held_out()), docs)
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
