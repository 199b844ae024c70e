"""Exact duplicates by a tree-merge of sorted digest runs.

Every partition sorts the digests of its texts into a run, cut into few digest ranges, that
holds each digest once with the identifier that stays and the number of rows seen.
In each round a few neighbouring nodes of the tree send their runs of a range to one
task, which merges them and cuts the range into as many parts; after logarithmically many
rounds one run per range is left.  Runs thus keep their length and number from round to
round.  A group of copies is reduced in every task before it moves, so no group, however
large, is ever gathered, and the size of a range bounds what a merging task holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.batches import materialize, values
from casestar.session import read_table

DIGEST_BYTES = 32
ROWS_PER_RANGE = 200_000
RUN_ROWS = 1_000_000
FAN_IN = 4
_RUN = "digest_range int, node int, digests binary, ids binary, counts binary"
_ARROW_RUN = {"digest_range": pa.int32(), "node": pa.int32(), "digests": pa.binary(), "ids": pa.binary(), "counts": pa.binary()}


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each whole text with A-Z lower-cased; null counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256((t or "").encode().lower()).digest() for t in values(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, "doc_id long, digest binary")


def _reduce(words: np.ndarray, ids: np.ndarray, counts: np.ndarray, largest: bool) -> tuple[np.ndarray, ...]:
    """Merge entries of equal digests (all 256 bits compared): the id that stays and the summed counts.

    ``counts`` has two columns: the rows seen, and those of them that have an id.
    """
    order = np.lexsort(words.T[::-1])
    words, ids, counts = words[order], ids[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]).any(axis=1))))
    pick = np.maximum if largest else np.minimum
    return words[starts], pick.reduceat(ids, starts), np.add.reduceat(counts, starts, axis=0)


def _words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, ">u8").reshape(-1, DIGEST_BYTES // 8)


def _counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, np.int64).reshape(-1, 2)


def _merge(runs: pd.DataFrame, largest: bool) -> tuple[np.ndarray, ...]:
    return _reduce(
        np.concatenate([_words(x) for x in runs["digests"]]),
        np.concatenate([np.frombuffer(x, np.int64) for x in runs["ids"]]),
        np.concatenate([_counts(x) for x in runs["counts"]]),
        largest,
    )


def _cut(node: int, run: tuple[np.ndarray, ...], ranges: int) -> pd.DataFrame:
    """A sorted run as one row per digest range that it has digests in, of ``ranges`` equal ranges."""
    words, ids, counts = run
    of = ((words[:, 0] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(of, prepend=-1, append=ranges))
    rows = [(of[a], node, words[a:b].astype(">u8").tobytes(), ids[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
    return pd.DataFrame(rows, columns=["digest_range", "node", "digests", "ids", "counts"])


def merge_digests(digests: DataFrame, largest: bool = True, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """One row per distinct ``digest``: ``keep_id``, null if no row has an id, and ``group_size``.

    ``digests`` should be materialized: it is counted to choose the number of ranges.
    """
    nodes = max(1, digests.rdd.getNumPartitions())
    ranges = max(1, -(-digests.count() // (nodes * rows_per_range)))
    # What a null id counts as: any other id is picked before it or equals it.
    last = np.iinfo(np.int64).min if largest else np.iinfo(np.int64).max

    def sorted_runs(batches: Iterator[pa.RecordBatch], ranges: int = ranges) -> Iterator[pa.RecordBatch]:
        held, rows, node = [], 0, 0
        run = lambda: pa.RecordBatch.from_pandas(
            _cut(node, _reduce(*(np.concatenate(x) for x in zip(*held)), largest), ranges), pa.schema(_ARROW_RUN), preserve_index=False
        )
        for batch in batches:
            if not len(batch):
                continue
            doc_ids, found, nodes = batch.columns
            node = nodes[0].as_py()
            known = doc_ids.is_valid().to_numpy(zero_copy_only=False)
            counts = np.stack((np.ones(len(batch), np.int64), known), axis=1)
            held.append((_words(b"".join(found.to_pylist())), doc_ids.fill_null(int(last)).to_numpy(), counts))
            rows += len(batch)
            if rows >= RUN_ROWS:
                yield run()
                held, rows = [], 0
        if held:
            yield run()

    def merge_into(ranges: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
        return lambda key, runs: _cut(key[1], _merge(runs, largest), ranges)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                cells = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(DIGEST_BYTES), len(run["ids"]) // 8, [None, pa.py_buffer(run["digests"])]
                )
                rows, known = _counts(run["counts"]).T
                yield pa.RecordBatch.from_arrays(
                    [cells.cast(pa.binary()), pa.array(np.frombuffer(run["ids"], np.int64), mask=known == 0), pa.array(rows)],
                    ["digest", "keep_id", "group_size"],
                )

    runs = digests.select("doc_id", "digest", F.spark_partition_id().alias("node")).mapInArrow(sorted_runs, _RUN)
    while True:
        nodes, ranges = -(-nodes // FAN_IN), ranges * FAN_IN
        level = runs.withColumn("node", (F.col("node") / FAN_IN).cast("int")).groupBy("digest_range", "node")
        runs = level.applyInPandas(merge_into(ranges), _RUN)
        if nodes <= 1:
            break
    return runs.select("digests", "ids", "counts").mapInArrow(unpack, "digest binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, largest: bool = True) -> DataFrame:
    """For every row of ``docs``: the document that stays of those with an equal text.

    Texts are equal when identical after lower-casing A-Z; a null text is empty.  The
    row with the largest (or smallest) ``doc_id`` stays.  Rows that repeat a ``doc_id``
    and its text all count in ``group_size`` and share that document's fate.  Rows without
    a ``doc_id`` count too, but stay only where no row of the group has one; ``keep_id`` is
    null then.  Other columns are ignored; an empty table gives an empty result.
    """
    digests = materialize(text_digests(docs))
    groups = merge_digests(digests, largest)
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for the whole document table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
