"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

The search is Fagin's threshold algorithm.  Candidates are dealt into blocks, and each block
keeps one list per dimension, sorted by value.  For an anchor the lists are read together
from the end that its sign favours; each row met is scored once, by its whole vector.  What
has not been met scores at most what the last entries read would give together, so reading
stops once that threshold is strictly below every wanted score: rows of equal score
still count, as the smaller id wins.

Each block reports the best rows it has for each anchor, and those are merged.  Positives
come first, as their scores set the windows in which negatives are sought.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casestar.llm.batches import materialize, values

# Vectors are scored as whole numbers, components times SCALE; larger ones than LARGEST count as that.
SCALE = 256
LARGEST = 1 << 24
# About so many candidates make a block, and so many anchors are sought in it at a time.
BLOCK_ROWS = 4096
ANCHOR_ROWS = 256
FIRST_DEPTH = 16
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def _members(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``vector`` and ``dims`` of the rows that take part, one per vec_id."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.least(F.greatest(F.floor(F.least(F.greatest(c, F.lit(-1e9)), F.lit(1e9)) * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite)
    rows = usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("dims"))


class SortedLists:
    """The rows of a block with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lists: np.ndarray):
        """``lists``: for each dimension, the rows by rising value."""
        self.ids, self.labels, self.vectors, self.lists = ids, labels, vectors, lists

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[list[tuple[int, int]]]:
        """For each window (lowest, highest score), the ``count`` best allowed rows in it as (score, id)."""
        used = np.flatnonzero(anchor)
        ends = np.where(anchor[used] > 0, -1, 1)
        seen, depth, step = np.zeros(len(self.ids), bool), 0, FIRST_DEPTH
        met, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        open_windows = [w for w in windows if w[0] <= w[1]]
        while open_windows and not seen.all():
            if len(used):
                places = np.arange(depth, min(depth + step, len(self.ids)))
                # Entry i from the favoured end of a rising list is i, or the one i + 1 from its end.
                read = self.lists[used[:, None], np.where(ends[:, None] > 0, places, -1 - places)]
                fresh = np.zeros(len(self.ids), bool)
                fresh[read] = True
                new = np.flatnonzero(fresh & ~seen)
                threshold = int((self.vectors[read[:, -1], used] * anchor[used]).sum())
            else:  # all rows score 0
                new, threshold = np.arange(len(self.ids)), 0
            seen[new] = True
            new = new[allowed[new]]
            met, scores = np.concatenate((met, new)), np.concatenate((scores, self.vectors[new] @ anchor))
            open_windows = [w for w in open_windows if threshold >= w[0] and threshold >= self._last_wanted(scores, w, count)]
            depth, step = depth + step, step * 2
        return [self._best(met, scores, w, count) for w in windows]

    @staticmethod
    def _last_wanted(scores: np.ndarray, window: tuple[int, int], count: int) -> int:
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return int(np.partition(inside, -count)[-count]) if len(inside) >= count else _LOWEST

    def _best(self, met: np.ndarray, scores: np.ndarray, window: tuple[int, int], count: int) -> list[tuple[int, int]]:
        inside = (scores >= window[0]) & (scores <= window[1])
        ids, scores = self.ids[met[inside]], scores[inside]
        order = np.lexsort((ids, -scores))[:count]
        return list(zip(scores[order].tolist(), ids[order].tolist()))


def _blocks(members: DataFrame, blocks: int) -> DataFrame:
    """Candidates in blocks of one vector length, each a row with its arrays and sorted lists."""

    def pack(rows: pa.Table) -> pa.Table:
        ids, labels = (rows[c].to_numpy().astype(np.int64) for c in ("vec_id", "label"))
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        lists = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        found = {"dims": vectors.shape[1], "block": rows["block"][0].as_py(), "ids": ids.tobytes(), "labels": labels.tobytes()}
        return pa.Table.from_pylist([found | {"vectors": vectors.astype(np.int32).tobytes(), "lists": lists.tobytes()}], schema=packed)

    packed = pa.schema([("dims", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in ("ids", "labels", "vectors", "lists"))])
    dealt = members.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return dealt.groupBy("dims", "block").applyInArrow(
        pack, "dims int, block long, ids binary, labels binary, vectors binary, lists binary"
    )


def _search(anchors: DataFrame, packed: DataFrame, blocks: int, count: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its ``windows`` (lowest, highest, id), every block's best rows.

    ``anchors``: vec_id, label, vector, dims, windows.  Returns anchor_id, window_id, score, vec_id.
    """
    # An explicit number of tasks: the rows are few, but each is a long search.
    tasks = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = F.greatest(F.lit(1), F.ceil(F.count("*") / ANCHOR_ROWS))
    sizes = anchors.groupBy("dims").agg(groups.alias("groups"))
    grouped = (
        anchors.join(sizes, "dims")
        .groupBy("dims", F.pmod(F.xxhash64("vec_id"), "groups").alias("group"))
        .agg(F.collect_list(F.struct("vec_id", "label", "vector", "windows")).alias("anchors"))
        .select("dims", "anchors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    )
    met = packed.repartition(tasks, "dims", "block").join(grouped.repartition(tasks, "dims", "block"), ["dims", "block"])
    names = ["anchor_id", "window_id", "score", "vec_id"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sought, ids, labels, vectors, lists in zip(*(values(c) for c in batch.columns)):
                ids, labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
                vectors = np.frombuffer(vectors, np.int32).reshape(len(ids), -1).astype(np.int64)
                block, found = SortedLists(ids, labels, vectors, np.frombuffer(lists, np.int32).reshape(-1, len(ids))), []
                for a in sought:
                    allowed = (labels == a["label"]) & (ids != a["vec_id"]) if same_label else labels != a["label"]
                    limits = [(w["lowest"], w["highest"]) for w in a["windows"]]
                    for w, best in zip(a["windows"], block.search(np.array(a["vector"], np.int64), allowed, limits, count)):
                        found += [(a["vec_id"], w["id"], score, vec_id) for score, vec_id in best]
                columns = np.array(found, np.int64).reshape(-1, len(names)).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return met.select("anchors", "ids", "labels", "vectors", "lists").mapInArrow(search, ", ".join(f"{n} long" for n in names))


def _best_of_all(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each anchor's windows, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) where ``is_anchor`` holds.

    A row's score is its inner product with the anchor, in whole numbers.  An anchor's positives
    are the best ``positives`` other rows of its label.  For each, the best ``negatives`` rows of
    other labels follow whose score is at most the positive's and at least ``least_percent`` of
    it; a negative positive score thus has none.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Rows without an id, a label or a vector, or with a null or non-finite component take no part.
    Of rows that repeat a vec_id the one with the smallest label, then vector, counts.  Only
    vectors of equal length are compared; all rows are equally close to a vector of zeros.
    """
    members = materialize(_members(vectors))
    blocks = max(1, ceil(members.count() / BLOCK_ROWS))
    packed = materialize(_blocks(members, blocks))
    anchors = members.where(is_anchor)

    def window(lowest: Column, highest: Column, name: Column) -> Column:
        return F.struct(lowest.cast("long").alias("lowest"), highest.cast("long").alias("highest"), name.cast("long").alias("id"))

    everything = anchors.withColumn("windows", F.array(window(F.lit(_LOWEST), F.lit(_HIGHEST), F.lit(0))))
    close = materialize(_search(everything, packed, blocks, positives, same_label=True))
    close = materialize(_best_of_all(close, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    # The least whole score of at least so many percent; above the highest one if that is negative.
    least = F.expr(f"(positive_score * {least_percent} + 99) div 100")
    below = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window(least, F.col("positive_score"), F.col("positive_id"))).alias("windows")
    )
    found = materialize(_search(anchors.join(below, "vec_id"), packed, blocks, negatives, same_label=False))
    return (
        _best_of_all(found, negatives)
        .withColumnRenamed("window_id", "positive_id")
        .join(close, ["anchor_id", "positive_id"])
        .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
