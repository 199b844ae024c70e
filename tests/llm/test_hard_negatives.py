"""Mined negatives against scoring every row."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from casestar.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _plain(rows, is_anchor, count=5, percent=80):
    members = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            members[vec_id] = min(members.get(vec_id, row), row)
    found = set()
    for anchor, (own, a) in members.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, (label, v) in members.items() if len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:count]:
            negatives = [(i, -s) for s, i, label in scored if label != own and percent * -p <= 100 * -s <= 100 * -p]
            found |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(negatives[:count], 1)}
    return found


def test_mined_negatives_equal_scoring_every_row(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    draw = random.Random(1)
    # Eighths keep the values exact, so that many scores are equal.
    vector = lambda n=6: [draw.randint(-8, 8) / 8 for _ in range(n)]
    rows = [(i, vector(), draw.randrange(3), "x") for i in range(400)]
    rows += [(i, [0.5, 0.25, 0.0, -0.5, 0.125, 1.0], i % 2, "x") for i in range(400, 650)]
    rows += [(700, None, 1, "x"), (710, vector(), None, "x"), (None, vector(), 1, "x"), (720, [0.1, None] * 3, 1, "x")]
    rows += [(730, [float("nan")] * 6, 1, "x"), (740, [float("inf")] * 6, 1, "x"), (750, [0.0] * 6, 1, "x"), (760, [], 1, "x"), (761, [], 1, "x"), (762, [], 2, "x")]
    rows += [(770, vector(3), 1, "x"), (771, vector(3), 1, "x"), (772, vector(3), 0, "x"), (10, vector(), 2, "x"), rows[20], rows[20]]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    want = _plain([tuple(r) for r in vectors.collect()], lambda i: i % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[0] == 750 for r in want) and any(r[0] == 760 for r in want)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
