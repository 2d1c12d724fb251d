"""Hard negatives against a scan of all vectors. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityflow.llm import hard_negatives
from cityflow.llm.hard_negatives import Codes, mine_hard_negatives, rotation


def slow_negatives(rows: list[tuple]) -> list[tuple]:
    known = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for a in (i for i in known if i % 10 == 0):
        scored = [(-sum(x * y for x, y in zip(known[a][1], v)), i, label) for i, (label, v) in known.items() if i != a]
        for p, positive, _ in sorted(s for s in scored if s[2] == known[a][0])[:5]:
            fits = sorted((n, i) for n, i, label in scored if label != known[a][0] and 30 * -p <= 100 * -n <= 90 * -p)[:10]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 70))
    vectors = (centres[rng.integers(4, size=300)] + rng.normal(size=(300, 70))) * rng.choice([0.05, 0.2], size=(300, 1))
    rows = [(i, v.astype("float32").tolist(), int(rng.integers(3))) for i, v in enumerate(vectors)]
    # Repeated vectors tie; the odd ones take no part.
    rows[50:80] = [(i, rows[10][1], i % 3) for i in range(50, 80)]
    rows[90:98] = [
        (90, None, 1), (91, rows[1][1], None), (92, [None] + rows[2][1][1:], 1), (93, [float("nan")] * 70, 1), (94, [float("inf")] * 70, 1),
        (95, [], 1), (96, [0.0] * 70, 1), (None, rows[3][1], 1),
    ]
    return rows


@pytest.mark.parametrize("blocks", [(16_384, 8_192), (40, 7)])
def test_negatives_equal_a_scan_of_all_vectors(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[1])
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:3]], "vec_id long, embedding array<float>, label int, id string, anchor int")
    got = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    expected = slow_negatives(rows)
    assert expected and got == expected


def test_intervals_hold_the_scores_and_leave_out_most_vectors():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-80, 80, size=(2000, 96))
    anchor = vectors[7]
    low, high = Codes(vectors @ rotation(96)).intervals(anchor @ rotation(96))
    scores = vectors @ anchor
    assert ((low <= scores) & (scores <= high)).all()
    assert (high >= 0.9 * scores[7]).mean() < 0.05


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
