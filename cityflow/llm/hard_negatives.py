"""Mine hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

Every vector is rotated and reduced to one bit per dimension, the sign, and two numbers
are kept beside the code: how far the vector goes along its code, and how far it goes off it. An
anchor keeps four bits per dimension, so its product with a code comes from counting bits. What both
leave out is bounded by the Cauchy-Schwarz inequality, which gives an interval for each score
that surely holds it. Only vectors whose interval reaches the best ones found are scored, in integers.

Anchors meet all rows in blocks: both are cut into blocks of bounded size, and a task compares one of each. It returns its
best few, of which the best overall are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm.frames import Steps

# Rows and anchors that one task compares, about.
ROW_BLOCK, ANCHOR_BLOCK = 16_384, 8_192
# Bits that an anchor keeps of each dimension.
ANCHOR_BITS = 4
# Relative allowance for rounding in the intervals.
SLACK = 1e-9


def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


class Codes:
    """One-bit codes of rotated vectors, with their alignment: ``along`` the unit vector of the code, and ``off`` it."""

    def __init__(self, turned: np.ndarray) -> None:
        self.words = _words(turned > 0)
        self.along = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
        self.off = np.sqrt(np.maximum((turned**2).sum(axis=1) - self.along**2, 0))

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of every vector's product with the rotated ``anchor``."""
        low, steps = anchor.min(), 2**ANCHOR_BITS - 1
        step = (anchor.max() - low) / steps or 1.0
        levels = np.clip(np.rint((anchor - low) / step), 0, steps)
        short = low + step * levels
        error = np.linalg.norm(anchor - short)
        planes = _words((levels.astype(np.int64)[None, :] >> np.arange(ANCHOR_BITS)[:, None]) & 1)
        ones = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        level_sum = sum(np.bitwise_count(self.words & plane).sum(axis=1, dtype=np.int64) << i for i, plane in enumerate(planes))
        with_code = (2 * (low * ones + step * level_sum) - short.sum()) / np.sqrt(len(anchor))
        length = np.linalg.norm(anchor)
        # The part of the anchor off the code is at most this long.
        rest = self.off * np.sqrt(np.maximum(length**2 - np.maximum(np.abs(with_code) - error, 0) ** 2, 0))
        wide = self.along * error + rest + SLACK * length * (self.along + self.off)
        return self.along * with_code - wide, self.along * with_code + wide


def best_scored(scores, ids: np.ndarray, low: np.ndarray, high: np.ndarray, least: float, most: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best vectors that score from ``least`` to ``most``, ties by id.

    ``low`` and ``high`` bound each score, and ``scores(places)`` gives the exact ones.
    """
    sure = low[(low >= least) & (high <= most)]
    reach = max(least, np.partition(sure, -k)[-k]) if len(sure) >= k else least
    maybe = np.flatnonzero((high >= reach) & (low <= most))
    exact = scores(maybe)
    fits = (exact >= least) & (exact <= most)
    maybe, exact = maybe[fits], exact[fits]
    order = np.lexsort((ids[maybe], -exact))[:k]
    return maybe[order], exact[order]


def _compared(rows: DataFrame, anchors: DataFrame, dimensions: int, search, schema: str) -> DataFrame:
    """``search(codes, ids, labels, anchor, turned, scores)`` of every anchor with every block of rows."""

    def compare(of_rows: pd.DataFrame, of_anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(of_rows) and len(of_anchors):
            turn = rotation(dimensions)
            vectors = np.stack(of_rows["vector"]).astype(np.int64)
            ids, labels, codes = of_rows["id"].to_numpy(), of_rows["label"].to_numpy(), Codes(vectors @ turn)
            for anchor in of_anchors.itertuples():
                vector = np.asarray(anchor.vector, np.int64)
                found += search(anchor, ids, labels, codes.intervals(vector @ turn), lambda at: vectors[at] @ vector)
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    n_rows, n_anchors = rows.count(), anchors.count()
    row_blocks, anchor_blocks = (F.lit(-(-n // size) or 1).cast("long") for n, size in ((n_rows, ROW_BLOCK), (n_anchors, ANCHOR_BLOCK)))
    mine, all_of = lambda blocks: F.pmod(F.xxhash64("id"), blocks), lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    left = rows.withColumn("r", mine(row_blocks)).withColumn("a", all_of(anchor_blocks))
    right = anchors.withColumn("a", mine(anchor_blocks)).withColumn("r", all_of(row_blocks))
    return left.groupBy("r", "a").cogroup(right.groupBy("r", "a")).applyInPandas(compare, schema)


def _best(found: DataFrame, group: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` best of each group over all blocks, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """Every component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``anchor`` holds.

    A score is the inner product of two integer vectors (:func:`integer_vector`). An anchor's positives are the ``positives`` best
    other rows of its label; to each belong the ``negatives`` best rows of other labels that score from ``least_percent`` to
    ``most_percent`` of the positive. Ties go to the smaller id.

    Rows with a null id, label or vector, an empty vector, or a component that is null or not finite take no part. Rows that share an id count as one, the
    one of the smallest label and vector. Shorter vectors are filled up with zeros. Scores must stay below ``2 ** 63``. An empty table gives no rows.
    """
    steps = Steps(rows.sparkSession)
    chosen = rows.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), integer_vector(F.col(vector)).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")
    ).where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
    once = chosen.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    index = steps.keep(once, "vectors")
    dimensions = index.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("vector")))
    index = index.withColumn("vector", filled)
    anchors = steps.keep(index.where("anchor").drop("anchor"), "anchors")
    index = index.drop("anchor")

    def nearest(at, ids, labels, bounds, scores) -> list[tuple]:
        ours = np.flatnonzero((labels == at.label) & (ids != at.id))
        places, exact = best_scored(lambda p: scores(ours[p]), ids[ours], bounds[0][ours], bounds[1][ours], -np.inf, np.inf, positives)
        return [(at.id, ids[ours[p]], s) for p, s in zip(places, exact)]

    found = _compared(index, anchors, dimensions, nearest, "anchor_id long, positive_id long, positive_score long")
    best = steps.keep(_best(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    known = best.groupBy(F.col("anchor_id").alias("of")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def hard(at, ids, labels, bounds, scores) -> list[tuple]:
        others = np.flatnonzero(labels != at.label)
        low, high = bounds[0][others], bounds[1][others]
        out = []
        for positive in at.positives:
            score = positive["positive_score"]
            # Whole scores s with least_percent * score <= 100 * s <= most_percent * score.
            least, most = -(-least_percent * score // 100), most_percent * score // 100
            places, exact = best_scored(lambda p: scores(others[p]), ids[others], low, high, least, most, negatives)
            out += [(at.id, positive["positive_id"], ids[others[p]], score, s) for p, s in zip(places, exact)]
        return out

    columns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _compared(index, anchors.join(known, F.col("id") == F.col("of")).drop("of"), dimensions, hard, columns)
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
