"""Group texts whose SimHash fingerprints differ in few bits, by covering locality-sensitive hashing.

A fingerprint has a bit set if more than half of the text's word runs have it set in their
hash. Fingerprints are compared under masks that are built so that any two of them within
the radius agree under at least one: every bit position gets a vector of ``radius + 1`` bits, and
every non-zero vector of that length makes one mask, of the positions whose vectors have
an odd number of ones in common with it. The differing positions' vectors, ``radius`` at most, never span
the whole space, so some mask leaves them all out.

Fingerprints that agree under a mask form a bucket, which one task compares. Buckets of
more fingerprints are split by masks over the bits that are still free, in the same way; what is left then has so few free bits
that a bucket's size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.components import components
from cityflow.llm.frames import Steps

BITS = 64
# Distinct fingerprints that are compared as one bucket; larger buckets are split by further masks.
BUCKET = 1024
# Word runs whose bits are counted at once.
COUNTED = 100_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None, length: int) -> int:
    """The SimHash of the text's runs of ``length`` lower-case words, repeats counted; 0 without words."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    span = min(length, len(words))
    first = [0, *(ends[: len(words) - span] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, ends[span - 1 :].tolist())], "<u8")
    count = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED):
        some = hashes[i : i + COUNTED].view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions`` of which at least one leaves out any ``radius`` of them."""
    vectors = 2 ** (radius + 1) - 1
    given = [(p, 1 + i % vectors) for i, p in enumerate(positions)]
    return [sum(1 << p for p, v in given if (v & mask).bit_count() % 2) for mask in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def lowest_linked(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the lowest position that links reach within the list."""
    top = np.arange(len(prints))
    for i in range(1, len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= radius)
        if len(near):
            met = np.append(top[near], top[i])
            renamed = np.arange(len(prints))
            renamed[met] = met.min()
            top = renamed[top]
    return top


def _buckets(prints: DataFrame, masks: Column) -> DataFrame:
    """Every fingerprint once for each mask, with the bits that the mask leaves."""
    return prints.select("print", F.explode(masks).alias("mask")).withColumn("bits", F.col("print").bitwiseAND(F.col("mask")))


def _links(buckets: DataFrame, radius: int) -> DataFrame:
    """``(a, b)``: links that connect the fingerprints of each bucket which are near each other."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.zeros((0, 3), np.int64)
        for batch in chain(batches, [None]):
            rows = rest if batch is None else np.concatenate([rest, batch.to_numpy()])
            starts = np.r_[0, np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1, len(rows)]
            if batch is not None:
                # The last bucket may go on in the next batch.
                rest, starts = rows[starts[-2] :], starts[:-1]
            links = []
            for i in np.flatnonzero(np.diff(starts) > 1):
                prints = rows[starts[i] : starts[i + 1], 2]
                top = prints[lowest_linked(prints.view(np.uint64), radius)]
                links.append(np.column_stack([prints, top])[prints != top])
            if links:
                yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    dealt = buckets.select("mask", "bits", "print").repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return dealt.mapInPandas(compare, "a long, b long")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 3, radius: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row: its SimHash and the lowest id that links reach.

    Two texts are linked if their fingerprints differ in at most ``radius`` bits. Null and wordless texts
    have the fingerprint 0 and are linked like any other; a text of fewer than ``length`` words is one run.
    Rows with a null key take part and name no component; if no other row is in reach, theirs is null. Rows may share a key.
    An empty table gives no rows.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, length) for t in texts], np.uint64).view(np.int64))

    steps = Steps(docs.sparkSession)
    prints = steps.keep(docs.select(F.col(key).alias("id"), simhash(F.col(text).cast("binary")).alias("print")), "fingerprints")
    classes = steps.keep(prints.groupBy("print").agg(F.min("id").alias("id")), "classes")

    masks = covering_masks(list(range(BITS)), radius)
    buckets = _buckets(classes, F.array(*[F.lit(_signed(m)) for m in masks]))
    large = buckets.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET).select("mask", "bits")
    large = steps.keep(large, "large-buckets")
    finer = F.lit(None)
    for m in masks:
        free = [p for p in range(BITS) if not m >> p & 1]
        finer = F.when(F.col("mask") == _signed(m), F.array(*[F.lit(_signed(m | f)) for f in covering_masks(free, radius)])).otherwise(finer)
    split = buckets.join(large, ["mask", "bits"], "left_semi").select("print", finer.alias("masks"))
    found = components(
        _links(buckets.join(large, ["mask", "bits"], "left_anti"), radius).unionByName(_links(_buckets(split, F.col("masks")), radius))
    )
    placed = classes.join(found, F.col("print") == F.col("node"), "left").select("print", "id", F.coalesce("component", "print").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = placed.join(lowest, "component").select("print", "component_id")
    return prints.join(named, "print").select("id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
