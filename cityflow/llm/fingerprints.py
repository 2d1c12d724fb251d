"""Fingerprints of texts by content-defined chunking.

A gear hash rolls over the UTF-8 bytes of a text and cuts it where the hash has
enough leading zeros, so that an insertion moves the cuts near it and no others.
Cuts are normalised: harder before the usual chunk length, easier after it. The
fingerprint is the set of chunk digests with their lengths; the likeness of two
fingerprints is the length of what they share against the shorter one.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST, USUAL, LONGEST = 16, 64, 255
# Leading zero bits of the 32-bit hash that make a cut before and after the usual length.
STRICT_BITS, LOOSE_BITS = 7, 5
# A random 32-bit number for each byte value.
GEAR = np.random.default_rng(20240607).integers(0, 1 << 32, 256, dtype=np.uint32)
# Hex digits of a chunk in a fingerprint: its digest, then its length.
DIGEST_HEX, LENGTH_HEX = 12, 2


def gear_hash(data: bytes) -> np.ndarray:
    """The rolling hash after each byte: the gear numbers of the last 32 bytes, each shifted once per later byte."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    return h


def chunks(data: bytes) -> Iterator[bytes]:
    """The text cut at its normalised boundaries; nothing for an empty text."""
    h = gear_hash(data)
    loose = np.flatnonzero(h < 1 << (32 - LOOSE_BITS))
    strict = loose[h[loose] < 1 << (32 - STRICT_BITS)].tolist()
    loose = loose.tolist()
    at = 0
    while at < len(data):
        i = bisect_left(strict, at + SHORTEST - 1)
        if i < len(strict) and strict[i] < at + USUAL:
            end = strict[i] + 1
        else:
            j = bisect_left(loose, at + USUAL - 1)
            end = min(loose[j] + 1 if j < len(loose) else len(data), at + LONGEST, len(data))
        yield data[at:end]
        at = end


def chunk_lengths(text: str) -> dict[str, int]:
    """Digest and length in bytes of each distinct chunk, in text order."""
    return {xxhash.xxh3_64_hexdigest(c)[:DIGEST_HEX]: len(c) for c in chunks(text.encode("utf-8", "surrogatepass"))}


def fingerprint(lengths: dict[str, int]) -> str:
    """The chunks as text: for each, 12 hex digits of digest and 2 of length. Empty for an empty text."""
    return "".join(f"{digest}{n:02x}" for digest, n in lengths.items())


def likeness(a: dict[str, int], b: dict[str, int]) -> float:
    """Length shared by two chunk sets over that of the shorter set, 0 to 1; two empty sets are alike."""
    if not a or not b:
        return float(not a and not b)
    return sum(n for digest, n in a.items() if digest in b) / min(sum(a.values()), sum(b.values()))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``, as long or as far as that goes."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


PAIRED = (
    "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
# Rows of one stretch of ids; a stretch is sorted and read by one task.
STRETCH_ROWS = 2000
MOST_STRETCHES = 20_000
# Cuts may be off by one row in this many, so that the sketches they come from stay small.
MOST_ACCURACY = 100_000


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row with the one after it in its stretch; rows marked ``guest`` only serve the row before."""
    last = None
    for batch in batches:
        out = []
        for stretch, guest, key, text in zip(batch["stretch"], batch["guest"], batch["id"], batch["text"]):
            text = text or ""
            own = chunk_lengths(text)
            if last and last[0] == stretch and not last[1]:
                _, _, last_key, last_text, last_own = last
                new_text = edited(last_text, text)
                new = chunk_lengths(new_text)
                digest = hashlib.sha256(new_text.encode("utf-8", "surrogatepass")).hexdigest()
                row = (last_key, len(last_text), digest, fingerprint(last_own), fingerprint(new), likeness(last_own, new))
                out.append((*row, likeness(last_own, own)))
            last = (stretch, guest, key, text, own)
        yield pd.DataFrame(out, columns=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and compare it with an edited copy and with the next text by descending id.

    The next of the lowest id is the highest. Ids are cut into stretches at ids that
    exist, and the row at a cut is also sent, as a guest, to the stretch that needs
    it as its next; texts are shuffled once, and no task holds a whole stretch in
    memory. A null text is empty. Null ids count as the lowest. Rows that share an id follow each other in the
    order of their texts' hashes. An empty table gives no rows.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("id"), F.col(text).alias("text"))
    n = rows.count()
    stretches = min(max(1, n // STRETCH_ROWS), MOST_STRETCHES)
    shares = [(k + 1) / stretches for k in range(stretches - 1)]
    marks = rows.agg(F.max("id"), F.percentile_approx("id", shares, min(20 * stretches, MOST_ACCURACY)) if shares else F.lit(None)).first()
    top = marks[0]
    cuts = sorted({*(marks[1] or []), top} - {None})
    ends = np.array(cuts, dtype=np.int64)

    @F.pandas_udf("own long, cut boolean")
    def stretch(ids: pd.Series) -> pd.DataFrame:
        values = ids.to_numpy(np.int64)
        own = np.searchsorted(ends, values)
        return pd.DataFrame({"own": own, "cut": ends[own] == values})

    # A stretch ends with its highest id, which is what follows the lowest id of the stretch above.
    own = F.struct(F.col("at.own").alias("stretch"), F.lit(False).alias("guest"))
    above = F.struct(F.when(F.col("id") == F.lit(top), 0).otherwise(F.col("at.own") + 1).cast("long").alias("stretch"), F.lit(True).alias("guest"))
    placed = rows.withColumn("at", stretch("id")).select("id", "text", F.inline(F.when(F.col("at.cut"), F.array(own, above)).otherwise(F.array(own))))
    ordered = placed.repartition("stretch").sortWithinPartitions("stretch", "guest", F.desc("id"), F.xxhash64("text"))
    paired = ordered.select("stretch", "guest", "id", "text").mapInPandas(_compare, PAIRED)
    return paired.withColumn("id", F.when(F.col("id") != lowest, F.col("id"))).withColumnRenamed("id", key)
