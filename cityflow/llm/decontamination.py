"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

Texts are reduced to lower-case words with a single space around each. The
patterns are windows of consecutive words of the items. Shift tables over short
blocks of bytes skip the positions where no pattern can end; where a block ends a
pattern's first stretch, the hash of that stretch selects the patterns to compare.
Benchmark texts go to the tasks in parts of a fixed size, and every part searches
all documents, so a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.frames import stored

# Bytes of item text whose windows are searched for in one pass, and passes between two stored steps.
PART_BYTES = 1_000_000
PASSES = 16
# Blocks of this many bytes occur in few places of ordinary text, which keeps the shifts long.
BLOCK = 12

# ASCII letters become lower case, digits and bytes beyond ASCII stay, all else separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
HITS = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


def fold_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for a null text."""
    return (text or b"").translate(_FOLD).split()


def padded(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def windows(words: list[bytes], length: int) -> Iterator[bytes]:
    """Every run of ``length`` words; the whole text if it has fewer, nothing if it has none."""
    for i in range(max(len(words) - length, 0) + 1 if words else 0):
        yield padded(words[i : i + length])


class BlockShiftSearch:
    """Shift tables and buckets for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.reach = min(map(len, patterns))
        self.block = max(1, min(BLOCK, self.reach // 2))
        self.far = self.reach - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for p in patterns:
            self.buckets[p[: self.reach]].append(p)
        for stretch in self.buckets:
            for end in range(self.block, self.reach + 1):
                piece = stretch[end - self.block : end]
                self.shifts[piece] = min(self.shifts.get(piece, self.far), self.reach - end)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and pattern of every occurrence, by start."""
        at, block, far, shifts = self.reach, self.block, self.far, self.shifts.get
        while at <= len(text):
            shift = shifts(text[at - block : at], far)
            if shift:
                at += shift
                continue
            start = at - self.reach
            for p in self.buckets.get(text[start:at], ()):
                if text.startswith(p, start):
                    yield start, p
            at += 1


class ItemSearch:
    """All windows of some benchmark items, searched for in one text at a time."""

    def __init__(self, items: list[tuple[str | None, bytes]], length: int):
        self.owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            for w in windows(fold_words(text), length):
                self.owners[w].update([] if item is None else [item])
        classes: dict[int, list[bytes]] = defaultdict(list)
        for w in self.owners:
            classes[len(w).bit_length()].append(w)
        self.searches = [BlockShiftSearch(c) for c in classes.values()]

    def hits(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, disjoint spans of hit words (first and last index), and ids of the items found."""
        words = fold_words(text)
        body = padded(words)
        found: list[tuple[int, int]] = []
        items: set[str] = set()
        for search in self.searches:
            word = seen = 0
            for start, pattern in search.find(body):
                word += body.count(b" ", seen, start)
                seen = start
                found.append((word, word + pattern.count(b" ") - 2))
                items |= self.owners[pattern]
        spans: list[tuple[int, int]] = []
        for first, last in sorted(found):
            if spans and first <= spans[-1][1] + 1:
                spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
            else:
                spans.append((first, last))
        return len(words), spans, sorted(items)


def _search(items: list[tuple[str | None, bytes]], length: int):
    @F.pandas_udf(HITS)
    def hits(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = ItemSearch(items, length)
        for batch in texts:
            yield pd.DataFrame([search.hits(t) for t in batch], columns=["n_words", "spans", "items"])

    return hits


def _parts(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in parts of about ``PART_BYTES``, read one partition at a time; one empty part if there are none."""
    part, size, any_yet = [], 0, False
    for row in benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        part.append((row[0], bytes(row[1] or b"")))
        size += len(part[-1][1])
        if size >= PART_BYTES:
            yield part
            part, size, any_yet = [], 0, True
    if part or not any_yet:
        yield part


def _covered(spans: Column) -> Column:
    """Number of distinct words in spans that may overlap."""
    start = F.struct(F.lit(-1).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda at, s: F.struct(
            F.greatest(at["end"], s["last"]).alias("end"),
            (at["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"] - 1, at["end"]))).alias("n"),
        ),
        lambda at: at["n"],
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    length: int = 13,
    share: float = 0.05,
) -> DataFrame:
    """Which words of each document lie in a benchmark passage of ``length`` words.

    Returns ``row`` (the whole input row), ``n_words``, ``spans`` (first and last
    index of hit words), ``n_hit``, ``items`` (ids of the items found, sorted as
    text) and ``contaminated``: whether any word is hit and hit words make up at
    least ``share`` of all. An item with fewer words is searched for whole. Null
    and empty texts have no words; items without an id mark words but are not
    listed; an empty benchmark finds nothing.
    """
    found = docs.select(F.struct("*").alias("row"), F.col(text).cast("binary").alias("body"))
    none = {"spans": "array<struct<first:bigint,last:bigint>>", "items": "array<string>"}
    found = found.select("*", F.lit(0).cast("long").alias("n_words"), *[F.array().cast(t).alias(c) for c, t in none.items()])
    for k, part in enumerate(_parts(benchmark, item, item_text)):
        if k and k % PASSES == 0:
            found = stored(found, "contamination")
        hit = found.withColumn("hit", _search(part, length)("body"))
        found = hit.select(
            "row", "body", "hit.n_words", F.concat("spans", "hit.spans").alias("spans"), F.array_union("items", "hit.items").alias("items")
        )
    return found.select("row", "n_words", "spans", _covered(F.col("spans")).alias("n_hit"), F.array_sort("items").alias("items")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))
    )
