"""Remove passages that repeat across a corpus, keeping the earliest occurrence.

Passages are runs of whole sentences, one from and one up to each sentence, so that a
repeated paragraph is found whatever stands around it in its line. Where sentences
aren't marked, runs of words take their place. Short lines count as a whole. Passages
are normalised (case, white space) and hashed once. The stored digests are grouped over the
whole corpus, a portion of them at a time, with a running minimum in every task, so a passage
that every document has costs one row per task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cityflow.llm.frames import Steps

# Lines of fewer words are never removed, nor are lines without letters and digits (rules, brackets).
LEAST_WORDS = 1
# Words of a passage within a longer line, and of a sentence that is also compared in parts.
PASSAGE_WORDS, LONG_SENTENCE = 12, 40
SENTENCE_END = re.compile(
    r"(?<![.!?…。！？])[.!?…。！？]++[\"'”’»)\]」』]*+(?:\s+|$)|(?<![。！？])[。！？]++[\"'”’»)\]」』]*+|$"
)
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces: so many characters count as a word.
UNSPACED, WORD_CHARACTERS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff", 3
UNSPACED_CHARACTER, PIECE = re.compile(f"[{UNSPACED}]"), re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
# Texts whose passages a task holds at once.
TEXTS_AT_ONCE = 100
# Portions in which the digests are grouped, one after the other; the disk holds the shuffle of one at a time.
PORTIONS = 2
# The most frequent passages are spread over many tasks; any other has less than a thousandth of all rows.
COMMON, SPREAD = 1000, 200


def line_places(text: str | None) -> Iterator[tuple[int, str]]:
    """Start in characters and text of each line."""
    start = 0
    for line in text.split("\n") if text is not None else ():
        yield start, line
        start += len(line) + 1


def passages(line: str) -> list[tuple[int, int, list[str]]]:
    """Start, end and words of each sentence of a line; together they are the line."""
    found: list[tuple[int, int, list[str]]] = []
    at = 0
    for mark in SENTENCE_END.finditer(line):
        if mark.end() > at:
            found.append((at, mark.end(), line[at : mark.end()].lower().split()))
            at = mark.end()
    return found


def size_in_words(text: str, words: list[str]) -> int:
    """Number of words, those of scripts without spaces estimated from their characters."""
    characters = 0 if text.isascii() else len(UNSPACED_CHARACTER.findall(text))
    return max(len(words), characters // WORD_CHARACTERS)


def word_runs(sentence: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of the run of ``PASSAGE_WORDS`` words from each word on."""
    pieces = [(m.start(), m.end(), m[0].lower()) for m in PIECE.finditer(sentence)]
    sizes = [1 if UNSPACED_CHARACTER.match(word) else WORD_CHARACTERS for _, _, word in pieces]
    last = size = 0
    for first, (start, _, _) in enumerate(pieces):
        while size < PASSAGE_WORDS * WORD_CHARACTERS:
            if last == len(pieces):
                return
            size += sizes[last]
            last += 1
        yield start, pieces[last - 1][1], [word for _, _, word in pieces[first:last]]
        size -= sizes[first]


def line_passages(line: str, least_words: int) -> dict[tuple[int, int], list[str]]:
    """Words of each passage of a line by its start and end. What a passage is depends on nothing around it."""
    sentences = passages(line)
    sizes = [size_in_words(line[start:end], words) for start, end, words in sentences]
    if sum(sizes) < PASSAGE_WORDS:
        whole = [word for _, _, words in sentences for word in words]
        return {(0, len(line)): whole} if sum(sizes) >= least_words and re.search(r"[^\W_]", line) else {}
    found: dict[tuple[int, int], list[str]] = {}
    for i in range(len(sentences)):
        for step in (1, -1):
            j, size = i, sizes[i]
            while size < PASSAGE_WORDS and 0 <= j + step < len(sentences):
                j += step
                size += sizes[j]
            if size >= PASSAGE_WORDS:
                first, last = min(i, j), max(i, j)
                found[sentences[first][0], sentences[last][1]] = [word for _, _, words in sentences[first : last + 1] for word in words]
        if sizes[i] > LONG_SENTENCE:
            start, end, _ = sentences[i]
            found |= {(start + a, start + b): words for a, b, words in word_runs(line[start:end])}
    return found


def passage_digests(text: str | None, least_words: int) -> list[tuple[bytes, int, int]]:
    """Digest, start and end of each passage, in text order; case and spacing don't matter."""
    return [
        (hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest(), at + start, at + end)
        for at, line in line_places(text)
        for (start, end), words in sorted(line_passages(line, least_words).items())
    ]


def cut_out(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without ``spans`` (sorted, each within a line; they may overlap). A line of which nothing is left goes with its line break."""
    if text is None or not spans:
        return text
    lines, k = [], 0
    for at, line in line_places(text):
        end, kept, touched = at + len(line), [], False
        while k < len(spans) and spans[k][0] < end:
            kept.append(text[at : spans[k][0]])
            at, touched, k = max(at, spans[k][1]), True, k + 1
        rest = "".join(kept) + text[at:end]
        if rest or not touched:
            lines.append(rest)
    return "\n".join(lines)


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    spans = ([] if s is None else list(zip(s, e)) for s, e in zip(starts, ends))
    return pd.Series([cut_out(t, s) for t, s in zip(texts, spans)], dtype=object)


def _later_occurrences(units: DataFrame, portion: int, steps: Steps) -> DataFrame:
    """``(key, start, end, kept_by)`` of every passage in a portion of the digests that occurs earlier, too. Keeps a step."""
    units = units.where(F.pmod(F.hash("digest"), F.lit(PORTIONS)) == portion)
    place = F.struct(F.col("key").isNull().alias("last"), "key", "start", "end")
    counted = units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = steps.keep(counted.where("n > 1"), f"repeated-passages-{portion}")
    common = F.broadcast(repeated.orderBy(F.desc("n"), "digest").limit(COMMON).select("digest", F.lit(True).alias("common")))
    parts = F.when(F.col("common"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    part = F.when(F.col("common"), F.pmod(F.hash("key", "start"), F.lit(SPREAD))).otherwise(0)
    later = (
        units.join(common, "digest", "left")
        .withColumn("part", part)
        .join(repeated.join(common, "digest", "left").select("digest", "first", F.explode(parts).alias("part")), ["digest", "part"])
        .where(~(F.col("key").eqNullSafe(F.col("first.key")) & (F.col("start") < F.col("first.end"))))
        .select("key", "start", "end", F.col("first.key").alias("kept_by"))
    )
    found = steps.keep(later, f"later-passages-{portion}")
    steps.drop(f"repeated-passages-{portion}")
    return found


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus.

    The earliest occurrence is the one in the lowest ``key`` (null keys last) and
    then the first in the text. Returns ``row`` (the whole input row), ``kept`` (the
    remaining text) and ``removed``: for each passage taken out its ``start``
    and ``end`` in characters of the original text and ``kept_by``, the key of the
    document that keeps it; they may overlap. A passage that overlaps its own first
    occurrence stays. A null text stays null, and a document whose passages all
    went has an empty text. Rows that share a key count as one document; an empty
    table gives no rows.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(i, TEXTS_AT_ONCE)
                found = [passage_digests(t, least_words) for t in some.column("text").to_pylist()]
                owner = [at for at, passages_of in enumerate(found) for _ in passages_of]
                columns = list(zip(*[p for passages_of in found for p in passages_of])) or [[], [], []]
                kinds = pa.binary(), pa.int32(), pa.int32()
                yield pa.RecordBatch.from_arrays(
                    [some.column("key").take(pa.array(owner, pa.int64())), *map(pa.array, columns, kinds)], ["key", "digest", "start", "end"]
                )

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    steps = Steps(docs.sparkSession)
    schema = f"key {texts.schema['key'].dataType.simpleString()}, digest binary, start int, end int"
    units = steps.keep(texts.mapInArrow(digests, schema), "passages")
    later = reduce(DataFrame.unionByName, [_later_occurrences(units, i, steps) for i in range(PORTIONS)])
    steps.drop("passages")
    gone = later.groupBy(F.col("key").alias("of")).agg(F.sort_array(F.collect_set(F.struct("start", "end", "kept_by"))).alias("removed"))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.join(gone, F.col("key").eqNullSafe(F.col("of")), "left").select(
        "row",
        without_spans("text", F.col("removed.start"), F.col("removed.end")).alias("kept"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
