"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cut a text's bytes, so an alignment only needs the byte offsets at
which tokens end. The shorter list of ends is searched in the longer one by galloping:
from the last place found, steps double until they pass the offset, and a binary search
ends within the last step. Offsets in both lists cut the tokens into groups, and
the difference of two neighbouring ranks is the range of tokens that a token overlaps.

How often two ids are linked is counted over all documents. The pairs found in the most
documents, whose number is bounded, are sent to every task; the others are joined by a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.frames import Steps

# Pairs of ids whose counts are sent to every task, at most.
SENT_PAIRS = 1_000_000
# Texts that one portion of results holds.
PORTION = 256
# An id pair is one number: the first id times this plus the second.
SECOND_IDS = 1 << 24

# How the byte-level tokenizers given as rank files split texts into words.
RANK_FILE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """``(encode, token_bytes)`` of a vocabulary file: a SentencePiece ``.model``, a byte-level ``.json`` or its ``.tiktoken`` ranks.

    Names of special tokens within a text are ordinary text, and none are added. A SentencePiece model puts a space before the text itself;
    for the others ``encode`` adds it.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(pieces.get_piece_size())
        names = [pieces.id_to_piece(i) for i in ids]
        table = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names)]
        return pieces.encode, table
    if path.endswith(".tiktoken"):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        words = tiktoken.Encoding(path, pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        return lambda text: words.encode_ordinary(" " + text), table
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    table = [b""] * model.get_vocab_size()
    for token, i in model.get_vocab(with_added_tokens=False).items():
        table[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return lambda text: model.encode(" " + text, add_special_tokens=False).ids, table


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each value of ``short`` the place of the first one in ``long`` that isn't less. Both ascend; ``long`` ends no lower."""
    at, places = 0, []
    for value in short:
        if long[at] < value:
            step = 1
            while at + step < len(long) and long[at + step] < value:
                at += step
                step *= 2
            at = bisect_left(long, value, at + 1, min(at + step, len(long)))
        places.append(at)
    return places


class Aligned:
    """The groups and links of two token sequences whose tokens end at ``ends_a`` and ``ends_b``."""

    def __init__(self, ends_a: np.ndarray, ends_b: np.ndarray) -> None:
        swap = len(ends_b) < len(ends_a)
        short, long = (ends_b, ends_a) if swap else (ends_a, ends_b)
        at = np.array(gallop(short.tolist(), long.tolist()), np.int64)
        common = long[at] == short
        # A token overlaps what lies between its own rank and the one before, which is left out if both sequences end there.
        first = np.r_[0, at[:-1] + common[:-1]]
        overlaps = at - first + 1
        inner = np.repeat(np.arange(len(short)), overlaps)
        outer = np.arange(len(inner)) - np.repeat(np.cumsum(overlaps) - overlaps, overlaps) + np.repeat(first, overlaps)
        cuts = np.flatnonzero(common) + 1, at[common] + 1
        self.links = (outer, inner) if swap else (inner, outer)
        self.group_ends = cuts[::-1] if swap else cuts


class _Texts:
    """Ids as texts with the mark that follows them: a comma within a group, else ``last``."""

    def __init__(self, ids: int, last: str) -> None:
        self.marked = np.array([[f"{i}," for i in range(ids)], [f"{i}{last}" for i in range(ids)]], object)

    def of(self, ids: np.ndarray, group_ends: np.ndarray) -> np.ndarray:
        last = np.zeros(len(ids), np.int64)
        last[group_ends - 1] = 1
        return self.marked[last, ids]


def _in_groups(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
    """The texts of both sequences joined group by group, the first sequence's part of a group before the second's."""
    out = np.empty(len(a) + len(b), object)
    out[np.arange(len(a)) + np.repeat(np.r_[0, ends_b[:-1]], np.diff(ends_a, prepend=0))] = a
    out[np.arange(len(b)) + np.repeat(ends_a, np.diff(ends_b, prepend=0))] = b
    return "".join(out.tolist())[:-1]


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per text of ``docs`` (``id``, ``text``): its counts and groups, and its distinct linked id pairs with their numbers."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, bytes_a), (encode_b, bytes_b) = load_tokenizer(first), load_tokenizer(second)
        size_a, size_b = (np.array([len(t) for t in table], np.int64) for table in (bytes_a, bytes_b))
        text_a, text_b = _Texts(len(bytes_a), "|"), _Texts(len(bytes_b), ";")
        none = np.zeros(0, np.int64)

        def one(text: str | None) -> tuple:
            if not text:
                return (0, 0, 0, 0), "", none, none
            whole, a, b = (" " + text).encode(), encode_a(text), encode_b(text)
            if b"".join(map(bytes_a.__getitem__, a)) != whole or b"".join(map(bytes_b.__getitem__, b)) != whole:
                return (0, 0, 0, 0), "", none, none
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            found = Aligned(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
            in_a, in_b = found.links
            ends_a, ends_b = found.group_ends
            pairs, times = np.unique(a[in_a] * SECOND_IDS + b[in_b], return_counts=True)
            groups = _in_groups(text_a.of(a, ends_a), text_b.of(b, ends_b), ends_a, ends_b)
            return (len(a), len(b), len(ends_a), len(in_a)), hashlib.sha256(groups.encode()).hexdigest(), pairs, times

        for batch in batches:
            for i in range(0, len(batch), PORTION):
                some = batch.slice(i, PORTION)
                counts, digests, pairs, times = zip(*[one(t) for t in some.column("text").to_pylist()])
                starts = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(np.concatenate(v), t)) for v, t in ((pairs, pa.int64()), (times, pa.int32()))]
                numbers = [pa.array(n, pa.int64()) for n in zip(*counts)]
                yield pa.RecordBatch.from_arrays([some.column("id"), *numbers, pa.array(digests), *lists], ["id", *COUNTS, "groups_sha256", "pairs", "times"])

    key = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(align, f"id {key}, {' long, '.join(COUNTS)} long, groups_sha256 string, pairs array<long>, times array<int>")


def align_tokens(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers align in every text, given the paths of their vocabularies, which every task reads.

    Each row has ``id``, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` between common ends and of ``n_links``, the pairs of
    tokens that overlap; ``groups_sha256`` of the groups' ids (``a1,a2|b1;a3|b2,b3``). A pair of ids counts the documents that link it:
    ``count_sum`` adds the counts of a text's links, and ``n_best`` is the number of links whose count is the highest of their first id.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no tokens: zeros and ``''``. Keys may be
    null or repeat, and an empty table gives no rows.
    """
    steps = Steps(docs.sparkSession)
    # Once stored, the numbers are fixed; they keep rows apart that have no key or share one.
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    aligned = steps.keep(_aligned(texts, first, second).withColumn("row", F.monotonically_increasing_id()), "alignments")

    counts = steps.keep(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts")), "pairs")
    first_id = F.floor(F.col("pair") / SECOND_IDS)
    # One row per id of the first vocabulary.
    highest = counts.groupBy(first_id.alias("of")).agg(F.max("texts").alias("highest"))
    counts = counts.join(F.broadcast(highest), first_id == F.col("of")).select("pair", "texts", (F.col("texts") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("texts")).first()[0] or 0
    # At most SENT_PAIRS pairs can each have this share of the total.
    often = F.col("texts") * SENT_PAIRS >= total

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sent = F.broadcast(counts.where(often))
    sums = [F.sum(F.when(F.col("best"), F.col("times"))).alias("best"), F.sum(F.col("times") * F.col("texts")).alias("count")]
    known = links.join(sent, "pair").groupBy("row").agg(*sums)
    rare = links.join(sent, "pair", "left_anti").join(counts.where(~often), "pair").groupBy("row").agg(*sums)
    both = known.unionByName(rare).groupBy(F.col("row").alias("of")).agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return aligned.join(both, F.col("row") == F.col("of"), "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"
    )
