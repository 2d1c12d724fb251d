"""Group texts whose word shingles overlap, by an exact set similarity join.

A text's shingles are hashed and put in one order for all texts. Two sets that are
alike enough share at least ``l`` tokens among their first ones, the lead, whose
length depends on the set's size. Tokens that few texts share are indexed alone:
the pairs under them are counted, and those that can still share ``l`` go on.
Frequent tokens, which would pair too many texts, count only for texts that have
``l`` of them in the lead. They are indexed in combinations of two: of ``l`` shared
tokens some two follow each other closely in both texts. The texts under a
combination are tied to its lowest id, not paired.

The candidates' connected components are then compared whole, from the texts, in
blocks of bounded size. Equal sets are reduced to one text beforehand. No step
emits all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.components import components
from cityflow.llm.frames import Steps

# Tokens in the leads of more texts than this are frequent.
FREQUENT = 32
# Texts of one block; a group of more texts is compared block by block.
BLOCK_TEXTS = 1500
# Portions in which the tokens are counted, one after the other; the disk holds the shuffle of one at a time.
PORTIONS = 6
# Bits of the map that tells which texts are compared (4 MB); with more texts than bits it leaves out none.
MAP_BITS = 1 << 25
# Distinct words whose hashes a task remembers.
KNOWN_WORDS = 1_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: bytes | None, length: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words; the whole text if it has fewer; none without words."""
    words = (text or b"").translate(_LOWER).split()
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    span = min(length, len(words))
    if not span:
        return np.zeros(0, np.int64)
    out = np.full(len(h) - span + 1, span, np.uint64)
    for i in range(span):
        out = (out ^ (out >> np.uint64(29))) * _STEP + h[i : len(h) - span + 1 + i]
    out = (out ^ (out >> np.uint64(32))) * _STEP
    return np.unique((out ^ (out >> np.uint64(29))).view(np.int64))


def least_shared(n: int, percent: int) -> int:
    """Fewest tokens that a set of ``n`` shares with one that is alike enough."""
    return -(-n * percent // 100)


def lead_shared(n: int, percent: int) -> int:
    """How many tokens two leads share at least if the smaller set has ``n`` tokens."""
    least = least_shared(n, percent)
    return min((n - least + 1) // 2 + 8, least)


def lead_length(n: int, percent: int) -> int:
    return n - least_shared(n, percent) + lead_shared(n, percent)


def closest_steps(percent: int) -> int:
    """Within how many places two of the shared tokens follow each other in either lead.

    Two leads hold fewer than ``2 * (1 - s) / s * n`` tokens that aren't shared, over at least ``(1 - s) / 2 * n`` gaps.
    """
    return int(4 * 100 / percent) + 1


def link_groups(texts: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest position in the list that links reach, by counting shared tokens through an index."""
    sizes = np.array([len(t) for t in texts])
    tokens, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes)
    order = np.argsort(tokens, kind="stable")
    _, first, inverse, count = np.unique(tokens[order], return_index=True, return_inverse=True, return_counts=True)
    place = np.empty(len(tokens), np.int64)
    place[order] = inverse
    owner_by_token = owner[order]
    top, ends = np.arange(len(texts)), np.cumsum(sizes)
    for i in range(1, len(texts)):
        mine = place[ends[i] - sizes[i] : ends[i]]
        mine = mine[count[mine] > 1]
        if not len(mine):
            continue
        lengths = count[mine]
        at = np.repeat(first[mine] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        shared = np.bincount(owner_by_token[at], minlength=len(texts))[:i]
        linked = np.flatnonzero((shared > 0) & (100 * shared >= percent * (sizes[:i] + sizes[i] - shared)))
        if len(linked):
            met = np.append(top[linked], top[i])
            top[np.isin(top, met)] = met.min()
    return top


def _set_table(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``(id, n, digest, lead)`` of every row with its set's size, digest and first tokens."""

    @F.pandas_udf("n long, digest binary, lead array<long>")
    def sets(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in texts:
            found = [shingles(t, length, known) for t in batch]
            yield pd.DataFrame(
                {
                    "n": [len(s) for s in found],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in found],
                    "lead": [s[: lead_length(len(s), percent)] for s in found],
                }
            )

    return docs.select("id", sets("body").alias("set")).select("id", "set.*")


def _shared_least(n: Column, percent: int) -> Column:
    """``lead_shared`` as a column."""
    least = F.ceil(n * percent / 100)
    return F.least(F.floor((n - least + 1) / 2) + 8, least)


def _shared_tokens(sets: DataFrame, ours: DataFrame, steps: Steps) -> DataFrame:
    """``(token, id, n, texts)``: the lead tokens that several of ``ours`` have. Keeps a step for each portion."""
    found = []
    for i in range(PORTIONS):
        portion = F.filter("lead", lambda token: F.pmod(token, F.lit(PORTIONS)) == i)
        leads = steps.keep(sets.select("id", "n", portion.alias("lead")).join(ours, "id", "left_semi"), f"leads-{i}")
        tokens = leads.select("id", "n", F.explode("lead").alias("token"))
        counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
        found.append(steps.keep(tokens.join(counts, "token"), f"shared-tokens-{i}"))
        steps.drop(f"leads-{i}")
    return reduce(DataFrame.unionByName, found)


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: edges that connect every two sets which may be alike enough, from their shared tokens."""
    frequent = shared.where(F.col("texts") > FREQUENT)
    often = frequent.groupBy("id", "n").agg(F.count(F.lit(1)).alias("often"))

    few = shared.where(F.col("texts") <= FREQUENT).groupBy("token").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("t"))
    pairs = few.select("t", F.explode("t").alias("a")).select("a", F.explode(F.filter("t", lambda b: b["id"] > F.col("a.id"))).alias("b"))
    pairs = (
        pairs.where((F.col("a.n") * 100 >= F.col("b.n") * percent) & (F.col("b.n") * 100 >= F.col("a.n") * percent))
        .groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.least("a.n", "b.n").alias("n"))
        .agg(F.count(F.lit(1)).alias("both"))
        .withColumn("missing", _shared_least(F.col("n"), percent) - F.col("both"))
    )
    # What is missing must be made up by frequent tokens of either text.
    some = often.select(F.col("id").alias("of"), "often")
    unsure = pairs.where("missing > 0")
    for side in ("a", "b"):
        unsure = unsure.join(some, (F.col(side) == F.col("of")) & (F.col("often") >= F.col("missing")), "left_semi")
    close = pairs.where("missing <= 0").select("a", "b").unionByName(unsure.select("a", "b"))

    ruled = often.where(F.col("often") >= _shared_least(F.ceil(F.col("n") * percent / 100), percent)).select("id")
    runs = frequent.join(ruled, "id").groupBy("id").agg(F.sort_array(F.collect_list("token")).alias("t"))
    reach = closest_steps(percent)
    combinations = runs.select("id", F.posexplode("t").alias("i", "token"), "t").select(
        "id", F.explode(F.transform(F.slice("t", F.col("i") + 2, reach), lambda u: F.xxhash64("token", u))).alias("combination")
    )
    lowest = combinations.groupBy("combination").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    tied = combinations.join(lowest, "combination").where("id != b").select(F.col("id").alias("a"), "b")
    return close.unionByName(tied).distinct()


def _likely_among(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every row of ``docs`` whose ``id`` is a ``node``, and few others: a map of hashed bits goes to all tasks, so that other texts stay where they are."""

    def place(key: str) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(key), F.lit(MAP_BITS))
        return F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)

    stretch, at = place("node")
    bits = nodes.select(stretch.alias("stretch"), at.alias("at")).repartition("stretch").groupBy("stretch").agg(F.bitmap_construct_agg("at").alias("bits"))
    stretch, at = place("id")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(bits), stretch == F.col("stretch"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*docs.columns)


def _compare(docs: DataFrame, groups: DataFrame, length: int, percent: int) -> DataFrame:
    """``(a, b)``: links that connect the texts of each group which are alike enough."""
    sizes = groups.groupBy(F.col("component").alias("group")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # Each text goes to every pair of blocks that its own block is part of.
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.concat_ws("-", F.col("group"), F.least(other, block), F.greatest(other, block)),
    )
    placed = groups.join(sizes, F.col("component") == F.col("group")).select("node", F.explode(pairs).alias("task"))
    bodies = _likely_among(docs, groups).join(placed, F.col("id") == F.col("node")).select("task", "id", "body")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, now, ids, sets = _WordHashes(), None, [], []

        def ended() -> pd.DataFrame:
            top = link_groups(sets, percent) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            ours = np.array(ids, np.int64)
            return pd.DataFrame({"a": ours, "b": ours[top]})

        for batch in batches:
            done = []
            for task, key, body in zip(batch["task"], batch["id"], batch["body"]):
                if task != now:
                    done.append(ended())
                    now, ids, sets = task, [], []
                ids.append(key)
                sets.append(shingles(body, length, known))
            yield pd.concat(done) if done else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        yield ended()

    return bodies.repartition("task").sortWithinPartitions("task", "id").mapInPandas(links, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id)``: the lowest id that links reach from each text.

    Two texts are linked if the sets of their runs of ``length`` lower-case words
    have a Jaccard similarity of at least ``percent``. A text with fewer words is one run; null and
    wordless texts have an empty set and stand alone. ``key`` must be an integer;
    rows that share a key share a group, rows with a null key are left out, and an empty table gives
    no rows.
    """
    bodies = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("body"))
    steps = Steps(docs.sparkSession)
    sets = steps.keep(_set_table(bodies, length, percent), "sets")
    classes = sets.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("first"))
    members = sets.select("id", "n", "digest").join(classes.select("digest", "first"), "digest", "left")
    members = steps.keep(members.select("id", F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("first")), "members")
    ours = members.where("id = first and n_shingles > 0").select("id")
    shared = _shared_tokens(sets, ours, steps)
    steps.drop("sets")
    candidates = components(_candidates(shared, percent))
    steps.drop(*[f"shared-tokens-{i}" for i in range(PORTIONS)])
    found = components(_compare(bodies, candidates, length, percent))
    return (
        members.join(found, F.col("first") == F.col("node"), "left")
        .select("id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )
