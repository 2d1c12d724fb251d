"""Mix the sources of a corpus to target weights.

Each source's documents are dealt into blocks by a hash, which permutes them.
A source's target is a number of whole passes over its blocks plus a rest, drawn
block by block in permuted order. The drawn blocks of all sources are then split
among the output shards by a tree: each node hands half of its shards a
multivariate-hypergeometric share of every source's blocks, so that every shard
gets its exact number of blocks, in the proportions of a random draw without
replacement, and every source's blocks are used up exactly. The tree works on
counts per source; documents are only joined with the blocks' result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm.frames import stored, unit_hash

# Blocks per source: bounds the error of a source's rest to the smallest block left out.
BLOCKS = 4096


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(population: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` draws without replacement hit the ``marked`` items of ``population``.

    Inverts the distribution at ``chance`` (0 to 1), visiting the mode first and
    then the values above and below it. The probabilities follow from that of
    the mode by ratios of neighbours; values over ten standard deviations away
    weigh less than a double can tell and are not visited.
    """

    def bounds(v: Column) -> Column:
        low, high = F.greatest(F.lit(0), v["d"] + v["m"] - v["p"]), F.least(v["d"], v["m"])
        mode = F.least(high, F.greatest(low, F.floor((v["d"] + 1.0) * (v["m"] + 1) / (v["p"] + 2))))
        share = v["d"] * 1.0 / F.greatest(v["p"], F.lit(1))
        reach = F.ceil(10 * F.sqrt(F.greatest(v["m"] * share * (1 - share), F.lit(0.0)))) + 10
        return F.struct(
            v["p"].alias("p"), v["m"].alias("m"), v["d"].alias("d"), v["u"].alias("u"), mode.alias("mode"),
            F.greatest(low, mode - reach).alias("low"), F.least(high, mode + reach).alias("high"),
        )

    def walk(v: Column, first: Column, last: Column, step: int, begun: Column, goal: Column) -> Column:
        """From next to the mode to the end: weight so far, and the value at which it reaches ``goal``."""

        def visit(at: Column, k: Column) -> Column:
            if step > 0:
                ratio = (v["m"] - k + 1.0) * (v["d"] - k + 1) / (k * (v["p"] - v["m"] - v["d"] + k))
            else:
                ratio = (k + 1.0) * (v["p"] - v["m"] - v["d"] + k + 1) / ((v["m"] - k) * (v["d"] - k))
            weight = at["weight"] * ratio
            total = at["total"] + weight
            found = F.coalesce(at["found"], F.when(total >= goal, k))
            return F.struct(weight.alias("weight"), total.alias("total"), found.alias("found"))

        values = F.when((last - first) * step >= 0, F.sequence(first, last, F.lit(step).cast("long"))).otherwise(
            F.array().cast("array<bigint>")
        )
        start = F.struct(F.lit(1.0).alias("weight"), begun.alias("total"), F.lit(None).cast("long").alias("found"))
        return F.aggregate(values, start, visit)

    def pick(v: Column) -> Column:
        never = F.lit(float("inf"))
        above = walk(v, v["mode"] + 1, v["high"], 1, F.lit(1.0), never)["total"]
        whole = let(above, lambda a: walk(v, v["mode"] - 1, v["low"], -1, a, never)["total"])
        return let(whole * v["u"], lambda goal: F.when(goal <= 1, v["mode"]).otherwise(
            let(walk(v, v["mode"] + 1, v["high"], 1, F.lit(1.0), goal), lambda up: F.coalesce(
                up["found"], walk(v, v["mode"] - 1, v["low"], -1, up["total"], goal)["found"], v["low"]
            ))
        ))

    value = F.struct(
        population.cast("long").alias("p"), marked.cast("long").alias("m"), draws.cast("long").alias("d"), chance.alias("u")
    )
    return let(let(value, bounds), pick)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: the sources' weighted shares of all sizes.

    Sources in code-point order, null last, have the ``weights`` in turn. No
    target exceeds ``most`` times its source's size; what is cut off is shared
    again by weight among the rest until none is above. A source without words
    has target 0. Works on one short row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    # Filling by level: with the k sources that reach their limit first held at it, the others
    # share the rest at one level per unit of weight. The level to use is the highest over k.
    limit = F.col("source_size") * float(most)
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    held = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    free = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(whole) - held) / free
    return (
        sizes.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", F.least(limit, F.max("level").over(whole) * F.col("weight")))
        .drop("weight", "level")
    )


def split_among_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``(source, quota)`` to ``(source, ends)``: where each output shard's run of the source's blocks ends.

    ``quotas`` has a row per source; a node of the tree holds one count per source.
    """
    node = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct("source", "quota"))).alias("parts"))
    node = node.select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "parts")

    def halve(parts: Column, width: Column, first: Column) -> Column:
        total = F.aggregate(parts, F.lit(0).cast("long"), lambda t, p: t + p["quota"])
        begin = let(total, lambda t: F.struct(
            t.alias("left"), F.floor(t * F.floor(width / 2) / width).alias("draws"),
            F.array().cast("array<struct<source:string,quota:bigint>>").alias("parts"),
        ))

        def draw(at: Column, part: Column) -> Column:
            chance = unit_hash(F.lit(seed), first, width, part["source"])
            return let(hypergeometric(at["left"], part["quota"], at["draws"], chance), lambda n: F.struct(
                (at["left"] - part["quota"]).alias("left"), (at["draws"] - n).alias("draws"),
                F.concat(at["parts"], F.array(F.struct(part["source"].alias("source"), n.alias("quota")))).alias("parts"),
            ))

        return F.aggregate(parts, begin, draw, lambda at: at["parts"])

    for _ in range((shards - 1).bit_length()):
        lower = F.floor(F.col("width") / 2).cast("int")
        rest = F.zip_with("parts", "taken", lambda p, t: F.struct(p["source"].alias("source"), (p["quota"] - t["quota"]).alias("quota")))
        halves = F.array(
            F.struct(F.col("first"), lower.alias("width"), F.col("taken").alias("parts")),
            F.struct((F.col("first") + lower).alias("first"), (F.col("width") - lower).alias("width"), rest.alias("parts")),
        )
        node = (
            node.withColumn("taken", halve(F.col("parts"), F.col("width"), F.col("first")))
            .select(F.inline(halves))
            .where("width > 0")
        )
    runs = node.select("first", F.inline("parts")).groupBy("source").agg(F.array_sort(F.collect_list(F.struct("first", "quota"))).alias("runs"))
    ends = F.aggregate(
        "runs",
        F.array().cast("array<bigint>"),
        lambda ends, run: F.concat(ends, F.array(F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) + run["quota"])),
    )
    return runs.select("source", ends.alias("ends"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    shards: int = 16,
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document, and into which output shards.

    Returns ``row`` (the whole input row), ``size``, ``source_size``, ``target``
    and ``places``: one ``(shard, ticket)`` per copy taken, to be read in ticket
    order within a shard. A source's taken sizes miss its target by less than
    its smallest block left out. Documents without words follow their block,
    and a source without any gives nothing; a null source is a source of its own; rows that share a key and text have the
    same places; an empty table gives no rows. Reruns give the same mix.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(key), size), F.lit(BLOCKS))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("source"), F.col(key).alias("key"), size.alias("size"), block.alias("block"))
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    order = F.xxhash64(F.lit(seed), F.lit("order"), "block", "source")
    by_source = blocks.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.array_sort(F.collect_list(F.struct(order.alias("order"), "block", "words"))).alias("blocks")
    )
    # Stored, so that the texts are counted once for all that follows from the sources' sizes.
    sources = stored(by_source, "source-blocks")
    targets = source_targets(sources.select("source", "source_size"), weights, most)

    def fits(at: Column, b: Column) -> Column:
        return F.when(
            (at["rest"] > 0) & (b["words"] <= at["rest"]), F.struct((at["rest"] - b["words"]).alias("rest"), F.concat(at["drawn"], F.array(b["block"])).alias("drawn"))
        ).otherwise(at)

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.struct((F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"), F.array().cast("array<bigint>").alias("drawn"))
    quotas = (
        sources.join(targets.select(F.col("source").alias("named"), "target"), F.col("source").eqNullSafe(F.col("named")))
        .drop("named")
        .withColumn("passes", passes.cast("long"))
        .withColumn("drawn", F.when(F.col("source_size") > 0, F.aggregate("blocks", rest, fits, lambda at: at["drawn"])).otherwise(F.array().cast("array<bigint>")))
        .withColumn("quota", F.col("passes") * F.size("blocks") + F.size("drawn"))
    )
    ends = split_among_shards(quotas.select("source", "quota"), shards, seed).withColumnRenamed("source", "named")
    turns = F.when(F.col("passes") > 0, F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)).otherwise(F.array().cast("array<bigint>"))
    spots = F.concat(
        F.transform(turns, lambda t: t * F.col("n_blocks") + F.col("rank")),
        F.when(F.col("last") > 0, F.array(F.col("passes") * F.col("n_blocks") + F.col("last") - 1)).otherwise(F.array().cast("array<bigint>")),
    )
    drawn = (
        quotas.join(ends, F.col("source").eqNullSafe(F.col("named")))
        .select("source", "source_size", "target", "passes", "drawn", "ends", F.size("blocks").cast("long").alias("n_blocks"), F.posexplode("blocks").alias("rank", "b"))
        .withColumn("last", F.array_position("drawn", F.col("b.block")))
        .select(
            F.col("source").alias("named"), "source_size", "target", F.col("b.block").alias("drawn_block"),
            F.transform(spots, lambda i: F.size(F.filter("ends", lambda end: end <= i))).alias("shards"),
        )
    )
    drawn = stored(drawn, "drawn-blocks")
    tickets = F.transform("shards", lambda s, i: F.struct(s.alias("shard"), F.xxhash64(F.lit(seed), "key", i).alias("ticket")))
    return rows.join(drawn, F.col("source").eqNullSafe(F.col("named")) & (F.col("block") == F.col("drawn_block"))).select(
        "row", "size", "source_size", "target", tickets.alias("places")
    )
