"""Plan transports that level out many places over a short total distance.

A first plan orders the places along a curve that keeps neighbours together, and matches what they give and take in
that order, all with running sums. Then the plan is mended in turns: its moves are dealt into blocks of bounded size, each time by
another place on the map, and a task finds the cheapest moves between the places of its block. No turn makes the plan longer. A
network that fits into one block is solved exactly at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.functions.geo import EARTH_RADIUS, metres_between
from cityflow.session import run_folder

# Places that a task solves at once, about, and how often larger networks are mended.
BLOCK, TURNS = 400, 6
# Bits of each coordinate in a place's position along the curve, and those of them that name its stretch.
CURVE_BITS, STRETCH_BITS = 20, 8
# Price in metres of a unit that has to move and doesn't; more than any way on the globe.
UNSETTLED = 1e8


def distances(lon: np.ndarray, lat: np.ndarray, other_lon: np.ndarray, other_lat: np.ndarray) -> np.ndarray:
    """Great-circle metres from each point to each other one."""
    lon, lat, other_lon, other_lat = (np.radians(a.astype(float)) for a in (lon, lat, other_lon, other_lat))
    h = np.sin((other_lat - lat[:, None]) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(other_lat) * np.sin((other_lon - lon[:, None]) / 2) ** 2
    return 2 * EARTH_RADIUS * np.arcsin(np.minimum(1, np.sqrt(h)))


def shortest_ways(gap: np.ndarray, flow: np.ndarray, left: np.ndarray, lacks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """How far rows and columns are from the nearest row with something left, what comes before each, and the columns that lack something, nearest first.

    Amounts already sent can be taken back at no cost. Whatever is farther than the last such column may be farther than said.
    """
    rows, columns = gap.shape
    row_far, column_far = np.where(left > 0, 0.0, np.inf), np.full(columns, np.inf)
    from_row, from_column = np.full(columns, -1), np.full(rows, -1)
    # The same distances, but endless where the search has been.
    row_next, column_next = row_far.copy(), column_far.copy()
    row_open, column_open = np.ones(rows, bool), np.ones(columns, bool)
    ends: list[int] = []
    lacking = np.count_nonzero(lacks)
    while len(ends) < lacking:
        r, c = row_next.argmin(), column_next.argmin()
        if row_next[r] <= column_next[c]:
            way = row_next[r] + gap[r]
            row_open[r], row_next[r] = False, np.inf
            closer = column_open & (way < column_far)
            column_far[closer] = column_next[closer] = way[closer]
            from_row[closer] = r
        else:
            near = column_next[c]
            column_open[c], column_next[c] = False, np.inf
            if lacks[c]:
                ends.append(c)
            closer = row_open & (flow[:, c] > 0) & (near < row_far)
            row_far[closer] = row_next[closer] = near
            from_column[closer] = c
    return row_far, column_far, from_row, from_column, ends


def cheapest_flow(cost: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Whole amounts from rows to columns that use up ``supply`` and ``demand`` (equal sums) at the least total cost.

    Each turn finds the shortest way from a row with something left to every column that lacks something, and sends as much as possible along
    all of them; a way may take back earlier amounts.
    """
    rows, columns = cost.shape
    flow, left, lacks = np.zeros(cost.shape, np.int64), supply.copy(), demand.copy()
    row_price, column_price = np.zeros(rows), cost.min(axis=0) if rows else np.zeros(columns)
    while left.any():
        gap = np.maximum(cost + row_price[:, None] - column_price, 0)
        row_far, column_far, from_row, from_column, ends = shortest_ways(gap, flow, left, lacks)
        for end in ends:
            c, way, amount = end, [], lacks[end]
            while True:
                r = from_row[c]
                way.append((r, c, 1))
                if from_column[r] < 0:
                    amount = min(amount, left[r])
                    break
                c = from_column[r]
                way.append((r, c, -1))
                amount = min(amount, flow[r, c])
            # Nothing, if the ways before it used up a part of this one.
            if amount:
                for row, column, sign in way:
                    flow[row, column] += sign * amount
                left[r] -= amount
                lacks[end] -= amount
        row_price += np.minimum(row_far, column_far[ends[-1]])
        column_price += np.minimum(column_far, column_far[ends[-1]])
    return flow


def settle(places: pd.DataFrame) -> np.ndarray:
    """The cheapest amounts from each place to each other one.

    A place must give ``give`` and can give ``may_give`` more, or must take ``take`` and can take ``may_take`` more. What can't be settled within the block stays.
    """
    n = len(places)
    must = np.r_[places["give"], places["may_give"]].astype(np.int64), np.r_[places["take"], places["may_take"]].astype(np.int64)
    (givers, takers), count = (np.flatnonzero(m) for m in must), n
    supply, demand = must[0][givers], must[1][takers]
    at = places.iloc[givers % n], places.iloc[takers % n]
    cost = np.zeros((len(givers) + 1, len(takers) + 1))
    cost[:-1, :-1] = distances(at[0]["lon"].to_numpy(), at[0]["lat"].to_numpy(), at[1]["lon"].to_numpy(), at[1]["lat"].to_numpy())
    # The last row and column stand for staying: free for what may move, dear for what must.
    cost[:-1, -1], cost[-1, :-1] = np.where(givers < n, UNSETTLED, 0), np.where(takers < n, UNSETTLED, 0)
    flow = cheapest_flow(cost, np.r_[supply, demand.sum()], np.r_[demand, supply.sum()])[:-1, :-1]
    out = np.zeros((count, count), np.int64)
    np.add.at(out, (givers[:, None] % n, takers[None, :] % n), flow)
    return out


def curve(lon: Column, lat: Column) -> Column:
    """Position along a curve through all cells of a fine grid, in which neighbours are mostly near each other (Z-order)."""
    cells = [F.floor((c + half) / (2 * half) * ((1 << CURVE_BITS) - 1)).cast("long") for c, half in ((lon, 180.0), (lat, 90.0))]
    bits = [F.shiftleft(F.shiftright(c, i).bitwiseAND(1), 2 * i + odd) for odd, c in enumerate(cells) for i in range(CURVE_BITS)]
    return sum(bits[1:], bits[0])


def _running(places: DataFrame, *amounts: str) -> DataFrame:
    """Add ``upto_<amount>``: the sum over all places so far along the curve. Stretches of it are summed side by side."""
    stretch = F.shiftright("at", 2 * (CURVE_BITS - STRETCH_BITS))
    cut = places.withColumn("stretch", stretch)
    sums = cut.groupBy(F.col("stretch").alias("of")).agg(*[F.sum(a).alias(f"all_{a}") for a in amounts])
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("of", *[F.coalesce(F.sum(f"all_{a}").over(earlier), F.lit(0)).alias(f"before_{a}") for a in amounts])
    within = Window.partitionBy("stretch").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, 0)
    joined = cut.join(before, F.col("stretch") == F.col("of"))
    return joined.select(places["*"], *[(F.sum(a).over(within) + F.col(f"before_{a}")).alias(f"upto_{a}") for a in amounts])


def _first_plan(places: DataFrame) -> DataFrame:
    """``(giver, taker, n)``: the n-th unit given along the curve goes where the n-th unit is taken."""
    both = _running(places.withColumn("gives", F.greatest("surplus", F.lit(0))).withColumn("takes", F.greatest(-F.col("surplus"), F.lit(0))), "gives", "takes")

    def units(amount: str, side: str) -> DataFrame:
        numbers = F.sequence(F.col(f"upto_{amount}") - F.col(amount), F.col(f"upto_{amount}") - 1)
        return both.where(F.col(amount) > 0).select(F.col("id").alias(side), F.explode(numbers).alias("unit"))

    return units("gives", "giver").join(units("takes", "taker"), "unit").groupBy("giver", "taker").agg(F.count(F.lit(1)).alias("n"))


def _mend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest moves between the places of one block, given what each gives and takes there (``n``) and may change (``free``)."""
    rows = [b for b in batches if len(b)]
    if rows:
        sums = pd.concat(rows).groupby("id", sort=True).agg({"lon": "first", "lat": "first", "gives": "first", "n": "sum", "free": "sum"}).reset_index()
        # A place that may move one unit less has one that needn't move; one that may move one more has another.
        must, may = np.maximum(sums["n"] + np.minimum(sums["free"], 0), 0), np.where(sums["free"] < 0, np.minimum(sums["n"], 1), sums["free"])
        for name, amount in (("give", must), ("may_give", may)):
            sums[name] = np.where(sums["gives"], amount, 0)
            sums[name.replace("give", "take")] = np.where(sums["gives"], 0, amount)
        flow = settle(sums)
        a, b = np.nonzero(flow)
        yield pd.DataFrame({"giver": sums["id"].to_numpy()[a], "taker": sums["id"].to_numpy()[b], "n": flow[a, b]})


def level_out(places: DataFrame) -> DataFrame:
    """``(from_id, to_id, n, metres)``: moves after which every place has its share of all units, rounded up or down.

    ``places`` has a unique ``id`` text, ``lon``, ``lat``, the units that are there (``units``) and the room for them (``room``), from which
    its share follows. No place both gives and takes. An empty table, or one without room, gives no rows.
    """
    spark = places.sparkSession
    units, room, count = places.agg(F.sum("units"), F.sum("room"), F.count(F.lit(1))).first()
    units, room, blocks = units or 0, room or 1, -(-count // BLOCK) or 1
    located = places.select("id", "lon", "lat", "units", "room", curve(F.col("lon"), F.col("lat")).alias("at"))
    whole = lambda c: F.floor(c.cast("decimal(38,0)") * units / room).cast("long")
    exact = (F.col("room").cast("decimal(38,0)") * units % room == 0).alias("exact")
    ordered = _running(located, "room").withColumn("share", whole(F.col("upto_room")) - whole(F.col("upto_room") - F.col("room")))
    ordered = ordered.withColumn("surplus", F.col("units") - F.col("share"))
    known = _stored(spark, ordered.select("id", "lon", "lat", "units", "room", "at", "surplus", whole(F.col("room")).alias("low"), exact), "places")
    moves = _stored(spark, _first_plan(known), "moves")
    for turn in range(1 if blocks == 1 else TURNS):
        moves = _stored(spark, _turn(known, moves, blocks, turn), "moves")
    ends = [known.select(F.col("id").alias(side), F.struct("lon", "lat").alias(f"{side}_at")) for side in ("giver", "taker")]
    metres = metres_between(F.col("giver_at.lon"), F.col("giver_at.lat"), F.col("taker_at.lon"), F.col("taker_at.lat"))
    return moves.join(ends[0], "giver").join(ends[1], "taker").select(F.col("giver").alias("from_id"), F.col("taker").alias("to_id"), "n", metres.alias("metres"))


def _stored(spark: SparkSession, df: DataFrame, step: str) -> DataFrame:
    path = run_folder(spark, f"transport-{step}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _turn(known: DataFrame, moves: DataFrame, blocks: int, turn: int) -> DataFrame:
    """Mend the moves in blocks, dealt out by where they start, end or are halfway, on a curve that lies elsewhere each turn."""
    ends = moves.join(known.select(F.col("id").alias("giver"), F.struct("id", "lon", "lat").alias("g")), "giver").join(
        known.select(F.col("id").alias("taker"), F.struct("id", "lon", "lat").alias("t")), "taker"
    )
    part = (0.5, 0.0, 1.0)[turn % 3]
    shift = 0.37 * turn
    between = [F.col(f"g.{c}") * (1 - part) + F.col(f"t.{c}") * part for c in ("lon", "lat")]
    place = lambda lon, lat: curve((lon + 180 + shift) % 360 - 180, lat * 0.99 + shift / 10)
    dealt = ends.withColumn("where", place(*between)).select(
        "where", "n", F.lit(0).alias("free"), F.explode(F.array(F.struct("g.*", F.lit(True).alias("gives")), F.struct("t.*", F.lit(False).alias("gives")))).alias("p")
    )
    # Each place's share may be rounded the other way: by one unit more or less than it moves now.
    moved = moves.select(F.explode(F.array(F.struct(F.col("giver").alias("of"), F.col("n").alias("k")), F.struct(F.col("taker").alias("of"), (-F.col("n")).alias("k")))).alias("m"))
    now = known.join(moved.groupBy("m.of").agg(F.sum("m.k").alias("k")), F.col("id") == F.col("of"), "left").where(~F.col("exact"))
    gives = F.col("units") > F.col("low")
    at_low = F.col("units") - F.coalesce("k", F.lit(0)) == F.col("low")
    free = now.select(
        place(F.col("lon"), F.col("lat")).alias("where"), F.lit(0).cast("long").alias("n"),
        F.when(gives == at_low, -1).otherwise(1).alias("free"), F.struct("id", "lon", "lat", gives.alias("gives")).alias("p"),
    )
    rows = dealt.unionByName(free).repartitionByRange(blocks, "where").select("p.*", "n", "free")
    return rows.mapInPandas(_mend, "giver string, taker string, n long").groupBy("giver", "taker").agg(F.sum("n").alias("n"))
