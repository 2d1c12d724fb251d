"""Stable shards for documents by jump consistent hashing.

A key's shard depends on the key and the number of shards alone. There is no
ring or table of shards to keep: each key follows its own repeatable sequence of
jumps through the shard numbers and stays where the next jump would leave the
range. Appending a shard therefore takes rows only into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.frames import numbered, unit_hash

# A key makes about ln(shards) jumps. Over two thousand million shards, the chance
# that it makes more than this many is below 1e-50.
MOST_JUMPS = 256


def jump_shard(key: Column, shards: int) -> Column:
    """Shard number, 0 to ``shards - 1``, of ``key`` by jump consistent hashing.

    The jumps are drawn from ``xxhash64(key, jump number)``. A null key has a
    fixed shard like any other value.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, turn: Column) -> Column:
        further = F.floor((at["ahead"] + 1) / unit_hash(key, turn))
        return F.when(
            at["ahead"] < shards, F.struct(at["ahead"].alias("here"), further.cast("long").alias("ahead"))
        ).otherwise(at)

    start = F.struct(F.lit(-1).cast("long").alias("here"), F.lit(0).cast("long").alias("ahead"))
    turns = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(turns, start, jump, lambda at: at["here"].cast("int"))


def shard_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 16) -> DataFrame:
    """Give every row its shard, its place in the shard, and its shard once one more is added.

    Returns ``row`` (the whole input row, so that no input column can clash),
    ``size`` (UTF-8 bytes of the text plus 1 for its separator; a null text has
    none), ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``. Rows that share a key share a shard, repeated rows each get
    a slot of their own, and an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
    )
    return numbered(placed, "shard", ["key", "text_crc32", "size"], "slot").select(
        "row", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
