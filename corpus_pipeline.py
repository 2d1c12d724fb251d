"""Prepare a corpus in stages: each takes the documents that the stage before it kept.

Every stage is a function of ``(spark, docs, data_dir)`` that returns a
DataFrame. ``run`` writes each stage's result as Parquet in the shared work
folder and hands it, reread, to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.decontamination import find_contamination
from cityflow.llm.frames import stored, word_count
from cityflow.llm.mixing import mix_sources
from cityflow.llm.near_duplicates import near_duplicate_groups
from cityflow.llm.sharding import shard_documents
from cityflow.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half, learnt from the ``labels`` table. Texts without words score low and stay."""
    return score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group linked by 80 % of their five-word runs, the document with the lowest id. Rows without an id stay."""
    groups = near_duplicate_groups(docs)
    copies = groups.where("id != component_id").select(F.col("id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than 5 % of the words repeat 13-word passages of the ``benchmark`` table. Texts without words stay."""
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as a 5:2:1 mix of the sources takes it. Texts without words count as empty, and a null source is one of its own."""
    mixed = mix_sources(docs, word_count(F.col("text")))
    return mixed.select("row", F.explode("places")).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each row with its shard of 16 and its place there, to be written by shard. Rows without an id or text get a shard, too."""
    others = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return shard_documents(docs).select(*[F.col("row")[c].alias(c) for c in others], "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result but the last is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *earlier, (_, last) = STAGES
    for name, stage in earlier:
        docs = stored(stage(spark, docs, data_dir), name)
    return last(spark, docs, data_dir)
