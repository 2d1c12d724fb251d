"""The corpus jobs over stored tables: each reads the tables of ``data_dir`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.alignment import align_tokens
from cityflow.llm.decontamination import find_contamination
from cityflow.llm.extraction import extract_main_text
from cityflow.llm.fingerprints import fingerprint_neighbours
from cityflow.llm.frames import word_count
from cityflow.llm.licences import known_licences, scan_licences
from cityflow.llm.mixing import mix_sources
from cityflow.llm.near_duplicates import near_duplicate_groups
from cityflow.llm.repeats import remove_repeated_passages
from cityflow.llm.sharding import shard_documents
from cityflow.llm.simhash import simhash_groups
from cityflow.llm.surrogates import replace_personal_data
from cityflow.llm.toxicity import score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a 5:2:1 mix of the sources takes, repeats counted."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(sized, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"), "places"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document by its id, its place there, and its shard once a seventeenth is added."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs).select("row.doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every text and of an edited copy, with the likeness to the copy and to the next text."""
    return fingerprint_neighbours(_table(spark, data_dir, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 13 words of benchmark items, and which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence that each document is as a whole, and those that it names on a line."""
    return scan_licences(_table(spark, data_dir, "documents").select("doc_id", "text"), known_licences(spark))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where those were."""
    return remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text")).select("row.doc_id", "kept", "removed")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(docs, labels).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document among those linked by 85 % of their four-word runs."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, length=4, percent=85).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_personal_data(spark: SparkSession, data_dir: str, secret: str = "change this key") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret).select("row.doc_id", "clean", "replaced")


def simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document's three-word runs, and its group among those that differ in at most three bits."""
    return simhash_groups(_table(spark, data_dir, "documents").select("doc_id", "text")).withColumnRenamed("id", "doc_id")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document.

    ``tokenizers`` is the folder of their files, by default the one that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    # The rank file holds the same vocabulary as byte_bpe_50k.json and is read by a faster library.
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return align_tokens(docs, *files).withColumnRenamed("id", "doc_id")
