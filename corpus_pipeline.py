"""Prepare a training corpus: filter, remove near copies and test items, mix the sources, and deal out shards.

Each stage takes the documents that the stage before it kept and returns them with the same columns; the last
one adds ``shard`` and ``slot``. Ids may be missing or repeated, so no stage tells documents apart by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import decontamination, mixing, neardup, rules, sharding, texts
from marketlake.llm.queries import SHARDS, length_appeal, source_weights
from marketlake.session import run_path, ship_python_code


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Only documents that pass the quality rules. NULL and empty texts fail them."""
    return rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id; missing ids come last."""
    ship_python_code()
    # Written, so that every later read sees the same numbers.
    path = run_path(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = neardup.group_near_duplicates(rows.select("row", "doc.text"), key="row")
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    first = groups.join(ids, "row").groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Only documents that hold no benchmark item. Documents without text stay."""
    ship_python_code()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"), "text")
    leaks = decontamination.find_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), key="hash")
    # Stored, so that Spark knows how few they are and need not shuffle the documents.
    path = run_path(spark, "leaks")
    leaks.select(F.col("doc_id").alias("hash")).distinct().write.parquet(path)
    return rows.join(spark.read.parquet(path), "hash", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them: not at all, once or twice; those without a word not at all."""
    n_words = F.size(texts.words(F.col("text")))
    mixed = mixing.mix(docs, n_words, source_weights(), share=1.5, appeal=length_appeal(n_words))
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard and its place there, which replace input columns of these names."""
    return sharding.assign_shards(docs.drop("shard", "slot"), F.col("doc_id"), SHARDS).select("doc.*", "shard", "slot")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    path = run_path(spark, "corpus")
    docs = texts.read_documents(spark, data_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
