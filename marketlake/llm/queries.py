"""Jobs over the stored corpus: each applies one operator to all documents and returns a row per document."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (alignment, classifier, decontamination, mixing, neardup, negatives, passages, rules, secrets,
                            sequences, sharding, suffixes, texts, tokens)
from marketlake.llm.texts import read_documents
from marketlake.session import run_path, ship_python_code

SHARDS = 24


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_weights() -> Column:
    """Sources, ordered by name, weigh 3, 1, 2 and so on again."""
    return F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("rank") % 3)


def length_appeal(n_words: Column) -> Column:
    """Long texts teach more than fragments: one of 1000 words is wanted half again as often as one of 100."""
    return F.log10(F.lit(10) + n_words)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being good text, learned from the labelled ones outside the held-out quarter."""
    ship_python_code()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = classifier.score_quality(read_documents(spark, data_dir), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it was found."""
    ship_python_code()
    return decontamination.find_leaks(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_blocks(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as packed token ids, read the set back, and give each document's place and checksum."""
    ship_python_code()
    path = run_path(spark, "tokens")
    file = tokenizer or tokenizer_file("word_bpe_49k.json")
    tokens.write_tokens(read_documents(spark, data_dir), path, file, end_id=2)
    return tokens.map_documents(spark, path, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol, stop-word and line statistics of every document, and whether the rules keep it."""
    judged = rules.judge(read_documents(spark, data_dir), keep=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "stop_words", "mean_word_length")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each format, and all spans."""
    found = secrets.find_secrets(read_documents(spark, data_dir), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc.doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secrets.span_list(F.col("base")), 256).alias("base_sha256"),
        secrets.span_list(F.col("found")).alias("spans"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its place there; row counts of the shards differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.assign_shards(docs, F.col("doc_id"), SHARDS)
    return dealt.select("doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of 150 % of the corpus by source weights, no document more than twice; long ones are somewhat likelier."""
    path = run_path(spark, "sizes")
    docs = read_documents(spark, data_dir).select("doc_id", "source", F.size(texts.words(F.col("text"))).alias("n_words"))
    docs.write.parquet(path)
    mixed = mixing.mix(spark.read.parquet(path), F.col("n_words"), source_weights(), share=1.5, appeal=length_appeal(F.col("n_words")))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once in the corpus."""
    ship_python_code()
    cleaned = suffixes.remove_repeated_bytes(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages that an earlier document holds."""
    ship_python_code()
    cleaned = passages.remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, by two-word shingles, and whether it is the one to keep."""
    ship_python_code()
    grouped = neardup.group_near_duplicates(read_documents(spark, data_dir), size=2)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in training sequences of 2048 token ids: each piece with its checksum and place."""
    ship_python_code()
    file = tokenizer or tokenizer_file("word_bpe_49k.json")
    pieces = sequences.pack_documents(read_documents(spark, data_dir), file, end_id=0, size=2048)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, data_dir: str, byte_tokenizer: str | None = None,
                   piece_tokenizer: str | None = None) -> DataFrame:
    """How two tokenizers' ids match in every document, and how usual its links are in the whole corpus."""
    ship_python_code()
    path = run_path(spark, "aligned")
    found = alignment.align(read_documents(spark, data_dir), byte_tokenizer or tokenizer_file("byte_bpe_50k.json"),
                            piece_tokenizer or tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(path)
    rated = alignment.rate_links(spark.read.parquet(path))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, its nearest ones with its label, and nearly as near ones with another label."""
    ship_python_code()
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # Components that are not finite stay so, and their rows are left out.
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256)).cast("double"))
    rows = vectors.select("vec_id", whole.alias("embedding"), label.alias("label"))
    found = negatives.mine_negatives(rows, F.col("vec_id") % 100 == 0)
    score = lambda name: F.col(name).cast("long").alias(name)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", score("positive_score"), score("negative_score"))
