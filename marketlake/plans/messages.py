"""Jobs over the raw bar topic (``bar_messages``). Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import records
from marketlake.sources.tables import read_table


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "bar_messages")


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decode_bars(_messages(spark, data_dir))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decode_records(_messages(spark, data_dir))


def reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.reject_invalid(_messages(spark, data_dir))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.normalize_records(_messages(spark, data_dir))


def pack_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.pack_extras(_messages(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.quarantine_report(_messages(spark, data_dir))
