"""Column helpers over whole texts. A word is a run of characters other than blank, tab and line ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS))
    return F.array_remove(F.split(spaced, " ", -1), "")


def word_chars(text: Column) -> Column:
    return F.length(F.translate(F.coalesce(text, F.lit("")), BLANKS, ""))


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of the text are one of ``chars``."""
    text = F.coalesce(text, F.lit(""))
    return F.length(text) - F.length(F.translate(text, chars, ""))


def filled_lines(text: Column) -> Column:
    """The lines that hold a word."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.filter(lines, lambda line: F.translate(line, BLANKS, "") != "")


def repeats(items: Column) -> Column:
    """How many elements equal an earlier one."""
    return F.size(items) - F.size(F.array_distinct(items))
