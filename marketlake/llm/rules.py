"""Heuristic quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import texts

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish, lower case.
STOP_WORDS = (
    "the of and to in is that it was for on are with as be at by this from or "
    "der die das und in zu den mit von ist im nicht ein eine auf für als "
    "le la les de des et un une en du que est pour dans qui sur par au "
    "el los las y que con por para una se del al es"
).split()

# Letters that these four languages don't use. A text with more than one of them in 50 characters is in another
# language, whose function words are not listed.
OTHER_LETTERS = r"[\p{L}&&[^A-Za-zªºÀÁÂÄÆÇÈÉÊËÌÍÎÏÑÒÓÔÖÙÚÛÜßàáâäæçèéêëìíîïñòóôöùúûüÿŒœŸ]]"


@dataclass(frozen=True)
class Threshold:
    """A statistic must lie within [low, high]; None leaves that side open. A NULL statistic doesn't apply."""

    statistic: str
    low: float | None = None
    high: float | None = None


# Every document must also have 50 words and no more than half of them in repeated three-word windows.
BASE = (Threshold("n_words", low=50), Threshold("repeat_share", high=0.5))
THRESHOLDS = (
    Threshold("mean_word_length", 2, 20),
    Threshold("symbols_per_word", high=0.1),
    Threshold("stop_words", low=2),
    Threshold("repeated_line_share", high=0.5),
)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words inside windows of ``width`` words that the list holds twice or more.

    Windows are sorted by hash, so equal ones are neighbours; each repeated window then adds the
    words up to the next repeated window, ``width`` at most. Lists without a repeated window skip the sort.
    """
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(
        F.array().cast("array<int>"))
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _let(
            F.sort_array(F.transform(
                F.filter(s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])),
                lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.coalesce(F.least(F.get(at, i + 1) - x, F.lit(width)), F.lit(width))),
                F.lit(0), lambda a, b: a + b)))

    return _let(hashed, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(count(h)))


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _passes(rules: tuple[Threshold, ...]) -> Column:
    out = F.lit(True)
    for r in rules:
        if r.low is not None:
            out = out & F.coalesce(F.col(r.statistic) >= r.low, F.lit(True))
        if r.high is not None:
            out = out & F.coalesce(F.col(r.statistic) <= r.high, F.lit(True))
    return out


def statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) in a struct ``doc``, followed by the statistics the rules use."""
    keep = docs.columns if keep is None else keep
    t = F.col("t")
    lower = lambda w: F.lower(w).isin(STOP_WORDS)
    listed = lambda n: F.when(n >= 2, n).when(50 * F.regexp_count(t, F.lit(OTHER_LETTERS)) <= F.length(t), n)
    base = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), docs[text].alias("t"))
    base = base.select("doc", "t", texts.words(t).alias("w"), texts.filled_lines(t).alias("lines"))
    counted = base.select(
        "doc",
        F.size("w").cast("long").alias("n_words"),
        texts.word_chars(t).cast("long").alias("word_chars"),
        texts.count_chars(t, SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        texts.repeats(F.col("lines")).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("w")).cast("long").alias("n_repeat_words"),
        _let(F.size(F.filter("w", lower)).cast("long"), listed).alias("stop_words"),
    )
    some = F.greatest(F.col("n_words"), F.lit(1))
    return counted.select(
        "*",
        (F.col("n_repeat_words") / some).alias("repeat_share"),
        (F.col("word_chars") / some).alias("mean_word_length"),
        (F.col("n_symbols") / some).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("repeated_line_share"),
    )


def judge(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
          base: tuple[Threshold, ...] = BASE, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Each document's statistics with ``base_failed`` and ``kept``.

    One row per input row, repeated rows included; the input's columns are in the struct ``doc``, so their
    names cannot clash. A NULL or empty text has no words and fails. Very long texts are measured whole, and an empty
    table gives no rows. ``stop_words`` is NULL for texts in languages without a list, which need none.
    """
    judged = statistics(docs, text, keep).withColumn("base_failed", ~_passes(base))
    return judged.withColumn("kept", ~F.col("base_failed") & _passes(thresholds))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows that the rules keep, with their own columns."""
    # Spark moves filters below deterministic columns, and would then repeat the statistics in the filter for
    # every use. The partition number is not deterministic, so the statistics are computed once.
    judged = judge(docs, text).withColumn("partition", F.spark_partition_id())
    return judged.where(F.col("kept") & (F.col("partition") >= 0)).select("doc.*")
