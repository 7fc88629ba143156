"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow trees propose rules (each path from a root is a conjunction of thresholds), a lasso logistic
regression keeps the few that matter, and the result is compiled into one Spark column expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlake.llm.passages import BLANK, word_units
from marketlake.llm.repeated import text_bytes, text_pieces
from marketlake.llm.rules import STOP_WORDS
from marketlake.session import run_path

FEATURES = ("words", "word_length", "symbols", "marks", "digits", "upper", "distinct", "repeated_lines", "stop_words",
            "line_words")
FIT_PARTITIONS = 8  # the sample that a model is fitted on is small, and read many times


def flags(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


BREAKS = flags(b"\n")
COUNTED = {"symbols": flags(b"#*$%&|<>{}[]=+~^\\"), "marks": flags(b"!?"), "digits": flags(b"0123456789")}
CAPITALS = flags(bytes(range(65, 91)))


def repeats(units: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How many of each text's units equal an earlier one."""
    stops = np.cumsum(n)
    return np.array([k - len(np.unique(units[stop - k:stop])) for stop, k in zip(stops.tolist(), n.tolist())], np.int64)


def measure(raw: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The features of some texts, given as their UTF-8 bytes and where each ends."""
    def count(hit: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(hit)][np.r_[0, ends]])

    upper = CAPITALS[raw]
    upper[1:] |= (raw[:-1] == 0xC3) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)  # the letters from À to Þ
    words, n_words = word_units(np.where(CAPITALS[raw], raw + 32, raw).astype(np.uint8), ends)
    lines, n_lines = word_units(raw, ends, BREAKS)
    stops, _ = word_units(*text_bytes(pa.array([" ".join(STOP_WORDS)])))
    frequent = np.r_[0, np.cumsum(np.isin(words, stops))][np.r_[0, np.cumsum(n_words)]]
    n, some_lines = np.maximum(n_words, 1), np.maximum(n_lines, 1)
    n_chars = count(~BLANK[raw] & (raw & 0xC0 != 0x80))
    chars = np.maximum(n_chars, 1)
    values = {
        "words": n_words,
        "word_length": n_chars / n,
        "symbols": count(COUNTED["symbols"][raw]) / n,
        "marks": count(COUNTED["marks"][raw]) / n,
        "digits": count(COUNTED["digits"][raw]) / chars,
        "upper": count(upper) / chars,
        "distinct": (n_words - repeats(words, n_words)) / n,
        "repeated_lines": repeats(lines, n_lines) / some_lines,
        "stop_words": np.diff(frequent),
        "line_words": n_words / some_lines,
    }
    return [values[f].astype(float) for f in FEATURES]


def features(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and one double per feature; a NULL or empty text has zeros. Only the text is looked at."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(raw, ends) for raw, ends in text_pieces(batch["text"])]
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([batch["key"], *columns], ["key", *FEATURES])

    schema = StructType([StructField("key", docs.schema[key].dataType), *[StructField(f, DoubleType()) for f in FEATURES]])
    measured = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(rows, schema)
    return measured.select(F.col("key").alias(key), *FEATURES)


Condition = tuple[str, str, float]


@dataclass
class RuleModel:
    """score = logistic(intercept + sum of the weights of the rules that hold)."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]] = field(default_factory=list)

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    out = F.lit(True)
    for name, side, value in rule:
        out = out & (F.col(name) <= value if side == "<=" else F.col(name) > value)
    return out


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """Every path from a root to a node, from Spark's printed form of a forest.

    Each split prints as "If (feature 2 <= 0.5)" and "Else (feature 2 > 0.5)", one blank deeper per level.
    """
    path: list[tuple[int, Condition]] = []
    found: dict[tuple[Condition, ...], None] = {}
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\deE]+)\)", line)
        if m:
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (FEATURES[int(m[2])], m[3], float(m[4])))]
            found[tuple(c for _, c in path)] = None
        elif "Tree" in line:
            path = []
    return list(found)


def fit(labelled: DataFrame, label: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.001,
        seed: int = 11) -> RuleModel:
    """Fit on rows with the features and a 0/1 label. With one class only (or no rows) the score is constant."""
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if len(counts) < 2:
        share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return RuleModel(math.log(share / (1 - share)))
    rows = labelled.select(F.col(label).cast("double").alias("label"), *FEATURES)
    rows = rows.repartition(FIT_PARTITIONS).withColumn("x", array_to_vector(F.array(*FEATURES))).cache()
    forest = RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(math.log(counts[1] / counts[0]))
    held = rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("x"))
    lasso = LogisticRegression(featuresCol="x", regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(held)
    rows.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, weights) if w])


def score_quality(docs: DataFrame, labels: DataFrame, train: Column, key: str = "doc_id", text: str = "text",
                  label: str = "quality", most: int = 50_000) -> DataFrame:
    """``key`` and ``score`` (chance of label 1) of every row of ``docs``.

    The model is fitted on about ``most`` labelled rows at the most, drawn by hash, for which ``train`` (over
    ``key``) holds. Rows with NULL labels are not used. Statistics are written once beneath the checkpoint
    folder, for fitting and for scoring.
    """
    spark = docs.sparkSession
    path = run_path(spark, "quality-statistics")
    features(docs, key, text).write.parquet(path)
    stats = spark.read.parquet(path)
    known = labels.where(labels[label].isin(0, 1)).select(labels[key], labels[label].alias("label")).where(train)
    share = min(1.0, most / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(key, F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    model = fit(stats.join(known, key))
    return stats.select(key, model.score().alias("score"))
