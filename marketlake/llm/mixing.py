"""Mix sources to target weights: whole copies first, then a Pareto order sample for the rest.

A document that should appear 1.4 times gets one copy for certain and another with chance 0.4. Documents are
ranked by random odds over inclusion odds, and the first of them are taken until the source's words reach
its target: a sample of fixed size with unequal chances.

The place in the ranking at which a source's target is reached is found from sums, so documents are never sorted or
shuffled: first over 4096 equal parts of the ranking, then over the distinct places in the part that holds the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BINS = 4096
STEP = 1.1  # appeals within a tenth of each other count as equal


def _fill(parts: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """Add ``part``: ``total`` dealt out in proportion to ``weight``, none above ``limit``, in each group ``by``.

    The excess goes to the others by weight. Taking parts in the order in which they reach their limit gives the
    common level in one pass. Each group is sorted in one task: there is one row per source, or per source and appeal.
    """
    every = Window.partitionBy(*by)
    full_at = F.col("limit") / F.col("weight")
    upto = every.orderBy(full_at, *order).rowsBetween(Window.unboundedPreceding, 0)
    filled = parts.withColumn("below", F.sum("limit").over(upto)).withColumn(
        "above", F.sum("weight").over(every) - F.sum("weight").over(upto))
    filled = filled.withColumn("full", F.col("below") + full_at * F.greatest("above", F.lit(0.0)) <= F.col("total"))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(every), F.lit(0.0))
    level = (F.col("total") - spent) / open_weight
    part = F.when(F.col("full"), F.col("limit")).otherwise(F.least(level * F.col("weight"), F.col("limit")))
    return filled.withColumn("part", part).drop("below", "above", "full", "weight", "limit", "total")


def source_targets(sizes: DataFrame, weights: Column, share: float, most: float) -> DataFrame:
    """Target size of each source, from one row per source with ``source`` and ``source_size``.

    Targets follow ``weights`` (evaluated over ``rank``, the source's place by name from 0, NULL last) and sum
    to ``share`` of all sizes. None exceeds ``most`` times its source's size; the excess goes to the others.
    """
    name = F.asc_nulls_last("source")
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(name)) - 1)
    ranked = ranked.select("source", "source_size", weights.cast("double").alias("weight"),
                           (most * F.col("source_size")).alias("limit"),
                           (share * F.sum("source_size").over(Window.partitionBy())).alias("total"))
    return _fill(ranked, [], [name]).withColumnRenamed("part", "target")


def mix(docs: DataFrame, size: Column, weights: Column, share: float = 1.0, most: int = 2, seed: int = 7,
        key: str = "doc_id", source: str = "source", appeal: Column | None = None) -> DataFrame:
    """The rows with ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most``).

    ``appeal`` (above 0) says how much likelier a document is than others of its source: with twice the appeal it
    appears twice as often, up to ``most`` times. By default all are alike. The input is in the struct ``doc``, whatever
    its columns are called. Sources may be NULL and keys may be missing or repeated. NULL and empty texts have size 0 and
    get no copies, very long ones are taken whole, and an empty table gives no rows. The same rows and seed give the
    same mix, except that of many equal rows about the right share is taken, by their places in the input.
    ``docs`` is read four times.
    """
    liking = F.lit(0) if appeal is None else F.round(F.log(appeal) / F.log(F.lit(STEP))).cast("int")
    rows = docs.select(F.struct("*").alias("doc"), size.cast("long").alias("size"), docs[source].alias("source"),
                       docs[key].alias("key"), liking.alias("liking"))
    sizes = rows.groupBy("source", "liking").agg(F.sum("size").alias("words"))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)

    # How often documents of each appeal should appear, so that they sum to the source's target.
    named = targets.withColumnRenamed("source", "name")
    parts = sizes.join(F.broadcast(named), sizes["source"].eqNullSafe(named["name"])).select(
        "name", F.col("liking").alias("liked"), "words", "source_size", "target", F.col("target").alias("total"),
        (F.col("words") * F.pow(F.lit(STEP), "liking")).alias("weight"), (F.col("words") * most).cast("double").alias("limit"))
    often = _fill(parts, ["name"], [F.col("liked")]).withColumn(
        "wanted", F.when(F.col("words") > 0, F.least(F.col("part") / F.col("words"), F.lit(float(most)))).otherwise(0.0))
    # One row per source and step of appeal.
    rows = rows.join(F.broadcast(often.drop("words", "part")), rows["source"].eqNullSafe(F.col("name")) & (F.col("liking") == F.col("liked")))

    rows = rows.withColumn("certain", F.when(F.col("size") > 0, F.floor("wanted")).otherwise(0).cast("int"))
    chance = F.col("wanted") - F.col("certain")
    draw = F.xxhash64("key", "doc", F.lit(seed))
    unit = (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)
    odds = (unit / (1 - unit)) * (1 - chance) / chance
    # From 0 to 1 in the order of the odds ratio; documents without a chance come last.
    rows = rows.withColumn("at", F.struct(F.when(chance > 0, odds / (1 + odds)).otherwise(1.0).alias("order"), draw.alias("draw")))
    rows = rows.withColumn("more", F.when(F.col("certain") < most, F.col("size")).otherwise(0))
    bin_ = F.least(F.floor(F.col("at.order") * BINS), F.lit(BINS - 1)).cast("int")

    # Words still missing after the certain copies, and the bin in which they are reached.
    bins = rows.groupBy("source", bin_.alias("bin")).agg(
        F.sum("more").alias("more"), F.sum(F.col("size") * F.col("certain")).alias("sure"), F.first("target").alias("aim"))
    whole = Window.partitionBy("source")
    bins = bins.withColumn("missing", F.col("aim") - F.sum("sure").over(whole)).withColumn(
        "before", F.sum("more").over(whole.orderBy("bin")) - F.col("more"))
    edge = bins.where((F.col("before") <= F.col("missing")) & (F.col("before") + F.col("more") > F.col("missing"))).select(
        F.col("source").alias("of"), "bin", (F.col("missing") - F.col("before")).alias("missing"))
    # The same within that bin; equal rows share a place.
    near = rows.join(F.broadcast(edge), rows["source"].eqNullSafe(edge["of"]) & (bin_ == edge["bin"]))
    places = near.where("more > 0").groupBy("of", "at").agg(
        F.sum("more").alias("more"), F.max("size").alias("each"), F.first("missing").alias("missing"))
    places = places.withColumn("before", F.sum("more").over(Window.partitionBy("of").orderBy("at")) - F.col("more"))
    # A document at the edge is taken if that brings the total nearer to the target.
    left = F.round((F.col("missing") - F.col("before")) / F.col("each")) * F.col("each") / F.col("more")
    cut = places.where((F.col("before") <= F.col("missing")) & (F.col("before") + F.col("more") > F.col("missing"))).select(
        "of", F.col("at").alias("last"), left.alias("left"))

    rows = rows.join(F.broadcast(cut), rows["source"].eqNullSafe(cut["of"]), "left")
    portion = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30)) / float(1 << 30)
    taken = F.col("last").isNull() | (F.col("at") < F.col("last")) | ((F.col("at") == F.col("last")) & (portion < F.col("left")))
    extra = (taken & (F.col("more") > 0)).cast("int")
    return rows.select("doc", "size", "source_size", "target", (F.col("certain") + extra).alias("copies"))
