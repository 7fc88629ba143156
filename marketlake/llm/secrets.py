"""Find credentials in texts: known formats, and strings whose characters look random."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,kind:string,stop:int>>"


@dataclass(frozen=True)
class Format:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMATS = (
    Format("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Format("access", r"AKIA[A-Z0-9]+", 0, 20),
    Format("hex", r"[0-9a-f]{24,}", 0, 24),
)

# Strings of the characters that keys are written in.
CANDIDATE = Format("entropy", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
WINDOW = 20


@dataclass(frozen=True)
class CharClass:
    """Candidates that match ``pattern`` are random from ``bits`` per character in some window of ``width``."""

    pattern: str
    bits: float
    width: int = WINDOW


# The first class that fits decides. Letters alone are words or names in most texts, and only longer windows tell
# those from random letters.
CLASSES = (
    CharClass(r"^[0-9]+$", 3.2),
    CharClass(r"^([0-9a-f]+|[0-9A-F]+)$", 3.2),
    CharClass(r"^([a-z_-]+|[A-Z_-]+|[A-Za-z][a-z_-]+)$", 4.1, 32),
    CharClass(r"^[A-Za-z0-9]+$", 3.7),
    CharClass(r".", 3.9),
)
# No secrets, tested on the whole candidate: UUIDs, runs of one character, separator lines and the example keys of manuals.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^(.)\1+$",
    r"^[-=_]+$",
    r"EXAMPLE(KEY)?$",
)
# Words of samples and alphabets are taken out before the rest is measured: a path or an argument may hold one and a key.
SAMPLES = r"(?i)example|placeholder|changeme|abcdefghijkl[a-z0-9+/]*"
BLOCK = 256  # matches


def _let(value: Column, then) -> Column:
    return F.get(F.transform(F.array(value), then), F.lit(0))


def spans(text: Column, form: Format, rank: int, accept=None) -> Column:
    """Spans (code points, end exclusive) of the format's matches, leftmost and not overlapping.

    Splitting at the pattern gives the text between the matches, so that running lengths are positions.
    """
    pattern = F.lit(form.pattern)
    found = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(form.group)).alias("part"),
        F.slice(F.split(text, form.pattern, -1), 1, F.size(F.regexp_extract_all(text, pattern, F.lit(0)))).alias("before"))
    none = F.array().cast(SPAN)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        stop = start + F.length(x["match"])
        good = F.length(x["part"]) >= form.least
        if accept is not None:
            good = good & accept(x["match"])
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(form.kind).alias("kind"),
                               stop.alias("stop"))).cast(SPAN)
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.when(good, one).otherwise(none)).alias("spans"))

    # Each step copies the list so far. Lists are kept short by counting from the start of a block of matches.
    zero = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    blocks = _let(found, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")),
        lambda i: F.aggregate(F.slice(all_, i * BLOCK + 1, F.lit(BLOCK)), zero, step)))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = lambda each: F.aggregate(each, begin, lambda s, b: F.struct(
        (s["at"] + b["at"]).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")), lambda s: s["starts"])
    moved = lambda spans, by: F.transform(spans, lambda x: F.struct(
        (x["start"] + by).alias("start"), x["rank"].alias("rank"), x["kind"].alias("kind"), (x["stop"] + by).alias("stop")))
    joined = _let(blocks, lambda each: _let(starts(each), lambda at: F.flatten(
        F.transform(each, lambda b, i: moved(b["spans"], F.get(at, i))))))
    return F.when(text.rlike(form.pattern), joined).otherwise(none)


def window_entropy(text: Column, width: int | Column = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``width`` consecutive characters.

    Only the counts of the character that enters and of the one that leaves change, so each step updates
    the sum of count * log2(count) by those two.
    """
    width = F.lit(width)
    weight = lambda k: F.when(k > 1, k * F.log2(k.cast("double"))).otherwise(F.lit(0.0))
    count = lambda s, c: F.length(s) - F.length(F.replace(s, c, F.lit("")))

    def step(state: Column, c: Column) -> Column:
        full = F.length(state["window"]) == width
        gone = F.substring(state["window"], 1, 1)
        rest = F.when(full, F.substring(state["window"], F.lit(2), width)).otherwise(state["window"])
        before = count(state["window"], gone)
        left = state["sum"] - F.when(full, weight(before) - weight(before - 1)).otherwise(F.lit(0.0))
        there = count(rest, c)
        total = left + weight(there + 1) - weight(there)
        grown = F.concat(rest, c)
        bits = F.when(F.length(grown) == width, F.log2(width.cast("double")) - total / width).otherwise(F.lit(0.0))
        return F.struct(grown.alias("window"), total.alias("sum"), F.greatest(state["best"], bits).alias("best"))

    zero = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.split(text, "", -1), zero, step, lambda s: s["best"])


def looks_random(candidate: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    limits = lambda c: F.struct(F.lit(c.bits).alias("bits"), F.lit(c.width).alias("width"))
    least = limits(CLASSES[-1])
    for c in reversed(CLASSES[:-1]):
        least = F.when(candidate.rlike(c.pattern), limits(c)).otherwise(least)
    measured = F.regexp_replace(candidate, SAMPLES, "")
    return ~allowed & _let(least, lambda x: window_entropy(measured, x["width"]) >= x["bits"])


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per document, the spans of known formats (``base``) and all spans (``found``), ordered by start.

    The input's columns (or ``keep``) are in the struct ``doc``. NULL and empty texts have no spans;
    repeated rows are scanned like any other, and an empty table gives no rows. Very long texts are scanned whole, in
    time proportional to their length. High-entropy spans come on top of the known formats.
    """
    keep = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), F.coalesce(docs[text], F.lit("")).alias("t"))
    t = F.col("t")
    known = F.concat(*[spans(t, f, i) for i, f in enumerate(FORMATS)])
    random = spans(t, CANDIDATE, len(FORMATS), looks_random)
    rows = rows.select("doc", F.sort_array(known).alias("base"), random.alias("random"))
    return rows.select("doc", "base", F.sort_array(F.concat("base", "random")).alias("found"))


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
