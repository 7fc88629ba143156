"""Physical-plan properties that the result checks cannot see."""

import re

from marketlake.plans import history, ticks


def plan(df) -> str:
    """The static physical plan (adaptive execution off, so exchange reuse is visible)."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def data_windows(p: str):
    """Partition keys of windows over the bar rows themselves (not over small count tables)."""
    out = []
    for line in p.splitlines():
        m = re.search(r"Window \[(.*)\], \[(.*?)\], \[", line)
        if m and ("close#" in m.group(1) or "row_number()" in m.group(1)):
            out.append([k.split("#")[0].strip() for k in m.group(2).split(",")])
    return out


def test_indicator_windows_never_span_a_whole_symbol(spark, sf001):
    for job in (history.sma, history.ema, history.rsi, history.trailing_history, history.strategy_rsi_band,
                history.strategy_param_sweep, history.sma_expanding):
        parts = data_windows(plan(job(spark, sf001)))
        assert parts, job.__name__
        for keys in parts:
            assert keys != ["symbol"], (job.__name__, keys)


def test_time_filter_reaches_the_scan(spark, sf001):
    p = plan(history.recent_bars(spark, sf001))
    assert "PushedFilters" in p and "GreaterThan(time," in p


def test_latest_rows_are_trimmed_before_the_shuffle(spark, sf001):
    p = plan(history.latest_n_per_symbol(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_projection_prunes_scan_columns(spark, sf001):
    p = plan(ticks.tumbling_stats(spark, sf001))
    schema = re.search(r"ReadSchema: struct<(.*?)>", p).group(1)
    assert "received_at" not in schema and "tick_id" not in schema


def test_trailing_frame_shuffles_the_data_once(spark, sf001):
    p = plan(history.sma(spark, sf001))
    # One exchange of the rows themselves (by symbol and day); the context tails and the small
    # count tables take the others.
    assert p.count("Exchange hashpartitioning(symbol") >= 1
    assert "Union" in p
    big = [line for line in p.splitlines() if "FileScan parquet" in line and "additional_data" in line]
    assert len(big) == 1
