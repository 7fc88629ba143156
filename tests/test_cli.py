"""The command-line runner lists every job and writes a job's result."""

from marketlake.__main__ import jobs, main


def test_lists_jobs():
    names = jobs()
    assert {"rsi", "tumbling_stats", "sync_recent", "decode_bars", "tick_bar_reconcile"} <= set(names)


def test_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["daily_bars", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_sql_query_with_parameters(spark, sf0001):
    from marketlake.plans import maintenance

    from marketlake.sources.tables import read_table

    sym = read_table(spark, sf0001, "market_snapshot").select("symbol").first()[0]
    q = "SELECT symbol, count(*) AS n FROM market_data WHERE symbol = :s GROUP BY symbol"
    rows = maintenance.sql_query(spark, sf0001, q, args={"s": sym}).collect()
    assert [r["symbol"] for r in rows] == [sym] and rows[0]["n"] > 0


def test_stream_subcommand_runs_to_completion(spark, tmp_path):
    import datetime as dt

    from marketlake.schemas import TICKS

    t = dt.datetime(2025, 3, 3, 15, 0)
    rows = [(i, t + dt.timedelta(seconds=20 * i), "AAA", 10.0 + i, 1, t + dt.timedelta(seconds=20 * i)) for i in range(12)]
    spark.createDataFrame(rows, TICKS).write.parquet(str(tmp_path / "ticks"))
    out, ck = str(tmp_path / "bars"), str(tmp_path / "ck")
    assert main(["stream", "tick_bars", str(tmp_path / "ticks"), out, ck, "--available-now"]) == 0
    # Twelve ticks over four minutes: the last minute is still open under the watermark.
    assert spark.read.parquet(out).count() == 3
