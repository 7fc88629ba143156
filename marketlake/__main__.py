"""Run one job from the command line and write its result, or start a stream.

    python -m marketlake rsi /data/tables /data/out/rsi
    spark-submit --py-files marketlake.zip marketlake/__main__.py daily_bars /data/tables /data/out/daily
    python -m marketlake stream tumbling_stats /landing/ticks /out/stats /checkpoints/stats

Jobs are the ``(spark, data_dir)`` functions of ``marketlake.plans``; ``--list`` shows them. The
result is written as Parquet (or ``--format``), overwriting the output folder. Streams read a
folder of Parquet files (or ``--source-format kafka`` with ``--option key=value``), write to the
sink folder and keep their progress in the checkpoint folder; ``--available-now`` processes what
is there and stops, otherwise the stream runs until stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    from marketlake.plans import history, live, maintenance, messages, ticks

    out = {}
    for mod in (ticks, history, messages, maintenance, live):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]
                    and "DataFrame" in str(returns)):
                out[name] = fn
    return out


STREAMS = ("tumbling_stats", "sliding_stats", "tick_bars", "tick_dedup", "live_indicators", "history_ingest")


def stream(argv) -> int:
    from marketlake.sources import topics
    from marketlake.streaming import jobs as streaming
    from marketlake.streaming.live_indicators import live_indicators_query

    parser = argparse.ArgumentParser(prog="marketlake stream", description="Start a market-data stream.")
    parser.add_argument("job", choices=STREAMS)
    parser.add_argument("source", help="folder of messages/ticks, or a Kafka topic")
    parser.add_argument("sink", help="output folder (history_ingest: name of the history table)")
    parser.add_argument("checkpoint", help="checkpoint folder of this stream")
    parser.add_argument("--source-format", default="parquet")
    parser.add_argument("--option", action="append", default=[], help="source option key=value (repeatable)")
    parser.add_argument("--rejects", help="history_ingest: folder for rejected records and metrics")
    parser.add_argument("--available-now", action="store_true")
    args = parser.parse_args(argv)
    opts = dict(o.split("=", 1) for o in args.option)
    spark = SparkSession.builder.appName(f"marketlake-stream-{args.job}").getOrCreate()
    common = {"available_now": args.available_now}
    if args.job in ("tumbling_stats", "tick_bars", "tick_dedup"):
        src = topics.read_ticks(spark, args.source, fmt=args.source_format, streaming=True, options=opts)
    else:
        src = topics.read_messages(spark, args.source, fmt=args.source_format, streaming=True, options=opts)
    if args.job == "tumbling_stats":
        q = streaming.tumbling_stats_query(src, args.sink, args.checkpoint, **common)
    elif args.job == "sliding_stats":
        q = streaming.sliding_stats_query(src, args.sink, args.checkpoint, **common)
    elif args.job == "live_indicators":
        q = live_indicators_query(src, args.sink, args.checkpoint, **common)
    elif args.job == "tick_bars":
        q = streaming.tick_bars_query(src, args.sink, args.checkpoint, **common)
    elif args.job == "tick_dedup":
        q = streaming.tick_dedup_query(src, args.sink, args.checkpoint, **common)
    else:
        if not args.rejects:
            parser.error("history_ingest needs --rejects")
        q = streaming.history_ingest_query(src, args.sink, f"{args.rejects}/quarantine", f"{args.rejects}/metrics",
                                           args.checkpoint, **common)
    q.awaitTermination()
    return 0


def main(argv=None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["stream"]:
        return stream(argv[1:])
    parser = argparse.ArgumentParser(prog="marketlake", description="Run a market-data job on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not (args.data_dir and args.output):
        parser.error(f"unknown job {args.job!r} or missing folders; see --list")
    spark = SparkSession.builder.appName(f"marketlake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
