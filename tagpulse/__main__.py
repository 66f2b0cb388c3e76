"""Run a tagpulse job from the command line.

    python -m tagpulse list
    python -m tagpulse run JOB TABLES_DIR OUT_DIR [--format parquet] [--show N] [--param NAME=VALUE ...]
    python -m tagpulse live SOURCE TABLES_DIR OUT_DIR CHECKPOINT_DIR [--trigger "20 seconds"] [--source-format kafka --source-option NAME=VALUE ...]
    python -m tagpulse materialize TABLES_DIR [--what posts,stored]

``TABLES_DIR`` holds the input tables as ``<name>.parquet``; the job's result
is written to ``OUT_DIR`` in the given format (a new path, or appended to with
``--mode append``), or printed with ``--show``.  The Spark session comes from the environment (``spark-submit``
or a local default); set ``spark.checkpoint.dir`` to a shared directory for
the jobs that checkpoint.
"""

from __future__ import annotations

import argparse
import sys

from tagpulse.plans import jobs


def parse_param(text: str) -> tuple[str, object]:
    """``name=value`` with the value read as an integer, a number, a boolean, an ISO instant or text."""
    from datetime import datetime, timezone

    name, _, raw = text.partition("=")
    if not name or not _:
        raise ValueError(f"expected NAME=VALUE, got {text!r}")
    value: object = raw
    if raw.lower() in ("true", "false"):
        value = raw.lower() == "true"
    else:
        for convert in (int, float):
            try:
                value = convert(raw)
                break
            except ValueError:
                continue
        else:
            try:
                value = datetime.fromisoformat(raw.replace("Z", "+00:00"))
                if value.tzinfo is None:
                    value = value.replace(tzinfo=timezone.utc)
            except ValueError:
                value = raw
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagpulse", description="Trend analytics jobs for social-media posts on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out_dir", nargs="?")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", choices=("errorifexists", "append"), default="errorifexists")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    run.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="a job parameter, e.g. as_of=2025-06-20T15:00:10Z, span_s=30, clip=false, lateness_s=90",
    )
    live = sub.add_parser("live", help="archive the live stream, keep all rankings up to date and publish them")
    live.add_argument("source", help='folder of raw stream files, or "-" for a source named by options alone')
    live.add_argument("tables_dir")
    live.add_argument("out_dir")
    live.add_argument("checkpoint_dir")
    live.add_argument("--trigger", default="20 seconds", help='an interval, or "available_now" to process what is there and stop')
    live.add_argument("--watermark", default="10 minutes", help="how late posts may come and still count")
    live.add_argument("--source-format", default="parquet", help="any streaming source, e.g. kafka or socket")
    live.add_argument("--archive-format", default="parquet", help="any file format")
    live.add_argument("--store-format", default="parquet", help="any data source that rankings can be written to")
    for part in ("source", "store"):
        live.add_argument(f"--{part}-option", action="append", default=[], metavar="NAME=VALUE")
    mat = sub.add_parser("materialize", help="parse the post lines and decode the archives once, into TABLES_DIR")
    mat.add_argument("tables_dir")
    mat.add_argument("--what", default="posts,stored", help="posts (parsed_posts), stored (decoded_tweets/retweets)")
    args = parser.parse_args(argv)

    if args.command == "live":
        from pyspark.sql import SparkSession

        from tagpulse.sources.stream import read_post_stream
        from tagpulse.streaming.jobs import StreamSettings
        from tagpulse.streaming.live import start_live

        spark = SparkSession.builder.appName("tagpulse-live").getOrCreate()
        source, store = (dict(o.split("=", 1) for o in given) for given in (args.source_option, args.store_option))
        lines = read_post_stream(spark, None if args.source == "-" else args.source, fmt=args.source_format, options=source)
        settings = StreamSettings(args.checkpoint_dir, args.trigger, args.watermark, fmt=args.store_format, options=store)
        queries = start_live(lines, args.tables_dir, args.out_dir, settings, args.archive_format)
        if args.trigger == "available_now":
            for query in queries:
                query.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()  # one stream that fails ends the application, to be restarted whole
        return 0

    if args.command == "materialize":
        from pyspark.sql import SparkSession

        from tagpulse.plans.posts import materialize_posts
        from tagpulse.plans.stored import materialize_stored

        spark = SparkSession.builder.appName("tagpulse-materialize").getOrCreate()
        what = set(args.what.split(","))
        if "posts" in what:
            materialize_posts(spark, args.tables_dir)
        if "stored" in what:
            materialize_stored(spark, args.tables_dir)
        return 0

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if not args.show and not args.out_dir:
        parser.error("give OUT_DIR or --show")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tagpulse-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.tables_dir, **dict(parse_param(p) for p in args.param))
    if args.show:
        df.show(args.show, truncate=False)
    else:
        df.write.mode(args.mode).format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
