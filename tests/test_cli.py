"""The command-line runner and the job registry."""

import os
import tempfile

from tagpulse.__main__ import main
from tagpulse.plans import jobs


def test_registry_lists_every_job():
    registry = jobs()
    assert len(registry) >= 60
    assert all(callable(f) for f in registry.values())


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "trending_tags_stream" in out and "snapshot_as_of" in out


def test_run_writes_parquet(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-", dir="/tmp"), "res")
    assert main(["run", "trending_tags_stream", sf01, out]) == 0
    df = spark.read.parquet(out)
    assert df.columns == ["window_end", "rank", "tag", "n"] and df.count() > 0


def test_live_runs_the_whole_application(spark, sf01):
    import tempfile

    import pyarrow.parquet as pq

    src = tempfile.mkdtemp(prefix="run-live-src-", dir="/tmp")
    pq.write_table(pq.read_table(os.path.join(sf01, "post_lines.parquet")), os.path.join(src, "part-0.parquet"))
    out, ck = tempfile.mkdtemp(prefix="run-live-out-", dir="/tmp"), tempfile.mkdtemp(prefix="run-live-ck-", dir="/tmp")
    assert main(["live", src, sf01, out, ck, "--trigger", "available_now"]) == 0
    for name in ("live_tags", "stored_tags", "posts"):
        assert spark.read.parquet(os.path.join(out, "store", name, "snapshots")).count() > 0
    assert spark.read.parquet(os.path.join(out, "archive", "stored_retweets.parquet")).count() > 0
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0


def test_materialize_command(spark, sf01):
    base = tempfile.mkdtemp(prefix="run-cli-mat-", dir="/tmp")
    for f in os.listdir(sf01):
        os.symlink(os.path.join(sf01, f), os.path.join(base, f))
    assert main(["materialize", base]) == 0
    from tagpulse.plans import posts

    assert spark.read.parquet(os.path.join(base, "parsed_posts.parquet")).count() == posts.parse_posts(spark, sf01).count()


def test_params_reach_the_job(spark, sf01, capsys):
    from datetime import datetime, timezone

    from tagpulse.__main__ import parse_param

    assert parse_param("span_s=30") == ("span_s", 30)
    assert parse_param("clip=false") == ("clip", False)
    assert parse_param("as_of=2025-06-20T15:00:10Z") == ("as_of", datetime(2025, 6, 20, 15, 0, 10, tzinfo=timezone.utc))
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-", dir="/tmp"), "scan")
    assert main(["run", "lookback_scan", sf01, out, "--param", "clip=false", "--param", "span_s=60"]) == 0
    from tagpulse.plans import stored

    assert spark.read.parquet(out).count() == stored.lookback_scan(spark, sf01, clip=False, span_s=60).count()
