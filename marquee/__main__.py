"""Run one job from the command line.

    python -m marquee <job> <base_dir> [--out PATH] [--show N] [--master local[8]]
    python -m marquee <feed job> <base_dir> --live 60 [--socket HOST:PORT] [--work DIR] [--updates N]

With ``--out`` the result is written as Parquet; otherwise the first ``--show`` rows are printed.  With ``--live`` a feed job
keeps running and gives its result anew after every so many seconds, until it is interrupted.
"""

from __future__ import annotations

import argparse
import inspect
import itertools
import time

from pyspark.sql import DataFrame

from marquee import jobs
from marquee.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and fn.__annotations__.get("return") == "DataFrame"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding <table>.parquet, or a dump <table>.tsv, .tsv.gz or .tsv.bz2, for each table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--live", type=int, metavar="SECONDS", help="keep taking in the feed, and give the result this often")
    parser.add_argument("--socket", type=_address, metavar="HOST:PORT", help="take the live feed from a text socket instead of new files")
    parser.add_argument("--work", help="folder of a live run's checkpoints and outputs; give it again to go on after a stop")
    parser.add_argument("--updates", type=int, help="stop a live run after so many results")
    args = parser.parse_args(argv)
    if not args.live and (args.socket or args.work or args.updates):
        parser.error("--socket, --work and --updates need --live")
    spark, job = build_session(args.master), getattr(jobs, args.job)
    if not args.live:
        _give(job(spark, args.base_dir), args.out, args.show)
        return
    with jobs.live_feed(spark, args.base_dir, f"{args.live} seconds", args.work, args.socket):
        job(spark, args.base_dir)  # starts it
        for _ in range(args.updates) if args.updates else itertools.count():
            time.sleep(args.live)
            _give(job(spark, args.base_dir), args.out, args.show, mode="overwrite")


def _address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    return host, int(port)


def _give(result: DataFrame, out: str | None, show: int, mode: str = "error") -> None:
    if out:
        result.write.mode(mode).parquet(out)
    else:
        result.show(show, truncate=False)


if __name__ == "__main__":
    main()
