"""Command line: run one job, or the whole raw-to-gold chain.

    python -m playlake job market_games_overview --raw /data/raw --out /data/out/overview
    python -m playlake chain --raw /data/raw --lake /data/lake
    python -m playlake chain --csv /data/feeds --lake /data/lake

On a cluster, ship the package (for example as a zip in ``--py-files``) and
submit this file with the same arguments.

``job`` writes the job's result as Parquet to ``--out`` (or prints a sample
without it). ``chain`` snapshots the raw feeds into bronze and builds silver
and gold under ``--lake``; with ``--csv`` the feeds are headed CSV files
``<folder>/<table>.csv`` or folders ``<folder>/<table>`` of them, landed first.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from playlake import jobs
from playlake.plans import pipeline
from playlake.session import configure
from playlake.schemas import RAW_TABLES
from playlake.sources import read_raw_tables
from playlake.sources.lake import Lake
from playlake.sources.landing import LANDING, create_landing_tables, load_raw_feeds


def job_names() -> list[str]:
    """Names of the jobs that take (spark, raw_dir)."""
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "raw_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job or the chain."""
    parser = argparse.ArgumentParser(prog="playlake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("job", help="run one job over a folder of raw feeds")
    run.add_argument("name", choices=job_names())
    run.add_argument("--raw", required=True, help="folder holding <table>.parquet for each raw feed")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    chain = sub.add_parser("chain", help="bronze, silver and gold from a folder of raw feeds")
    source = chain.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw", help="folder holding <table>.parquet for each raw feed")
    source.add_argument("--csv", help="folder holding <table>.csv for each raw feed")
    chain.add_argument("--lake", required=True, help="root folder of the lake's tables")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"playlake-{args.command}").getOrCreate())
    if args.command == "job":
        result = getattr(jobs, args.name)(spark, args.raw)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=False)
    else:
        lake = Lake(spark, args.lake)
        if args.csv:
            create_landing_tables(lake)
            # Each feed is "<table>.csv" or a folder "<table>" of CSV files (Hadoop glob alternation).
            load_raw_feeds(lake, {t: f"{args.csv.rstrip('/')}/{t}{{,.csv}}" for t in RAW_TABLES})
            landing = {t: lake.read(LANDING, t) for t in RAW_TABLES}
        else:
            landing = read_raw_tables(spark, args.raw)
        pipeline.run_chain(lake, landing)
        pipeline.stored_counts(lake, "row_count").show(30, truncate=False)


if __name__ == "__main__":
    main()
