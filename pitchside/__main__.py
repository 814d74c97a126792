"""Run one job over a folder of tables and store its result.

    python -m pitchside JOB --tables /data/tables --out /data/results/JOB [--master local[8]]
    python -m pitchside --csv-folder /data/feed --out /data/gameweeks

The second form loads a folder of ``<league>/<season>/gws/*.csv`` files.
``--list`` prints the job names.  The result is written as Parquet, replacing
anything at ``--out``; jobs that store tables of their own (loads, marts,
models, streams) also write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pitchside.session import build_session
from pitchside.sources import csv_folder


def jobs() -> dict:
    from pitchside.plans import (
        benchmarks,
        corrections,
        drift,
        features,
        forecasts,
        form,
        hauls,
        marts,
        model,
        next_opponent,
        opponents,
        players,
        profiling,
        quality,
        reconstruction,
        season_start,
        similar_opponents,
        squads,
        staging,
        summary,
    )
    from pitchside.sources import feed, resume
    from pitchside.streaming import ingest, live_form, team_totals
    from pitchside.streaming import revisions as revision_stream

    modules = [
        staging, form, benchmarks, summary, features, marts, quality, opponents, next_opponent, players, profiling, model, forecasts,
        similar_opponents, season_start, squads, hauls, drift, reconstruction, corrections, feed, csv_folder, resume, ingest, team_totals, live_form, revision_stream,
    ]
    found = {}
    for module in modules:
        for name in dir(module):
            if name.startswith("run_") and callable(getattr(module, name)):
                found[name[len("run_"):]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitchside", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder with player_gameweeks, feed_lines and point_revisions")
    parser.add_argument("--csv-folder", help="load this folder of feed CSV files instead of running a job")
    parser.add_argument("--out", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.csv_folder and args.out:
        csv_folder.load_csv_folder(build_session(args.master), args.csv_folder, args.out)
        return 0
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("a known job, --tables and --out are required")
    spark = build_session(args.master)
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
