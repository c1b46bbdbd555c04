"""Command-line launcher for the score jobs (``python -m tallyspark`` or ``spark-submit``).

    python -m tallyspark user-score --input logs/scores/dt=2026-03-09 --output reports/users
    python -m tallyspark team-score --input logs/scores --output reports/teams --window "1 hour"
    python -m tallyspark ingest --input logs/scores --table score_log.parquet --root landed

Input is text files (one line per ``\\n``) unless ``--table`` names a Parquet table with a
``line`` column. The session comes from ``SparkSession.builder``, so cluster settings, including
``spark.checkpoint.dir``, are taken from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import jobs, landing
from tallyspark.sources.lines import read_text


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.table:
        return spark.read.parquet(args.table)
    if not args.input:
        raise SystemExit("give --input text paths or --table")
    return read_text(spark, args.input, with_file=True)


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments and print its counters as one JSON line."""
    parser = argparse.ArgumentParser(prog="tallyspark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("user-score", "team-score", "ingest"):
        p = sub.add_parser(name)
        p.add_argument("--input", nargs="*", default=[], help="text files or folders of the log")
        p.add_argument("--table", help="Parquet table with a line column, instead of --input")
        p.add_argument("--sep", default=",")
        p.add_argument("--num-fields", type=int, default=5)
    sub.choices["user-score"].add_argument("--output", required=True)
    sub.choices["user-score"].add_argument("--mode", default="errorifexists")
    sub.choices["user-score"].add_argument("--single-file", action="store_true")
    team = sub.choices["team-score"]
    team.add_argument("--output")
    team.add_argument("--mode", default="errorifexists")
    team.add_argument("--window", default="1 minute")
    team.add_argument("--start-ms", type=int, default=1)
    team.add_argument("--stop-ms", type=int)
    ingest = sub.choices["ingest"]
    ingest.add_argument("--root", required=True)
    ingest.add_argument("--by-day", action="store_true", help="partition by the dt= folder of each file")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyspark-{args.job}").getOrCreate()
    lines = _lines(spark, args)
    if args.job == "user-score":
        result = jobs.run_user_score(
            lines, args.output, args.mode, args.single_file, sep=args.sep, num_fields=args.num_fields
        )
        summary = {"parse_errors": result.parse_errors, "rejected_lines": result.rejected_lines}
    elif args.job == "team-score":
        result = jobs.run_team_score(
            lines, args.output, args.window, args.start_ms, args.stop_ms, args.mode, args.sep, args.num_fields
        )
        summary = {"parse_errors": result.parse_errors, "rejected_lines": result.rejected_lines}
    else:
        provenance = [c for c in landing.PROVENANCE if c in lines.columns]
        result = landing.land_lines(lines, args.root, provenance, by_day=args.by_day, sep=args.sep,
                                    num_fields=args.num_fields)
        summary = {
            "input_lines": result.input_lines,
            "valid_lines": result.valid_lines,
            "rejected_lines": result.rejected_lines,
            "parse_errors": result.parse_errors,
        }
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    sys.exit(main())
