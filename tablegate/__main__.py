"""Command line: run the layered refresh or one of its stages on the current Spark session.

    python -m tablegate refresh  --source RAW.parquet --root LAKE [--gate]
    python -m tablegate resume   --source RAW.parquet --root LAKE
    python -m tablegate stage    {bronze,silver,quality,gold} --source RAW.parquet --root LAKE

Run it with ``spark-submit`` (or plain ``python`` for a local session); the
session's own configuration applies. Each command prints the rows stored per
table. ``--gate`` ends with exit status 2 when the quality report fails,
after storing the report and without touching gold.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import SparkSession

from tablegate.plans import refresh


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tablegate", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    helps = {"refresh": "run bronze, silver, quality and gold in order",
             "resume": "finish a refresh that stopped part way",
             "stage": "run one stage alone on the stored output of the one before"}
    for name in ("refresh", "resume", "stage"):
        p = sub.add_parser(name, help=helps[name])
        if name == "stage":
            p.add_argument("stage", choices=refresh.STAGES)
        p.add_argument("--source", required=True, help="raw trip Parquet file or folder")
        p.add_argument("--root", required=True, help="folder holding the stored layers")
        p.add_argument("--format", default="parquet", help="table format of the stored layers")
        if name == "refresh":
            p.add_argument("--gate", action="store_true", help="build gold only when the quality report passes")
            p.add_argument("--results-table", action="store_true", help="also store the check results as a table")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tablegate-{args.command}").getOrCreate()
    layout = refresh.Layout(args.root, args.format)
    try:
        if args.command == "refresh":
            counts = refresh.full_refresh(spark, args.source, layout, fail_on_quality=args.gate,
                                          results_table=args.results_table)
        elif args.command == "resume":
            counts = refresh.resume_refresh(spark, args.source, layout)
        else:
            counts = refresh.full_refresh(spark, args.source, layout, run_id=uuid.uuid4().hex,
                                          start_at=args.stage, stop_after=args.stage)
    except refresh.QualityGateError as error:
        print(f"quality gate: {error}", file=sys.stderr)
        return 2
    for table, rows in counts:
        print(f"{table}\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
