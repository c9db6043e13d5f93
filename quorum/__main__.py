"""Command line: run one report or job over a folder of extracts.

    python -m quorum --list
    python -m quorum monthly_revenue /data/extracts --show 24
    python -m quorum receivables_schedule /data/extracts --out /data/reports/receivables_schedule
    python -m quorum finance_refresh /data/extracts

Reports print (``--show``) or are written as Parquet (``--out``); jobs publish under the folder
named by ``spark.checkpoint.dir`` and print what they wrote.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.plans import billing, campaigns, caseflow, collection, finance, indicators, ingest, observations, receivables, refresh, registry, slips, validation
from quorum.session import build_session

MODULES = [finance, receivables, billing, slips, campaigns, collection, registry, caseflow, indicators, validation, observations, refresh, ingest]


def runnable() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_*`` function of the plans, by report or job name."""
    out = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                out[attr[4:]] = getattr(module, attr)
    return out


def main(argv: list[str] | None = None) -> int:
    commands = runnable()
    parser = argparse.ArgumentParser(prog="python -m quorum", description=__doc__.split("\n")[0])
    parser.add_argument("name", nargs="?", help="report or job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("--list", action="store_true", help="list report and job names")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    parser.add_argument("--master", help="Spark master for local runs, for example local[8]")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(sorted(commands)))
        return 0
    if args.name not in commands or not args.data_dir:
        parser.error(f"unknown report or missing data folder: {args.name}")
    spark = build_session(f"quorum-{args.name}", master=args.master)
    result = commands[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        # reports are keyed sets; order them for reading only
        result.orderBy(*[F.col(c).asc_nulls_last() for c in result.columns[:2]]).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
