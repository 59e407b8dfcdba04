"""Command line: run reports from catalog files to a result folder.

    python -m reelcount genre <source> <destination>
    python -m reelcount word <source> <destination> --threshold 100
    python -m reelcount all <source> <destination>

``all`` reads and validates the catalog once and writes ``genre``, ``year``
and ``word`` folders under the destination. The destination must not exist.
A malformed line fails the run with nothing written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reelcount.operators.reports import DEFAULT_THRESHOLD, REPORTS
from reelcount.plans.reports import run_report, write_all_reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelcount", description="Run a catalog report.")
    parser.add_argument("report", choices=(*REPORTS, "all"))
    parser.add_argument("source", help="catalog file, folder or glob")
    parser.add_argument("destination", help="result folder; must not exist")
    parser.add_argument("--threshold", type=int, default=DEFAULT_THRESHOLD, help="word report only")
    parser.add_argument("--format", default="text", choices=("text", "parquet"), help="source format")
    parser.add_argument(
        "--part-files", action="store_true", help="keep one sorted part file per range (large vocabularies)"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reelcount-{args.report}").getOrCreate()
    if args.report == "all":
        write_all_reports(spark, args.source, args.destination, args.threshold, source_format=args.format)
        return
    run_report(
        spark,
        args.report,
        args.source,
        args.destination,
        threshold=args.threshold,
        source_format=args.format,
        single_file=not args.part_files,
    )


if __name__ == "__main__":
    main()
