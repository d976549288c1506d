"""Command-line entry points for the standalone jobs.

    python -m strata.cli word-count --input IN --output OUT [--input-format text|parquet]
    python -m strata.cli access-log-to-parquet --input IN --output OUT [--input-format ...]
    python -m strata.cli apply-account-changes --accounts A --changes C --output OUT
    python -m strata.cli account-tsv-load --input IN --url JDBC_URL --table T
                                          --staging S --quarantine Q [--reload]

``--input-format text`` reads raw text files (a file or a folder tree);
``parquet`` reads a line table with a ``line`` column. An existing output
is replaced only with ``--replace``; otherwise the job stops without
touching it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from strata.session import build_session
from strata.sources.text import text_scan_with_file


def _lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "text":
        return text_scan_with_file(spark, path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)

    wc = sub.add_parser("word-count", help="word<TAB>count text output, one folder per initial bucket")
    wc.add_argument("--input", required=True)
    wc.add_argument("--output", required=True)
    wc.add_argument("--input-format", choices=["text", "parquet"], default="text")
    wc.add_argument("--sep", default=" ")
    wc.add_argument("--no-bucket", action="store_true")

    al = sub.add_parser("access-log-to-parquet", help="parse access logs into Parquet records")
    al.add_argument("--input", required=True)
    al.add_argument("--output", required=True)
    al.add_argument("--input-format", choices=["text", "parquet"], default="text")

    ac = sub.add_parser("apply-account-changes", help="apply a change feed to the accounts table")
    ac.add_argument("--accounts", required=True)
    ac.add_argument("--changes", required=True)
    ac.add_argument("--output", required=True)

    ld = sub.add_parser("account-tsv-load", help="validate and load the account export over JDBC")
    ld.add_argument("--input", required=True)
    ld.add_argument("--input-format", choices=["text", "parquet"], default="text")
    ld.add_argument("--url", required=True)
    ld.add_argument("--table", required=True)
    ld.add_argument("--staging", required=True)
    ld.add_argument("--quarantine", required=True)
    ld.add_argument("--reload", action="store_true")
    ld.add_argument("--partitions", type=int, default=10)
    ld.add_argument("--batch", type=int, default=5000)

    for sp in (wc, al, ac):
        sp.add_argument("--replace", action="store_true", help="replace an existing output")

    args = parser.parse_args(argv)
    spark = build_session(f"strata-{args.command}")
    mode = "overwrite" if getattr(args, "replace", False) else "errorifexists"

    if args.command == "word-count":
        from strata.plans.corpus import run_word_count
        run_word_count(spark, _lines(spark, args.input, args.input_format).select("line"),
                       args.output, sep=args.sep, with_bucket=not args.no_bucket, mode=mode)
    elif args.command == "access-log-to-parquet":
        from strata.plans.weblog import run_access_log_to_parquet
        run_access_log_to_parquet(_lines(spark, args.input, args.input_format).select("line"),
                                  args.output, mode=mode)
    elif args.command == "apply-account-changes":
        from strata.plans.accounts import run_apply_changes
        run_apply_changes(spark.read.parquet(args.accounts), spark.read.parquet(args.changes),
                          args.output, mode=mode)
    elif args.command == "account-tsv-load":
        from strata.plans.account_load import load_account_export
        lines = _lines(spark, args.input, args.input_format)
        if "offset" not in lines.columns:
            from pyspark.sql import functions as F
            lines = lines.withColumn("offset", F.monotonically_increasing_id())
        load_account_export(spark, lines, args.url, args.table, args.staging, args.quarantine,
                            reload=args.reload, partitions=args.partitions, batch=args.batch)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
