"""Run a whole suite from the command line (or ``spark-submit``).

    python -m vigil --tables /data/dq --storage s3://bucket/dq \\
        --as-of 2024-03-15 --run-timestamp "2024-03-15 06:00:00"

``--tables`` holds one Parquet dataset per table: the suite's spec tables
(``profile_spec``, ``check_spec``, ``metric_rule``) and every table the suite
names.  Spec rows that do not fit their table are reported first; with
``--strict`` they stop the run.  Outputs go to the histories under
``--storage`` (published under ``--metrics-table`` and ``--results-table``
when given).
"""

from __future__ import annotations

import argparse
import sys
from datetime import date, datetime

from pyspark.sql import SparkSession

from vigil.plans.jobs import Storage, run_suite
from vigil.plans.suite import suite_from_spec
from vigil.plans.validate import validate_suite


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vigil", description="Run a data-quality suite on Spark.")
    parser.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    parser.add_argument("--storage", required=True, help="root folder of histories, snapshots, state and exports")
    parser.add_argument("--as-of", required=True, type=date.fromisoformat, help="as-of date, yyyy-MM-dd")
    parser.add_argument("--run-timestamp", type=datetime.fromisoformat, default=None, help="run time (default: now)")
    parser.add_argument("--metrics-table", default=None, help="catalog name of the metrics history")
    parser.add_argument("--results-table", default=None, help="catalog name of the results history")
    parser.add_argument("--strict", action="store_true", help="stop when spec rows do not fit their tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("vigil").getOrCreate()
    root = args.tables.rstrip("/")

    def read(name: str):
        return spark.read.parquet(f"{root}/{name}.parquet")

    profile_spec, check_spec, metric_rule = read("profile_spec"), read("check_spec"), read("metric_rule")
    suite = suite_from_spec(profile_spec, check_spec, metric_rule)
    names = sorted({p.table_name for p in suite.profiles} | {c.table_name for c in suite.checks})
    tables = {name: read(name) for name in names}

    invalid = validate_suite(profile_spec, check_spec, {n: t.schema for n, t in tables.items()}).collect()
    for row in invalid:
        print(f"invalid {row.source} {row.spec_key}: {row.reason}", file=sys.stderr)
    if invalid and args.strict:
        return 2

    storage = Storage.under(args.storage, metrics_table=args.metrics_table, results_table=args.results_table)
    results = run_suite(spark, suite, tables, args.as_of, args.run_timestamp or datetime.now(), storage)
    failed = results.where("constraint_status = 'Failure'").count()
    print(f"results: {results.count()} rows, {failed} failed constraints; stored under {storage.results_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
