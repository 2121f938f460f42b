"""Run a shoplens job from the command line (for example under spark-submit).

    python -m shoplens daily-refresh --raw /landing --out /warehouse/sales
    python -m shoplens marketing-refresh --raw /landing --out /warehouse/marketing
    python -m shoplens load-raw --raw /landing --out /warehouse/raw
    python -m shoplens upsert-orders --raw /landing --out /warehouse/orders
    python -m shoplens replay-customers --raw /landing --out /warehouse/customer_history
    python -m shoplens quality-results --raw /landing --out /warehouse/quality --run-id 2026-01-01

``--raw`` is the folder holding one ``<table>.parquet`` per raw table; jobs
keep their versions and markers below ``--out``. Each job prints its result
rows (one per published table, or the run's summary).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _run(args: argparse.Namespace, spark: SparkSession):
    from shoplens.plans import history, loads, quality, refresh
    from shoplens.sources import append_results, read_raw

    if args.job == "daily-refresh":
        return refresh.run_daily_sales_refresh(spark, args.raw, args.out, schema=args.schema)
    if args.job == "marketing-refresh":
        return refresh.run_marketing_marts_refresh(spark, args.raw, args.out, schema=args.schema)
    if args.job == "load-raw":
        return loads.load_replace(spark, args.raw, args.out)
    if args.job == "upsert-orders":
        return loads.upsert_orders(spark, read_raw(spark, args.raw, "shop_orders"), args.out, args.days_per_commit)
    if args.job == "replay-customers":
        return history.replay_dumps(spark, read_raw(spark, args.raw, "customer_extracts"), args.out)
    if args.job == "quality-results":
        results = quality.run_suite(spark, args.raw)
        append_results(results, args.out, args.run_id)
        from shoplens.operators.quality import suite_statistics

        return suite_statistics(results)
    raise ValueError(args.job)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["daily-refresh", "marketing-refresh", "load-raw", "upsert-orders",
                                        "replay-customers", "quality-results"])
    parser.add_argument("--raw", required=True, help="folder with one <table>.parquet per raw table")
    parser.add_argument("--out", required=True, help="folder the job writes below")
    parser.add_argument("--run-id", default=None, help="run id for quality-results")
    parser.add_argument("--days-per-commit", type=int, default=None, help="loads merged per commit (upsert-orders)")
    parser.add_argument("--schema", default=None, help="schema in which the refreshed marts can be queried by name")
    args = parser.parse_args(argv)
    if args.job == "quality-results" and not args.run_id:
        parser.error("quality-results needs --run-id")
    spark = SparkSession.builder.appName(f"shoplens {args.job}").getOrCreate()
    from shoplens.operators.quality import QualityGateError

    try:
        result = _run(args, spark)
    except QualityGateError as failure:
        print(str(failure), file=sys.stderr)
        failure.summary.show(truncate=False)
        return 2
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
