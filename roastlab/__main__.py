"""Command line: ``python -m roastlab <command>`` (or through spark-submit).

Commands:
  refresh --source DIR --warehouse DIR [--source-format parquet|csv]
      Load raw sources, build and check every model; exit 1 if a check failed.
  build --raw DIR --warehouse DIR
      Build and check every model from raw tables already loaded; exit 1 if a check failed.
  gate --source DIR
      Check the models built from the raw tables in DIR; exit 1, naming each failed check.
  check --warehouse DIR
      Check the marts as they are stored in DIR, without rebuilding them; exit 1, naming each failed check.
  dashboard --warehouse DIR
      Fill the five dashboard cards from the marts stored in DIR.
  run QUERY --source DIR [--show N] [--out DIR]
      Run one job of roastlab.jobs over the raw tables in DIR; print or write its rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roastlab import jobs
from roastlab.operators import quality
from roastlab.plans import dashboard, refresh
from roastlab.plans.models import MART_NAMES
from roastlab.session import apply_recommended_conf
from roastlab.sources.store import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roastlab")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("--source", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--source-format", default="parquet", choices=["parquet", "csv"])
    b = sub.add_parser("build")
    b.add_argument("--raw", required=True)
    b.add_argument("--warehouse", required=True)
    g = sub.add_parser("gate")
    g.add_argument("--source", required=True)
    for command in ("check", "dashboard"):
        sub.add_parser(command).add_argument("--warehouse", required=True)
    r = sub.add_parser("run")
    r.add_argument("query")
    r.add_argument("--source", required=True)
    r.add_argument("--show", type=int, default=20)
    r.add_argument("--out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"roastlab-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command in ("refresh", "build"):
        if args.command == "refresh":
            result = refresh.refresh_warehouse(spark, args.source, args.warehouse, args.source_format)
        else:
            result = refresh.build_and_test_models(spark, args.raw, args.warehouse)
        for layer, model, status, rows in result.statuses:
            print(f"{layer:12s} {model:28s} {status:8s} {'' if rows is None else rows}")
        for model, check, column, failures in result.failed_checks:
            print(f"FAILED {model}.{column or '*'} {check}: {failures}", file=sys.stderr)
        return 0 if result.ok else 1
    if args.command in ("check", "dashboard"):
        warehouse = Warehouse(spark, args.warehouse)
        marts = {name: warehouse.attach("marts", name) for name in MART_NAMES}
        if args.command == "dashboard":
            dashboard.publish_dashboard(warehouse).show(truncate=False)
            return 0
    if args.command in ("gate", "check"):
        try:
            quality.enforce(jobs.quality_report(spark, args.source) if args.command == "gate" else quality.mart_report(marts))
        except quality.QualityGateError as failed:
            print(failed, file=sys.stderr)
            return 1
        return 0
    df = getattr(jobs, args.query)(spark, args.source)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
