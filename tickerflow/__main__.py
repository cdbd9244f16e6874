"""Run one job from the command line.

    python -m tickerflow list
    python -m tickerflow run JOB DATA_DIR [--output PATH] [--show N] [--ui]

With ``spark-submit``, pass this file as the application. ``--output`` writes
the job's result as Parquet (replacing PATH); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = (
    "tickerflow.plans.positioning",
    "tickerflow.plans.prices",
    "tickerflow.plans.sentiment",
    "tickerflow.plans.summaries",
    "tickerflow.plans.versions",
    "tickerflow.plans.ingest",
    "tickerflow.plans.feeds",
    "tickerflow.plans.feed_loads",
    "tickerflow.plans.publish",
    "tickerflow.plans.dashboard",
    "tickerflow.plans.closes",
    "tickerflow.plans.history",
    "tickerflow.plans.coverage",
    "tickerflow.streaming.news",
    "tickerflow.streaming.positioning",
    "tickerflow.streaming.feeds",
    "tickerflow.streaming.market_feed",
    "tickerflow.streaming.stale",
    "tickerflow.streaming.reactions",
)


def jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` function of the job modules, by name."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--ui", action="store_true", help="keep Spark's web UI on")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tickerflow {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
