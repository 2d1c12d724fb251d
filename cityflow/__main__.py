"""Command line: list the jobs, or run one over a folder of message tables.

    python -m cityflow list
    python -m cityflow run top_free_bikes /data/mobility --show 20
    python -m cityflow run backfill_feed_tables /data/mobility --output /data/report

Run it under ``spark-submit`` (or with a ``--master``) so the session gets
the cluster's settings; ``spark.checkpoint.dir`` must name a shared folder
there for jobs that write.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cityflow.plans import analysis, catalog, store, stream_catalog


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the catalogues, by name."""
    out = {}
    for module in (analysis, catalog, store, stream_catalog):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "data_dir"] and rest_optional:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cityflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--master")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m cityflow list'")

    from cityflow.session import build_session

    spark = build_session(args.master, app_name=f"cityflow-{args.job}")
    result = table[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
