"""Command line: list the analyses or run one and show or save its result.

    python -m tailcat list
    python -m tailcat run genres_by_segment /data/catalog --show 20
    python -m tailcat run country_metrics /data/catalog --out /data/results/country_metrics
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tailcat.plans import (approx, catalog, cluster_counts, comparisons, countries, distributions, exports, history, missing_genres,
                           models, niche, publish, recommend, revisions, segments, themes, trends)

MODULES = [segments, comparisons, catalog, trends, distributions, countries, niche, recommend, approx, revisions, history, exports, publish,
           models, cluster_counts, themes, missing_genres]


def jobs() -> dict:
    """Every public ``job(spark, data_dir)`` function of the analysis modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run an analysis."""
    parser = argparse.ArgumentParser(prog="tailcat", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the catalog tables as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown analysis {args.job!r}; see `python -m tailcat list`")
    from tailcat.session import build_session
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
