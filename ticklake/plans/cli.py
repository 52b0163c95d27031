"""Command line: list the ready-made jobs, or run one over a folder of tables.

    python -m ticklake list
    python -m ticklake run candles_event_time /data/ticks-tables --out /data/out/candles
    python -m ticklake run market_snapshot /data/ticks-tables --show 20
    python -m ticklake compact /data/store --base-candles /data/ticks-tables/candles_1s.parquet

``run`` writes the result as Parquet when ``--out`` is given, otherwise shows
rows. Settings such as ``spark.checkpoint.dir`` come from ``--conf`` pairs or
from the cluster's defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ticklake.plans import jobs, stream_jobs


def available_jobs() -> dict[str, object]:
    """Job name to function, for every public ``(spark, tables_dir)`` job of the plans modules."""
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                out[name] = fn
    return dict(sorted(out.items()))


def _session(app_name: str, master: str | None, conf: list[str]):
    from ticklake.session import tuned_builder

    builder = tuned_builder(app_name, master=master)
    for pair in conf:
        key, _, value = pair.partition("=")
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ticklake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--master", help="Spark master, e.g. local[8]; the cluster default otherwise")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    compact = sub.add_parser("compact", help="fold a store's committed loads into large files")
    compact.add_argument("store_root")
    compact.add_argument("--base-candles", help="the candle table the store started from, if any")
    compact.add_argument("--master", help="Spark master, e.g. local[8]; the cluster default otherwise")
    compact.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "compact":
        from ticklake.sources.store import Store

        spark = _session("ticklake-compact", args.master, args.conf)
        store = Store(spark, args.store_root, base_candles=args.base_candles)
        ticks_upto = store.ticks.compact()
        candles_upto = store.candles.compact()
        print(f"ticks compacted through load {ticks_upto}; candles through load {candles_upto}")
        return 0
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").split("\n", 1)[0]
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m ticklake list'")

    spark = _session(f"ticklake-{args.job}", args.master, args.conf)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
