"""Run one named job and write its result as Parquet.

    python -m roomwatch JOB --data-dir DIR --out PATH [--checkpoint-dir DIR]
    spark-submit --py-files roomwatch.zip roomwatch/__main__.py JOB --data-dir DIR --out PATH
    python -m roomwatch --list

``--checkpoint-dir`` is used only when the session has no checkpoint folder
(``spark.checkpoint.dir``) yet; jobs that checkpoint or stream write there.
"""

from __future__ import annotations

import argparse
import sys

from roomwatch.plans import core, fleet, models, reports, streams

MODULES = [core, reports, fleet, models, streams]
HELPERS = {"decoded", "typed_rules", "classified_readings", "sensor_windows", "window_alert_message"}


def jobs() -> dict:
    """Every named job: a public function of (spark, data_dir) in the plans."""
    import inspect
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roomwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data-dir")
    parser.add_argument("--out")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in table or not args.data_dir or not args.out:
        parser.error("give a known JOB, --data-dir and --out")
    from roomwatch.session import build_session
    spark = build_session()
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        if not args.checkpoint_dir:
            parser.error("the session has no checkpoint folder; pass --checkpoint-dir")
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    table[args.job](spark, args.data_dir).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
