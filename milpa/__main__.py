"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m milpa daily_avg_temp_precip /data/landed /data/reports/daily --checkpoint-dir /shared/ck
    python -m milpa --list
"""

from __future__ import annotations

import argparse
import inspect

from milpa.plans import catalog, images, leaf, live, maintenance, quality, reports, stations, volume

MODULES = [stations, reports, catalog, images, maintenance, live, volume, quality, leaf]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            optional = all(p.default is not inspect.Parameter.empty
                           for p in list(signature.parameters.values())[2:])
            returns = str(inspect.signature(fn).return_annotation)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] \
                    and returns == "DataFrame" and optional and not name.startswith("_"):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="milpa", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder of landed <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and work tables")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return
    from milpa.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
