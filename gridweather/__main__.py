"""Command line: run one job over an input folder.

    python -m gridweather <job> <base_dir> [--show N] [--output PATH] [--master URL]

Without ``--output`` the first N rows are printed; with it the whole result
is written as Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from gridweather.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gridweather", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding observations.parquet, demand_records.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the full result as Parquet to this path")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    parser.add_argument("--as-of", default=dt.date.today().isoformat(),
                        help="day that counts as today, yyyy-mm-dd (default: the current day)")
    args = parser.parse_args(argv)

    from gridweather.session import build_session

    spark = build_session(app_name=f"gridweather-{args.job}", master=args.master)
    spark.conf.set("gridweather.as_of", args.as_of)
    df = getattr(jobs, args.job)(spark, args.base_dir)
    spark.conf.unset("gridweather.as_of")
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
