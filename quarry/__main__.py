"""Command line: ``python -m quarry JOB DATA_DIR [--show N | --out PATH]``.

``python -m quarry --list`` prints the job names.  ``--out`` stores the
result as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from quarry.jobs import catalog, run
from quarry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(catalog().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir:
        parser.print_usage()
        return 2
    spark = build_session(master=args.master)
    result = run(spark, args.job, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
