"""Command-line runner: ``python -m stresspanel <job> <data_dir> [--set name=value ...] [--out <folder>] [--show N]``.

Runs one named job on the tables in ``data_dir`` and writes its result as
Parquet to ``--out`` (or prints the first rows with ``--show``).  ``--set``
passes a keyword argument to the job (numbers are read as numbers), for
example ``--set year=2020 --set metric=ROA``.
"""

from __future__ import annotations

import argparse

from stresspanel.jobs import JOBS
from stresspanel.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stresspanel", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job keyword argument")
    args = parser.parse_args(argv)
    params = dict(_parse_setting(item) for item in args.set)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


def _parse_setting(item: str) -> tuple[str, object]:
    name, _, text = item.partition("=")
    for kind in (int, float):
        try:
            return name, kind(text)
        except ValueError:
            pass
    return name, text


if __name__ == "__main__":
    main()
