"""Command line: ``python -m cinder JOB TABLES_DIR [--show N] [--output PATH] [--format parquet]``.

Runs one named job over the table folder and either prints its first rows or writes all of them.

``python -m cinder ingest TABLES_DIR --raw ratings=PATH title_lines=PATH:ISO-8859-1 ...`` makes the table folder from
raw text files.
"""

from __future__ import annotations

import argparse
import sys

from cinder.plans import jobs
from cinder.session import build_session


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m cinder", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name; omit to list jobs")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the whole result here instead of printing")
    parser.add_argument("--format", default="parquet", help="output format for --output")
    parser.add_argument("--raw", nargs="+", default=[], metavar="TABLE=PATH[:ENCODING]", help="text files to ingest")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the launcher's")
    args = parser.parse_args(argv)
    if not args.job:
        for name, fn in known.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job == "ingest" and args.tables_dir and args.raw:
        return _ingest(args)
    if args.job not in known or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; run without arguments to list jobs")
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.tables_dir)
    if args.output:
        result.write.format(args.format).mode("errorifexists").save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def _ingest(args: argparse.Namespace) -> int:
    from cinder.sources.text_files import ingest

    files, encodings = {}, {}
    for item in args.raw:
        table, _, path = item.partition("=")
        head, colon, tail = path.rpartition(":")
        named = bool(colon) and "/" not in tail
        files[table] = head if named else path
        encodings[table] = tail if named else "UTF-8"
    for table, path in ingest(build_session(master=args.master), files, args.tables_dir, encodings).items():
        print(table, path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
