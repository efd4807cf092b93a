"""Run one job from the command line.

    python -m lodgeflow gold.top_neighbourhoods /data/rentals/2025-09 --show 20
    spark-submit --py-files lodgeflow.zip lodgeflow/__main__.py refresh.batch_refresh /data/rentals/2025-09

The job is named as ``<module>.<function>`` under :mod:`lodgeflow.jobs`; it is
called with the session and the raw folder. Its result is shown, or written as
Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from lodgeflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lodgeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. refresh.batch_refresh")
    parser.add_argument("folder", help="folder holding the raw tables")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"lodgeflow.jobs.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
