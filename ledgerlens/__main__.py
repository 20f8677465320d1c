"""Run one job from the command line and write its result as Parquet.

    python -m ledgerlens plans.analytics:growth_timeline <tables_dir> <out_dir> [--master local[8]]

The job is named as ``<module under ledgerlens>:<function>``; the function takes
``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib

from ledgerlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, for example plans.analytics:growth_timeline")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", help="where the result is written as Parquet")
    parser.add_argument("--master", default=None, help="Spark master URL; default from the environment")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.split(":")
    job = getattr(importlib.import_module(f"ledgerlens.{module_name}"), func_name)
    spark = build_session(master=args.master)
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
