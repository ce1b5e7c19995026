"""Run one job from the command line.

    python -m hygrocast features.feature_frame /data/climate
    python -m hygrocast ingest.bucket_mean_15min /data/climate --out /shared/tables/mart --show 20

The first argument names a function in ``hygrocast.jobs`` as
``<module>.<function>``; it is called with the session and the data
folder.  The result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from hygrocast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hygrocast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> inside hygrocast.jobs")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"hygrocast.jobs.{module_name}"), func_name)
    spark = build_session("hygrocast", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
