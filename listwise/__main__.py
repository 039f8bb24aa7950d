"""Run one job from the command line.

    python -m listwise publishers.publisher_stability /data/lists
    python -m listwise seasonality.seasonal_stats /data/lists --out /data/reports/seasons

The job is ``listwise.plans.<area>.<job>``, called with the session and the
tables folder; extra ``--param key=value`` pairs become keyword arguments
(ints where they parse as ints). Without ``--out`` the first rows are shown;
with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from listwise.session import session


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m listwise")
    parser.add_argument("job", help="area.job, for example publishers.publisher_stability")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="key=value")
    parser.add_argument("--master", default=None, help="Spark master, if not set by spark-submit")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    area, _, name = args.job.partition(".")
    fn = getattr(importlib.import_module(f"listwise.plans.{area}"), name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = session(args.master)
    df = fn(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
