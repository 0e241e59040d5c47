"""Run one job from the command line or ``spark-submit``.

    python -m tessera plans.polls.breakdown_report s3a://bucket/tables
    python -m tessera plans.parts.m_code_frequency s3a://bucket/tables --out s3a://bucket/out/freq

JOB is a ``(spark, data_dir)`` function named by its path under ``tessera``
(``plans.<module>.<function>`` or ``streaming.jobs.<function>``).  Load and
streaming jobs write their own tables under ``spark.checkpoint.dir``; with
``--out`` the returned frame is also written there as Parquet, otherwise its
row count is printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tessera.session import build_session


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module.startswith(("plans.", "streaming.")):
        raise SystemExit(f"unknown job {job!r}: expected plans.<module>.<function> or streaming.jobs.<function>")
    try:
        fn = getattr(importlib.import_module(f"tessera.{module}"), name, None)
    except ModuleNotFoundError:
        fn = None
    is_job = (inspect.isfunction(fn) and fn.__module__ == f"tessera.{module}"
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])
    if not is_job:
        raise SystemExit(f"unknown job {job!r}: not a (spark, data_dir) function of tessera.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="for example plans.polls.breakdown_report")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--app-name", default="tessera")
    args = parser.parse_args(argv)

    fn = resolve(args.job)
    spark = build_session(app_name=args.app_name)
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
