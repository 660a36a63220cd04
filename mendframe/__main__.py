"""Run one job from the command line.

    python -m mendframe JOB DATA_DIR [--output PATH] [--format parquet] [--show N]
    spark-submit mendframe/__main__.py JOB DATA_DIR --output PATH

``JOB`` is any public function of ``mendframe.plans.jobs`` (for example
``reconcile_movies`` or ``etl_daily_refresh``); ``DATA_DIR`` holds the input
tables. With ``--output`` the result is written there (replacing it);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from mendframe.plans import jobs
from mendframe.session import build_session


def job_names() -> list[str]:
    """Public job functions: those taking ``(spark, data_dir)`` first."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mendframe", description="Run a mendframe job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default: parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, when not run through spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
