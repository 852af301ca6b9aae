"""Run one job from the command line.

    python -m sluice JOB TABLES_DIR [--output PATH] [--show N] [--warehouse PATH]
    python -m sluice load_csv_file TABLES_DIR --file ID_OR_PATH --table NAME --warehouse PATH [--step-records N]
    python -m sluice land CSV_ROOT --output TABLES_DIR

The job's result is written as Parquet to ``--output`` or its first rows
are printed.  Jobs that load or publish write to ``--warehouse``, which
later runs add to.  A stream, or a single-file load that commits in steps,
ends after the current micro-batch or step on Ctrl+C, and the next run goes on
from there.  A refused publish exits with 1.  ``python -m sluice
--list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import signal
import sys
import threading

from sluice import jobs
from sluice.session import local_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m sluice")
    p.add_argument("job", nargs="?")
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("--output")
    p.add_argument("--warehouse")
    p.add_argument("--file")
    p.add_argument("--table")
    p.add_argument("--step-records", type=int)
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--list", action="store_true")
    p.add_argument("--cores", type=int, default=8)
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(job_names()))
        return 0
    if a.job == "land":
        from sluice.sources.files import land_folder, write_landing

        if not a.tables_dir or not a.output:
            p.error("land needs CSV_ROOT and --output TABLES_DIR")
        write_landing(land_folder(local_session(cores=a.cores), a.tables_dir), a.output)
        return 0
    if a.job not in job_names() or not a.tables_dir:
        p.error(f"unknown job {a.job!r} or missing TABLES_DIR")
    job = getattr(jobs, a.job)
    takes = inspect.signature(job).parameters
    options = {k: v for k in ("warehouse", "file", "table", "step_records") if (v := getattr(a, k)) is not None}
    for name in options:
        if name not in takes:
            p.error(f"{a.job} writes to no warehouse" if name == "warehouse" else f"{a.job} takes no {name}")
    spark = local_session(cores=a.cores)
    if "stop" in takes and ("step_records" not in takes or a.step_records):
        asked = threading.Event()
        signal.signal(signal.SIGINT, lambda *_: asked.set())
        options["stop"] = asked.is_set
    df = job(spark, a.tables_dir, **options)
    if a.output:
        df.write.mode("overwrite").parquet(a.output)
    else:
        df.show(a.show, truncate=False)
    return int(a.job == "gated_publish" and not df.where("NOT passed").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
