"""Run one job over a table folder from the command line.

    python -m hearth JOB ROOT [--out PATH] [--store DIR] [--master local[8]] [--show N]

JOB is a job name from ``hearth.plans`` or ``hearth.streaming`` (for example
``listing_search`` or ``snapshot_sync``); its result is shown, or written as
Parquet to ``--out``.  ROOT may also be a store that an earlier job published
to; ``--store`` names the store for jobs that change tables.
"""

from __future__ import annotations

import argparse

from hearth.plans import copy as copy_jobs
from hearth.plans import crm, feeds, listings, quick_search, sync
from hearth.session import build_session
from hearth.streaming import crm_stream, snapshot_stream

MODULES = [listings, quick_search, feeds, sync, crm, copy_jobs, snapshot_stream, crm_stream]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m hearth", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the tables as NAME.parquet, or a table store")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--store", help="publish the changed tables to this store")
    parser.add_argument("--master", default="local[8]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    spark = build_session(master=args.master)
    result = find_job(args.job)(spark, args.root, **({"store_dir": args.store} if args.store else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
