"""Run a job from the command line.

    python -m ledgerline list
    python -m ledgerline run_etl /data/bank --warehouse /shared/warehouse
    python -m ledgerline daily_transactions /data/bank --show 20
    python -m ledgerline fact_transaction /data/bank --output /shared/out/fact

``<tables>`` is the folder holding the source tables as ``<name>.parquet``.
Results are shown (``--show``) or written as Parquet (``--output``). With
``--warehouse`` the load jobs use (and keep) that warehouse folder instead of
a fresh one under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from ledgerline import jobs
from ledgerline.plans import reports
from ledgerline.plans.warehouse import Warehouse, load_report
from ledgerline.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_")
                  and list(inspect.signature(f).parameters) == ["spark", "root"]
                  and inspect.signature(f).return_annotation in ("DataFrame", DataFrame))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder of the source tables")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    parser.add_argument("--warehouse", default=None, help="warehouse folder for load jobs")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")

    spark = build_session(args.master)
    if args.warehouse and args.job in ("run_etl", "load_warehouse",
                                       "daily_transactions_after_load"):
        warehouse = Warehouse(spark, args.warehouse)
        if not warehouse.store.exists("FactTransaction"):
            warehouse.start_from("FactTransaction",
                                 jobs.table_path(args.tables, "wh_transaction"))
        warehouse.create_tables()
        results = jobs.run_etl_into(spark, args.tables, warehouse)
        if args.job == "run_etl":
            result = warehouse.read("FactTransaction")
        elif args.job == "load_warehouse":
            result = load_report(spark, results)
        else:
            fact = warehouse.read_dates("FactTransaction", jobs.HALF_YEAR_START,
                                        jobs.HALF_YEAR_END)
            result = reports.daily_transactions(fact, jobs.HALF_YEAR_START, jobs.HALF_YEAR_END)
    else:
        result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
