"""Command line for the table jobs, for ``spark-submit`` or ``python -m ledgerloom``.

    python -m ledgerloom load-share --share /share/accounts --tables /data/in
    python -m ledgerloom refresh-hot --tables /data/in --warehouse /shared/wh --as-of 2023-06-15
    python -m ledgerloom close-period --tables /data/in --warehouse /shared/wh --as-of 2023-06-15
    python -m ledgerloom backfill --tables /data/in --warehouse /shared/wh --start 2021-07 --end 2023-04
    python -m ledgerloom reload --tables /data/in --warehouse /shared/wh --periods 2023-03 2023-04
    python -m ledgerloom refresh-accounts --tables /data/in --warehouse /shared/wh --as-of 2023-06-15
    python -m ledgerloom catch-up --tables /data/in --warehouse /shared/wh --as-of 2023-06-15
    python -m ledgerloom restate --tables /data/in --warehouse /shared/wh --table ledger --period 2023-03 --rate-month 2023-01
    python -m ledgerloom publish --tables /data/in --warehouse /shared/wh --dest /shared/marts

``load-share`` opens the workbook files below ``--share`` and writes the sheet tables that
the other jobs read; the mappings are kept beside them.

``publish`` reads the stored tables of ``--warehouse``; without it, it rebuilds all months
from the sheet rows.

Each prints the job's summary rows.  The session comes from the submitting
environment (``spark-submit`` settings); ``--local N`` starts a local one.
"""

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from ledgerloom.plans import jobs
from ledgerloom.plans.share import load_share_tables
from ledgerloom.session import apply_recommended_conf, local_session
from ledgerloom.sources.decode import share_files
from ledgerloom.sources.tables import Inputs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerloom", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=["load-share", "refresh-hot", "close-period", "catch-up", "backfill", "reload", "refresh-accounts", "restate", "publish"])
    p.add_argument("--tables", required=True, help="folder of the input tables")
    p.add_argument("--share", help="folder of the workbook files")
    p.add_argument("--warehouse", help="folder of the job tables")
    p.add_argument("--dest", help="folder of the published datasets")
    p.add_argument("--as-of", default=dt.date.today().isoformat(), help="run date (yyyy-MM-dd)")
    p.add_argument("--start", help="first period of a backfill (yyyy-MM)")
    p.add_argument("--end", help="last period of a backfill (yyyy-MM)")
    p.add_argument("--rate-months", nargs="*", help="rate month per backfill period, in order")
    p.add_argument("--periods", nargs="*", help="periods to reload (yyyy-MM)")
    p.add_argument("--table", choices=["ledger", "balance", "daily_report", "operations"], help="table to restate")
    p.add_argument("--period", help="closed period to restate (yyyy-MM)")
    p.add_argument("--rate-month", help="month whose rate the restated period takes (yyyy-MM)")
    p.add_argument("--local", type=int, help="run on a local session with this many cores")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    if args.local:
        spark = local_session(cores=args.local, shuffle_partitions=args.local)
    else:
        spark = SparkSession.builder.appName(f"ledgerloom {args.job}").getOrCreate()
        apply_recommended_conf(spark)
    inputs = Inputs(spark, args.tables)
    if args.job == "load-share":
        out = load_share_tables(share_files(spark, args.share), args.tables)
    elif args.job == "refresh-hot":
        out = jobs.refresh_hot_tables(spark, inputs, args.warehouse, args.as_of)
    elif args.job == "close-period":
        out = jobs.close_period_tables(spark, inputs, args.warehouse, args.as_of)
    elif args.job == "catch-up":
        out = jobs.catch_up_tables(spark, inputs, args.warehouse, args.as_of)
    elif args.job == "backfill":
        out = jobs.backfill_tables(spark, inputs, args.warehouse, args.start, args.end, args.rate_months or None)
    elif args.job == "reload":
        out = jobs.reload_tables(spark, inputs, args.warehouse, args.periods)
    elif args.job == "refresh-accounts":
        out = jobs.refresh_account_table(spark, inputs, args.warehouse, args.as_of)
    elif args.job == "restate":
        out = jobs.restate_table(spark, inputs, args.warehouse, args.table, args.rate_month, args.period)
    else:
        out = jobs.publish_mart_datasets(spark, inputs, args.dest, args.as_of, args.warehouse)
    out.show(1000, truncate=False)


if __name__ == "__main__":
    main()
