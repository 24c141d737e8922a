"""The whole refresh as one command.

    PYTHONPATH=. spark-submit gainboard/refresh.py --rosters /landing/roster_docs \\
        --snapshots /landing/snapshot_docs --store /shared/store \\
        --rates /data/rates.parquet --reports /shared/reports

Run it in the folder that holds the package.  It loads the rosters, ingests the
snapshots and writes all reports.  With ``--history`` a new store starts with
the tables of that folder.  A failing
step ends the command with a failure status, and running it again over the
same paths changes no row.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.plans.jobs import REPORT_NAMES, run_refresh_all, table_summary
from gainboard.session import build_session, fresh_folder
from gainboard.sources.store import Store, read_report
from gainboard.sources.tables import table_path


def refresh(spark: SparkSession, rosters: str, snapshots: str, store: str, rates: str, reports: str,
            history: str | None = None) -> None:
    target = Store(spark, store)
    if history:
        target.seed(history)
    run_refresh_all(target, rosters, snapshots, spark.read.parquet(rates), reports)


def refresh_results(spark: SparkSession, store: str, reports: str) -> DataFrame:
    """(kind, name, n_rows) of every stored table and report, read back from disk."""
    out = table_summary(Store(spark, store)).select(F.lit("table").alias("kind"), F.col("table_name").alias("name"),
                                                    "n_rows")
    for name in REPORT_NAMES:
        rows = read_report(spark, reports, name).agg(F.count(F.lit(1)).alias("n_rows"))
        out = out.unionByName(rows.select(F.lit("report").alias("kind"), F.lit(name).alias("name"), "n_rows"))
    return out


def refresh_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new store that starts with the folder's tables; returns what it left on disk."""
    root = fresh_folder(spark, "refresh")
    refresh(spark, table_path(data_dir, "roster_docs"), table_path(data_dir, "snapshot_docs"), f"{root}/store",
            table_path(data_dir, "rates"), f"{root}/reports", history=data_dir)
    return refresh_results(spark, f"{root}/store", f"{root}/reports")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load rosters and snapshots, then write all reports.")
    parser.add_argument("--rosters", required=True, help="landed roster documents")
    parser.add_argument("--snapshots", required=True, help="landed player documents")
    parser.add_argument("--store", required=True, help="folder of the stored tables")
    parser.add_argument("--rates", required=True, help="table of hourly rates")
    parser.add_argument("--reports", required=True, help="folder for the reports")
    parser.add_argument("--history", help="folder of tables that a new store starts with")
    args = parser.parse_args(argv)
    refresh(build_session(), **vars(args))


if __name__ == "__main__":
    main()
