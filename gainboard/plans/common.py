"""Helpers shared by the named jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from gainboard.session import shared_root
from gainboard.sources.store import publish_report
from gainboard.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def reports_dir(spark: SparkSession, data_dir: str) -> str:
    """Stable report folder for a data folder, below the shared root.

    Reports of the same data land in the same place, each run as a new version.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/gainboard/reports-{tag}"


def publish_and_read(spark: SparkSession, report: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a new version of report ``name`` and return it as read back from storage."""
    return spark.read.schema(report.schema).parquet(publish_report(report, out_dir, name))
