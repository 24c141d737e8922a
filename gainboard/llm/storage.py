"""Reading collection tables, keeping intermediate results, and shipping code to Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession, functions as F

import gainboard
from gainboard.session import fresh_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows go to Python workers in batches of up to this many bytes, unless the session
# says otherwise: by number alone, a batch of long texts takes much memory.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped: set[str] = set()


def read_collection(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and return it as read back.

    Cuts the lineage, so a lost executor costs only the current step, and
    stops several readers from recomputing the same rows. Once the table is
    written, its shuffle files are of no more use and are removed.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sent_if_few(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``ids``, a table of one id per row, to be sent to every task of a join if it has at most ``most`` rows.

    The other side then stays where it is; beyond that both sides are shuffled.
    """
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids


def ship_package(spark: SparkSession) -> None:
    """Let Spark hand this package to its Python workers, once per application.

    Operators with Python functions need it there, whether or not the cluster
    has the package installed.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(8 << 20))
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.abspath(gainboard.__file__)))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="gainboard-code-"), "gainboard"), "zip",
                                      root, "gainboard")
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
