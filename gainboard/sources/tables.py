"""Reading stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gainboard.schemas import ALL_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema.

    The location may be a single Parquet file or a folder written by the
    store, which adds a ``batch_id`` partition column; only the fixed columns
    are returned, so the partition column never leaks into results.
    """
    schema = ALL_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*schema.fieldNames())
