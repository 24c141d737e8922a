"""Top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    salt_on: str, name: str = "position", salts: int = SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Two stages: rows are spread over ``salts`` sub-groups by a hash of
    ``salt_on``; each sub-group keeps its own first k rows, and only those
    (at most ``salts * k`` per group) are ranked together.  ``order`` must be
    a total order so the result is exact.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_on)), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(name, F.row_number().over(w2).cast("int")).filter(F.col(name) <= k)
