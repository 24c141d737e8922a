"""Whitening of embeddings with distributed block matrices."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from gainboard.llm.storage import keep

# Rows per matrix block at least; larger tables get taller blocks, not more than MOST_BLOCKS of them.
BLOCK_ROWS, MOST_BLOCKS = 1024, 8192
# Blocks of rows whose products are summed in one task.
BLOCKS_PER_SUM = 16


@dataclass(frozen=True)
class Whitening:
    """What was fitted: the number of rows, column sums, variances by component, their share of all
    variance, and the largest difference between the whitened rows' covariance and the identity."""
    n: int
    sums: list
    variances: list[float]
    explained: list[float]
    identity_error: float


def numbered_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Usable vectors as ``vec_id``, ``vector`` and ``row``, numbered from 0 without gaps.

    Leaves out vectors that are NULL or empty, or hold NULL, NaN or infinite
    entries. The numbers are those under which the rows were written, so they
    stay the same for every later reader.
    """
    def finite(entry: Column) -> Column:
        return entry.isNotNull() & (F.abs(entry.cast("double")) < float("inf"))
    usable = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).filter(
        F.coalesce((F.size("vector") > 0) & F.forall("vector", finite), F.lit(False)))
    written = keep(usable.withColumn("_place", F.monotonically_increasing_id()), "whitening-vectors")
    # A place is the number of the writing task, and below 33 bits the row's number within it.
    task = F.shiftright("_place", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = written.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return written.withColumn("_task", task).join(tasks, "_task").select(
        "vec_id", "vector", (F.col("_before") + F.col("_place") - F.shiftleft("_task", 33)).alias("row"))


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself.

    All products fall into few blocks. They are first summed in groups of row
    blocks, which Spark's Python interface has no argument for.
    """
    parts = max(1, rows.numRowBlocks // BLOCKS_PER_SUM)
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 8) -> tuple[DataFrame, Whitening]:
    """Vectors projected on their main components and scaled to unit variance.

    Returns one row per usable vector (see ``numbered_vectors``; all of one
    length) with ``vec_id``, ``vector`` and ``whitened``, an array with one
    number per component by falling variance, and what was fitted. Repeated
    rows count and come out each time. Components without variance, such as
    those of a single row, are left out.
    """
    spark = vectors.sparkSession
    rows = keep(numbered_vectors(vectors, id_col, vector_col), "whitening-rows")
    by_column = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.sum("x").alias("total"), F.count("x").alias("n")).orderBy("at").collect()
    result = T.StructType([*rows.schema.fields[:2], T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    if not by_column:
        return spark.createDataFrame([], result), Whitening(0, [], [], [], 0.0)
    n, sums, width = by_column[0]["n"], [column["total"] for column in by_column], len(by_column)

    # n times the entry less the sum is exact for whole numbers, unlike the entry less the mean.
    centred = F.transform(F.arrays_zip("vector", F.lit(sums).alias("total")), lambda e: (e["vector"] * n - e["total"]) / n)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    height = max(BLOCK_ROWS, -(-n // MOST_BLOCKS))
    matrix = IndexedRowMatrix(indexed, n, width).toBlockMatrix(height, width).cache()
    variances, axes = np.linalg.eigh(_scatter(matrix) / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    count = min(components, int((variances > variances[0] * width * np.finfo(float).eps).sum()))
    if not count:
        return spark.createDataFrame([], result), Whitening(n, sums, [], [], 0.0)
    scaled = axes[:, :count] / np.sqrt(variances[:count])
    weights = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(width, count, scaled.ravel(order="F")))], 1), width, count)
    whitened = matrix.multiply(weights)
    identity_error = float(np.abs(_scatter(whitened) / n - np.eye(count)).max())
    projected = whitened.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    out = keep(rows.join(spark.createDataFrame(projected, "row long, whitened array<double>"), "row").select(
        "vec_id", "vector", "whitened"), "whitened")
    return out, Whitening(n, sums, variances[:count].tolist(), (variances[:count] / variances.sum()).tolist(), identity_error)
