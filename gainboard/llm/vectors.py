"""Reading embedding columns into arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gainboard.llm.storage import ship_package


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str | None = None) -> DataFrame:
    """Rows with a usable vector as ``vec_id``, ``label`` and ``vector`` (packed 64-bit floats).

    Leaves out vectors that are NULL, zero, or hold NULL, NaN or infinite
    components. Without ``label_col`` all labels are 0.
    """
    ship_package(rows.sparkSession)
    label = F.col(label_col) if label_col else F.lit(0)
    read = rows.select(F.col(id_col).cast("long").alias("vec_id"), label.cast("int").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("vector"):
                values = None if vector.values is None else vector.values.to_numpy(zero_copy_only=False)
                good = values is not None and values.size and np.isfinite(values).all() and values.any()
                packed.append(values.astype(np.float64).tobytes() if good else None)
            packed = pa.array(packed, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), packed], ["vec_id", "label", "vector"]).filter(
                packed.is_valid())

    return read.mapInArrow(pack, "vec_id long, label int, vector binary")


def unpack(vectors) -> np.ndarray:
    """Packed vectors of one length as rows of a matrix."""
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows times a power of two each, so that squares of very large or small components stay in range.

    Cosines remain the same to the last bit.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; very large or small components do no harm."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
